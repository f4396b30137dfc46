"""Summaries of rule hits. Each scans the hits once and reduces them before any further shuffle."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    getbit,
    greatest,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from cardwarden.fraud.bank import get_current_terminal_locations
from cardwarden.fraud.rules import RULES, Rule
from cardwarden.functions.banking import sum_amount, is_successful
from cardwarden.functions.columns import first_matching_label, total, union_all
from cardwarden.functions.times import to_date
from cardwarden.operators.joins import lookup_join, with_exists_flag
from cardwarden.operators.versions import current_rows
from cardwarden.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
    TableSource,
)
from cardwarden.scratch import materialize


def verdicts(labels: DataFrame) -> DataFrame:
    """Filter labels to fraud (1) or not fraud (0); any other value is treated as unlabeled."""
    return labels.filter(col("is_fraud").isin(0, 1))


def summarize_daily_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hits, clients, newly flagged clients and the successful amount per day and rule."""
    first_day = F.min("day").over(Window.partitionBy("event_code", "client_id"))
    return (
        hits.groupBy(to_date("event_dt").alias("day"), "event_code", "client_id")
        .agg(count("*").alias("hits"), sum_amount(where=is_successful()).alias("amt"))
        .withColumn("is_new", col("day") == first_day)
        .groupBy("day", "event_code")
        .agg(
            F.sum("hits").alias("hits"),
            count("*").alias("clients"),
            count_if("is_new").alias("new_clients"),
            sum_amount().alias("successful_amt"),
        )
    )


def rank_clients(hits: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` clients, ranked by number of distinct rules triggered, then by hit count."""
    sort_key = struct(-col("rules"), -col("hits"), "client_id")
    metric_columns = ("rules", "hits", "cards", "first_event_dt", "last_event_dt")
    return (
        hits.groupBy("client_id")
        .agg(
            bit_count(_rule_bitmask()).alias("rules"),
            count("*").alias("hits"),
            count_distinct("card_num").alias("cards"),
            F.min("event_dt").alias("first_event_dt"),
            F.max("event_dt").alias("last_event_dt"),
        )
        .orderBy(sort_key)
        .limit(top_n)
        .agg(
            sort_array(
                collect_list(struct(sort_key, "client_id", *metric_columns))
            ).alias("ranked")
        )
        .select(posexplode("ranked").alias("ahead", "client"))
        .select(
            "client.client_id",
            (col("ahead") + 1).alias("position"),
            *(f"client.{name}" for name in metric_columns),
        )
    )


def compute_rule_overlap(hits: DataFrame) -> DataFrame:
    """Count the transactions and clients flagged by both rules of each pair. Bitmasks avoid a self-join."""
    rule_pairs = {f"both_{a.code}_{b.code}": (a, b) for a, b in combinations(RULES, 2)}

    def build_overlap_metrics(name: str, a: Rule, b: Rule) -> Column:
        shared_clients = count_if(_is_rule_triggered(a) & _is_rule_triggered(b))
        return struct(
            lit(a.code).alias("code_a"),
            lit(b.code).alias("code_b"),
            total(name).alias("shared_transactions"),
            shared_clients.alias("shared_clients"),
            (
                shared_clients
                / greatest(
                    count_if(_is_rule_triggered(a) | _is_rule_triggered(b)), lit(1)
                )
            ).alias("client_jaccard"),
        )

    return (
        hits.groupBy("client_id", "trans_id")
        .agg(_rule_bitmask().alias("rule_set"))
        .groupBy("client_id")
        .agg(
            bit_or("rule_set").alias("rule_set"),
            *(
                count_if(_is_rule_triggered(a) & _is_rule_triggered(b)).alias(name)
                for name, (a, b) in rule_pairs.items()
            ),
        )
        .agg(
            array(
                *(
                    build_overlap_metrics(name, *pair)
                    for name, pair in rule_pairs.items()
                )
            ).alias("pairs")
        )
        .select(inline("pairs"))
    )


def compute_exposure_rollup(
    hits: DataFrame, transactions: DataFrame, history: DataFrame
) -> DataFrame:
    """Roll up total transactions, flagged transactions and flagged amounts by city and terminal type."""
    flagged = hits.select(
        "trans_id", "terminal", when(is_successful(), col("amt")).alias("amt")
    ).distinct()
    terminal_totals = (
        union_all([transactions.select("terminal"), flagged])
        .groupBy("terminal")
        .agg(
            count_if(isnull("trans_id")).alias("transactions"),
            count("trans_id").alias("flagged"),
            sum_amount().alias("amt"),
        )
    )
    # A rollup over empty input has no grand total, so always include a row with zero transactions.
    placeholder_row = transactions.sparkSession.range(1).select(
        col("id").alias("transactions")
    )
    level = first_matching_label(
        {"city_type": grouping_id() == 0, "city": grouping_id() == 1}, otherwise="total"
    )
    return (
        union_all(
            [
                lookup_join(
                    terminal_totals,
                    get_current_terminal_locations(history),
                    "terminal",
                    "left",
                ),
                placeholder_row,
            ]
        )
        .rollup("terminal_city", "terminal_type")
        .agg(
            level.alias("level"),
            total("transactions").alias("transactions"),
            total("flagged").alias("flagged"),
            sum_amount().alias("flagged_amt"),
        )
        .filter((col("transactions") > 0) | (col("level") == "total"))
        .withColumn("flagged_share", try_divide("flagged", "transactions"))
        .select(
            "level",
            "terminal_city",
            "terminal_type",
            "transactions",
            "flagged",
            "flagged_share",
            "flagged_amt",
        )
    )


def rule_precision(
    hits: DataFrame, transactions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute each rule's precision and recall against investigator labels.

    Recall is measured over all confirmed fraud present in ``transactions``.
    """
    confirmed_fraud = transactions.join(
        labels.filter(col("is_fraud") == 1), "trans_id", "left_semi"
    )
    rule_codes = hits.sparkSession.range(1).select(
        explode(lit([rule.code for rule in RULES])).alias("event_code")
    )
    labeled_hits = hits.select("trans_id", "event_code").join(
        verdicts(labels), "trans_id", "left"
    )
    return (
        union_all([labeled_hits, rule_codes])
        .groupBy("event_code")
        .agg(
            count("trans_id").alias("hits"),
            count("is_fraud").alias("reviewed_hits"),
            total("is_fraud").alias("confirmed_hits"),
        )
        .withColumn("rule_precision", try_divide("confirmed_hits", "reviewed_hits"))
        .withColumn(
            "rule_recall",
            try_divide("confirmed_hits", confirmed_fraud.agg(count("*")).scalar()),
        )
    )


def diff_hits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the hits that were added, removed or changed timestamp between two runs of a rule.

    The rule must produce one hit per client, identified by passport, name and phone.
    """
    client_key = ["passport", "fio", "phone"]
    snapshots = {"event_dt_before": before, "event_dt_after": after}
    change_type = first_matching_label(
        {
            "appeared": isnull("event_dt_before"),
            "vanished": isnull("event_dt_after"),
            "shifted": col("event_dt_before") != col("event_dt_after"),
        }
    )
    return (
        union_all(
            hits.select(*client_key, col("event_dt").alias(name))
            for name, hits in snapshots.items()
        )
        .groupBy(*client_key)
        .agg(*(F.max(name).alias(name) for name in snapshots))
        .select(*client_key, change_type.alias("effect"), *snapshots)
        .filter(isnotnull("effect"))
    )


def summarize_coverage_gaps(tables: TableSource) -> DataFrame:
    """Aggregate transaction counts and amounts by feed date and the first reason the rules exclude them."""
    clients = current_rows(tables.read(CLIENTS)).select(
        col("client_id").alias("client")
    )
    accounts = current_rows(tables.read(ACCOUNTS)).select("account_num", "client")
    accounts = with_exists_flag(accounts, clients, "client", "has_client").drop(
        "client"
    )
    cards = current_rows(tables.read(CARDS)).select(
        "card_num", "account_num", lit(True).alias("has_card")
    )
    card_coverage = materialize(
        lookup_join(cards, accounts, "account_num", "left").drop("account_num")
    )
    active_terminals = get_current_terminal_locations(tables.read(TERMINALS))
    with_terminal_flag = with_exists_flag(
        tables.read(TRANSACTIONS),
        active_terminals,
        "terminal",
        "has_terminal",
        salt_by="trans_id",
    )
    with_coverage = lookup_join(
        with_terminal_flag, card_coverage, "card_num", "left", salt_by="trans_id"
    )
    reason = first_matching_label(
        {
            "no_card": isnull("has_card"),
            "no_account": isnull("has_client"),
            "no_client": ~col("has_client"),
            "no_time": isnull("trans_date"),
            "no_terminal": ~col("has_terminal"),
        },
        otherwise="covered",
    )
    return with_coverage.groupBy("feed_date", reason.alias("reason")).agg(
        count("*").alias("transactions"), sum_amount().alias("total_amt")
    )


def _rule_bitmask() -> Column:
    """Aggregate hits into a bitmask with one bit set per event code."""
    return bit_or(expr("shiftleft(1, event_code)"))


def _is_rule_triggered(rule: Rule) -> Column:
    return getbit("rule_set", lit(rule.code)) == 1
