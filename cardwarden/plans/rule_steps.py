"""Individual steps of the fraud rules, for debugging why a transaction was or was not flagged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_if, isnotnull, lit, struct

from cardwarden.fraud import probing, rules
from cardwarden.fraud.bank import (
    materialize_card_owners,
    add_blacklist_date,
    join_owners,
    join_current_location,
)
from cardwarden.functions import banking, predicates, times
from cardwarden.operators import versions
from cardwarden.operators.joins import lookup_join
from cardwarden.plans.setting import REPORT_RUN_TS
from cardwarden.schemas import (
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINAL_ATTRIBUTES,
    TERMINAL_FEED,
    TERMINALS,
    TRANSACTIONS,
)
from cardwarden.sources.extracts import Extracts


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current (open-ended, non-deleted) card versions used by the rules."""
    return versions.current_rows(Extracts(spark, data_dir).read(CARDS)).select(
        "card_num", "account_num"
    )


def rows_valid_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-deleted card versions valid as of the report run timestamp."""
    return versions.rows_valid_at(
        Extracts(spark, data_dir).read(CARDS), REPORT_RUN_TS
    ).select("card_num", "account_num")


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's full name as formatted in the report."""
    return (
        Extracts(spark, data_dir)
        .read(CLIENTS)
        .select("client_id", banking.full_name().alias("fio"))
    )


def join_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions at active terminals, with the terminal's current type and city."""
    enriched = join_current_location(
        _read_transactions(spark, data_dir), Extracts(spark, data_dir).read(TERMINALS)
    )
    return enriched.select("trans_id", "terminal", "terminal_type", "terminal_city")


def join_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions made under a blacklisted passport, with the matching blacklist entry."""
    extracts = Extracts(spark, data_dir)
    matches = rules.find_blacklist_matches(
        extracts.read(TRANSACTIONS),
        materialize_card_owners(extracts),
        extracts.read(BLACKLIST),
    )
    return matches.select(
        "trans_id", "trans_date", "client_id", "passport_num", "entry_dt"
    )


def on_or_after_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passport and account expiry flags (null if unknown) for each transaction with a known owner."""
    return join_owners(
        _read_transactions(spark, data_dir),
        materialize_card_owners(Extracts(spark, data_dir)),
    ).select(
        "trans_id",
        times.on_or_after("trans_date", "passport_valid_to").alias("passport_expired"),
        times.on_or_after("trans_date", "account_valid_to").alias("account_expired"),
    )


def tag_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event code and type of every document rule that each transaction triggers."""
    extracts = Extracts(spark, data_dir)
    owners = add_blacklist_date(
        materialize_card_owners(extracts), extracts.read(BLACKLIST)
    )
    return rules.find_document_hits(extracts.read(TRANSACTIONS), owners).select(
        "trans_id", "event_code", "event_type"
    )


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful payments and withdrawals, the transactions that can end an amount-probing sequence."""
    return _read_transactions(spark, data_dir).filter(banking.is_successful_debit())


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a null in any column, which makes them bypass at least one check."""
    return _read_transactions(spark, data_dir).filter(
        ~predicates.all_not_null(*TRANSACTIONS.columns)
    )


def strictly_decreasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions ending a run of four strictly decreasing amounts on a card, ignoring results and gaps."""
    amount_columns = ["prev_amt_3", "prev_amt_2", "prev_amt_1", "amt"]
    attempts = probing.add_previous_attempts(
        _read_transactions(spark, data_dir), ["amt"]
    )
    return attempts.filter(predicates.strictly_decreasing(amount_columns)).select(
        "trans_id", *amount_columns
    )


def event_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time since the previous transaction on the same card, in whole seconds."""
    return _compute_gaps(spark, data_dir).select(
        "trans_id", times.interval_to_seconds("gap").alias("gap_seconds")
    )


def gap_hour_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-card time gaps by hour component, with a separate count of those that wrap (a day or longer)."""
    return _gap_histogram(
        _compute_gaps(spark, data_dir),
        times.hour_part("gap").alias("hour_part"),
        wraps_at=86400,
    )


def gap_minute_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-card time gaps by minute component, with a separate count of those that wrap (an hour or longer)."""
    return _gap_histogram(
        _compute_gaps(spark, data_dir),
        times.minute_part("gap").alias("minute_part"),
        wraps_at=3600,
    )


def any_differs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminal feed rows that differ from the current version, flagging changes the daily merge detects."""
    extracts = Extracts(spark, data_dir)
    current = versions.latest_current_rows(extracts.read(TERMINALS), "terminal_id")
    stored = current.select("terminal_id", struct(*TERMINAL_ATTRIBUTES).alias("stored"))
    column_pairs = [(name, f"stored.{name}") for name in TERMINAL_ATTRIBUTES]
    return (
        lookup_join(extracts.read(TERMINAL_FEED), stored, "terminal_id")
        .filter(predicates.any_differs(column_pairs, null_safe=True))
        .select(
            "feed_date",
            "terminal_id",
            coalesce(predicates.any_differs(column_pairs), lit(False)).alias("seen"),
        )
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extracts(spark, data_dir).read(TRANSACTIONS)


def _compute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    attempts = probing.add_previous_attempts(
        _read_transactions(spark, data_dir), ["trans_date"], depth=1
    )
    return attempts.withColumn(
        "gap", times.gap("prev_trans_date_1", "trans_date")
    ).filter(isnotnull("gap"))


def _gap_histogram(gaps: DataFrame, bucket: Column, wraps_at: int) -> DataFrame:
    return gaps.groupBy(bucket).agg(
        count("*").alias("gaps"),
        count_if(times.interval_to_seconds("gap") >= wraps_at).alias("wrapped"),
    )
