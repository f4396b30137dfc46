"""Detect fraud rings: flagged cards of different clients linked by shared identifiers or co-occurrence."""

from __future__ import annotations

from datetime import date, timedelta
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from cardwarden.fraud.bank import join_owners
from cardwarden.fraud.identities import find_shared_identifiers
from cardwarden.functions.columns import total
from cardwarden.functions.predicates import all_not_null
from cardwarden.functions.times import (
    to_date,
    gap,
    interval,
    moment,
    interval_to_seconds,
)
from cardwarden.operators.graphs import connected_components
from cardwarden.operators.joins import lookup_join, sifted
from cardwarden.scratch import materialize

_CO_OCCURRENCE_WINDOW = timedelta(minutes=15)
_MIN_SHARED_TERMINALS = 4


def find_fraud_rings(
    hits: DataFrame,
    transactions: DataFrame,
    owners: DataFrame,
    max_gap: timedelta = _CO_OCCURRENCE_WINDOW,
    max_p_value: float = 0.1,
) -> DataFrame:
    """Return one row per card in a ring: a connected component of flagged cards spanning at least two clients.

    Cards are linked by a common owner, a shared passport or phone, or significant co-occurrence (see ``companions``).
    The ring ID is its smallest card number, and every row includes the ring's totals for ranking.
    """
    hit_counts = materialize(hits.groupBy("card_num").agg(count("*").alias("hits")))
    flagged_cards = materialize(
        hit_counts.join(sifted(owners, hit_counts, "card_num"), "card_num")
    )
    card_transactions = join_owners(
        sifted(transactions, flagged_cards, "card_num"), flagged_cards, "left_semi"
    )
    pairs = materialize(companions(card_transactions, max_gap, max_p_value))
    neighbor_counts = (
        pairs.selectExpr("explode(array(card_a, card_b)) as card_num")
        .groupBy("card_num")
        .count()
    )
    members = materialize(
        lookup_join(
            flagged_cards, _find_client_components(flagged_cards, pairs), "client_id"
        )
        .join(neighbor_counts, "card_num", "left")
        .select(
            "component",
            "card_num",
            "client_id",
            "hits",
            coalesce("count", lit(0)).alias("companions"),
        )
    )
    rings = members.groupBy("component").agg(
        F.min("card_num").alias("ring_id"),
        count("*").alias("ring_cards"),
        count_distinct("client_id").alias("ring_clients"),
        total("hits").alias("ring_hits"),
    )
    return lookup_join(members, rings, "component").select(
        "ring_id",
        "card_num",
        "client_id",
        "hits",
        "companions",
        "ring_cards",
        "ring_clients",
        "ring_hits",
    )


def find_co_occurring_card_groups(
    transactions: DataFrame,
    max_gap: timedelta = _CO_OCCURRENCE_WINDOW,
    max_p_value: float = 0.01,
) -> DataFrame:
    """Return one row per card, flagged or not, in a connected component of co-occurring cards (see ``companions``).

    Pairs that co-occur at only a few terminals are excluded as regular customers. ``crew_id`` is the
    group's smallest card number.
    """
    pairs = materialize(
        companions(transactions, max_gap, max_p_value).filter(
            col("terminals") >= _MIN_SHARED_TERMINALS
        )
    )
    components = connected_components(
        pairs.selectExpr("card_a as src", "card_b as dst")
    )
    card_stats = (
        pairs.selectExpr("explode(array(card_a, card_b)) as card_num", "meetings")
        .groupBy("card_num")
        .agg(count("*").alias("companions"), F.sum("meetings").alias("meetings"))
    )
    members = materialize(
        lookup_join(
            card_stats, components.withColumnRenamed("node", "card_num"), "card_num"
        )
    )
    totals = members.groupBy("component").agg(
        F.min("card_num").alias("crew_id"), count("*").alias("crew_cards")
    )
    return lookup_join(members, totals, "component").select(
        "crew_id", "card_num", "companions", "meetings", "crew_cards"
    )


def companions(
    transactions: DataFrame, max_gap: timedelta, max_p_value: float
) -> DataFrame:
    """Return the card pairs from ``meetings`` whose co-occurrence count is statistically significant.

    ``max_p_value`` bounds the probability that a card would co-occur this often with any unrelated card if all
    cards used their usual terminals at random times. Co-occurrence at a busy terminal, or with a pooled
    corporate card, is therefore not evidence of a link by itself.
    """
    columns = ("card_num", "terminal", "trans_date")
    events = materialize(transactions.select(*columns).filter(all_not_null(*columns)))
    pairs = meetings(events, max_gap).filter(col("meetings") > 1)
    usage_stats = materialize(_compute_card_usage_stats(events))
    for side in "ab":
        side_stats = usage_stats.selectExpr(
            f"card_num as card_{side}", f"struct(habit, strangers) as {side}"
        )
        pairs = lookup_join(pairs, side_stats, f"card_{side}")

    num_days = events.agg(count_distinct(to_date("trans_date"))).scalar()
    expected = (
        col("a.habit") * col("b.habit") * (2 * max_gap / timedelta(days=1)) / num_days
    )
    # Chernoff bound on a Poisson count, multiplied by the number of candidate cards (Bonferroni correction).
    observed = col("meetings")
    log_p_bound = observed * (1 + F.log(expected / observed)) + F.log(
        greatest("a.strangers", "b.strangers")
    )
    return pairs.filter(log_p_bound <= log(max_p_value)).drop("a", "b")


def meetings(
    events: DataFrame, max_gap: timedelta, cards_per_salt: int = 256
) -> DataFrame:
    """Count co-occurrences (``meetings``) and distinct ``terminals`` for each co-occurring pair ``card_a`` < ``card_b``.

    Two cards co-occur when they use the same terminal within ``max_gap``, regardless of transactions in between;
    this counts once per terminal and day. A card's events are aggregated to one visit per time slot of that length,
    and each visit is joined to its own slot and the next. Skewed slots are salted, never truncated.
    """
    slot = floor(
        interval_to_seconds(gap(moment(date.min), "trans_date"))
        / max_gap.total_seconds()
    )
    slot_key = ["terminal", "slot"]
    visits = materialize(
        events.groupBy("card_num", "terminal", slot.alias("slot")).agg(
            F.min("trans_date").alias("came"), F.max("trans_date").alias("left")
        )
    )
    salt_counts = visits.groupBy(*slot_key).agg(
        ceil(count("*") / cards_per_salt).alias("pieces")
    )
    skewed_slots = materialize(salt_counts.filter(col("pieces") > 1))
    num_salts = coalesce("pieces", lit(1))

    salted = lookup_join(visits, skewed_slots, slot_key, "left").select(
        *slot_key,
        pmod(xxhash64("card_num"), num_salts).alias("piece"),
        col("card_num").alias("host"),
        "came",
    )
    replicated = visits.selectExpr(
        "card_num",
        "terminal",
        "left",
        "posexplode(array(slot, slot + 1)) as (ahead, slot)",
    )
    replicated = lookup_join(replicated, skewed_slots, slot_key, "left").withColumn(
        "piece", explode(sequence(lit(0), num_salts - 1))
    )
    within_max_gap = gap("left", "came") <= interval(max_gap)
    is_valid_pair = when(col("ahead") == 0, col("card_num") < col("host")).otherwise(
        col("card_num") != col("host")
    )
    card_columns = ("card_num", "host")
    return (
        lookup_join(
            replicated,
            salted,
            [*slot_key, "piece"],
            where=is_valid_pair & within_max_gap,
        )
        .groupBy(
            least(*card_columns).alias("card_a"),
            greatest(*card_columns).alias("card_b"),
            "terminal",
        )
        .agg(count_distinct(to_date("came")).alias("days"))
        .groupBy("card_a", "card_b")
        .agg(F.sum("days").alias("meetings"), count("*").alias("terminals"))
    )


def _compute_card_usage_stats(events: DataFrame) -> DataFrame:
    """Compute each card's L2 norm of visit counts (``habit``) and other cards summed over its terminals (``strangers``).

    The product of two cards' norms bounds how many pairs of their visits share a terminal (Cauchy-Schwarz), which
    avoids a self-join of all cards per terminal.
    """
    visit_counts = events.groupBy("card_num", "terminal").count()
    cards_per_terminal = visit_counts.groupBy("terminal").agg(count("*").alias("cards"))
    return (
        lookup_join(visit_counts, cards_per_terminal, "terminal")
        .groupBy("card_num")
        .agg(
            sqrt(F.sum(F.pow("count", 2))).alias("habit"),
            F.sum(col("cards") - 1).alias("strangers"),
        )
    )


def _find_client_components(cards: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``client_id`` and ``component`` for clients connected to at least one other client."""
    clients = cards.select("client_id", "passport_num", "phone").distinct()
    client_node = concat(lit("client:"), "client_id")
    for card_column, endpoint in (("card_a", "src"), ("card_b", "dst")):
        pairs = lookup_join(
            pairs,
            cards.select(
                col("card_num").alias(card_column), client_node.alias(endpoint)
            ),
            card_column,
        )
    identifier_edges = find_shared_identifiers(clients).select(
        client_node.alias("src"), col("node").alias("dst")
    )
    components = connected_components(
        identifier_edges.unionByName(pairs.select("src", "dst"))
    )
    return (
        clients.withColumn("node", client_node)
        .join(components, "node")
        .select("client_id", "component")
    )
