"""Card-terminal graph analysis: skimming site detection and risk propagation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from cardwarden.functions.predicates import all_not_null
from cardwarden.functions.times import gap, interval
from cardwarden.operators.graphs import bipartite_pagerank
from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize


def find_common_purchase_points(
    transactions: DataFrame,
    labels: DataFrame,
    lookback: timedelta = timedelta(days=7),
    min_victims: int = 2,
) -> DataFrame:
    """Find terminals used by at least ``min_victims`` cards within ``lookback`` before their first confirmed fraud."""
    valid_transactions = transactions.filter(all_not_null("card_num", "trans_date"))
    first_fraud_times = materialize(
        valid_transactions.join(
            labels.filter(col("is_fraud") == 1), "trans_id", "left_semi"
        )
        .groupBy("card_num")
        .agg(F.min("trans_date").alias("fraud_time"))
    )
    time_to_fraud = gap("trans_date", "fraud_time")
    in_lookback_window = (time_to_fraud > interval(timedelta())) & (
        time_to_fraud <= interval(lookback)
    )
    return (
        lookup_join(
            valid_transactions.filter(all_not_null("terminal")),
            first_fraud_times,
            "card_num",
            "left",
            salt_by="trans_id",
        )
        .groupBy("terminal", "card_num")
        .agg(bool_or(in_lookback_window).alias("is_victim"))
        .groupBy("terminal")
        .agg(count_if("is_victim").alias("victim_cards"), count("*").alias("all_cards"))
        .filter(col("victim_cards") >= min_victims)
        .withColumn("victim_share", col("victim_cards") / col("all_cards"))
    )


def propagate_risk(
    transactions: DataFrame,
    risky_cards: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Score cards and terminals with personalized PageRank, using ``risky_cards`` as the seed nodes."""
    edges = transactions.filter(all_not_null("card_num", "terminal")).selectExpr(
        "card_num as src", "terminal as dst"
    )
    ranks = bipartite_pagerank(
        edges, risky_cards.selectExpr("card_num as node"), damping, iterations
    )
    return ranks.select(
        when(col("side") == "src", "card").otherwise("terminal").alias("node_type"),
        col("node").alias("node_id"),
        col("rank").alias("risk"),
    )
