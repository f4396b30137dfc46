"""Unsupervised anomaly scoring for transactions.

Each transaction feature is bucketized. The score is the sum of the buckets' surprisal across the whole
bank, in nats (Goldstein and Dengel, "Histogram-based outlier score", 2012). Some features are relative to
the card's own baseline, which makes a shared corporate card comparable with a pensioner's.
The model is built from integer counts, so scores are deterministic across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    floor,
    hour,
    lit,
    log,
    log2,
    struct,
    try_divide,
    try_element_at,
    when,
)

from cardwarden.fraud.bank import join_current_location
from cardwarden.functions.banking import OPERATION_RESULTS, TIME_ORDER, log_amount
from cardwarden.functions.predicates import all_not_null
from cardwarden.functions.times import gap, interval_to_seconds
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sequences import with_previous
from cardwarden.scratch import materialize

# Only high values of these features are suspicious, so a bucket's count includes all higher buckets.
_ONE_SIDED_FEATURES = (
    "amount_for_type",
    "amount_for_card",
    "pace_for_card",
    "city_for_card",
)
_FEATURES = ("hour", "result", *_ONE_SIDED_FEATURES)
# The size column is the log amount in integer hundredths, so sums are exact. Each bucket spans a 28% increase.
_SIZE_UNITS = 100
_SIZE_BUCKET = 25


def score_anomalies(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``trans_id`` and a finite ``score`` for every transaction with a card number and a timestamp."""
    buckets_df = materialize(
        _bucketize_features(
            transactions.filter(all_not_null("card_num", "trans_date")), history
        )
    )
    surprisals = [
        coalesce(try_element_at(surprisal_map, feature), lit(0.0))
        for feature, surprisal_map in _learn(buckets_df).items()
    ]
    return buckets_df.select("trans_id", sum(surprisals, lit(0.0)).alias("score"))


def _bucketize_features(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Return each transaction's bucket for every feature, or null where the feature does not apply."""
    located_df = materialize(
        join_current_location(transactions, history, "left")
        .withColumns(
            {
                "city": coalesce("terminal_city", lit("")),
                "size": floor(_SIZE_UNITS * log_amount()),
            }
        )
        .select(*TIME_ORDER, "card_num", "oper_type", "oper_result", "city", "size")
    )
    type_baselines = located_df.groupBy("oper_type").agg(
        try_divide(F.sum("size"), count("size")).alias("type_size")
    )
    enriched_df = lookup_join(
        located_df,
        materialize(_compute_card_baselines(located_df)),
        ["card_num", "city"],
        salt_by="trans_id",
    )
    enriched_df = lookup_join(
        with_previous(enriched_df, "card_num", TIME_ORDER, ["trans_date"]),
        materialize(type_baselines),
        "oper_type",
        "left",
    )
    gap_seconds = interval_to_seconds(gap("prev_trans_date_1", "trans_date"))
    feature_exprs = {
        "hour": hour("trans_date"),
        "result": array_position(lit(list(OPERATION_RESULTS)), col("oper_result")),
        "amount_for_type": (col("size") - col("type_size")) / _SIZE_BUCKET,
        "amount_for_card": (col("size") - col("card_size")) / _SIZE_BUCKET,
        "pace_for_card": log2((col("usual_pause") + 1) / (gap_seconds + 1)),
        "city_for_card": when(col("city") != "", -2 * log2("city_share")),
    }
    return enriched_df.select(
        "trans_id",
        *(floor(feature_exprs[name]).cast("int").alias(name) for name in _FEATURES),
    )


def _compute_card_baselines(located_df: DataFrame) -> DataFrame:
    """Compute each city's share of a card's transactions, along with the card's mean log amount and time gap."""
    card_window = Window.partitionBy("card_num")
    transaction_count = F.sum("uses").over(card_window)
    return (
        located_df.groupBy("card_num", "city")
        .agg(
            count("*").alias("uses"),
            F.sum("size").alias("sizes"),
            count("size").alias("amounts"),
            F.min("trans_date").alias("first"),
            F.max("trans_date").alias("last"),
        )
        .select(
            "card_num",
            "city",
            (col("uses") / transaction_count).alias("city_share"),
            try_divide(
                F.sum("sizes").over(card_window), F.sum("amounts").over(card_window)
            ).alias("card_size"),
            (
                interval_to_seconds(
                    gap(
                        F.min("first").over(card_window),
                        F.max("last").over(card_window),
                    )
                )
                / transaction_count
            ).alias("usual_pause"),
        )
    )


def _learn(buckets_df: DataFrame) -> dict[str, Column]:
    """Build a bucket-to-surprisal map literal per feature. Buckets are logarithmic, so there are only a few hundred."""
    feature_window = Window.partitionBy("facet")
    tail_count = F.sum("count").over(feature_window.orderBy(desc("bucket")))
    effective_count = when(
        col("facet").isin(*_ONE_SIDED_FEATURES), tail_count
    ).otherwise(col("count"))
    histograms = (
        buckets_df.unpivot([], list(_FEATURES), "facet", "bucket")
        .filter(all_not_null("bucket"))
        .groupBy("facet", "bucket")
        .count()
        .select(
            "facet",
            struct(
                "bucket", log(F.sum("count").over(feature_window) / effective_count)
            ).alias("entry"),
        )
        .groupBy("facet")
        .agg(collect_list("entry"))
        .orderBy("facet")
    )
    return {
        name: create_map(*(lit(field) for entry in entries for field in entry))
        for name, entries in histograms.collect()
    }
