"""Segment clients into peer groups with similar card usage."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    try_divide,
)

from cardwarden.concurrency import run_concurrently
from cardwarden.functions.banking import is_nighttime, log_amount
from cardwarden.models.features import repartition_deterministically
from cardwarden.scratch import materialize

CLIENT_FEATURES = ("log_count", "log_amount", "withdraw_share", "night_share")

# Floating-point sums vary slightly between runs, so round to this precision for reproducible results.
_DECIMAL_PLACES = 6


def build_client_features(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute ``CLIENT_FEATURES`` for every client with at least one transaction."""
    aggregations = {
        "uses": count("*"),
        "amounts": count("amt"),
        "log_amounts": F.sum(log_amount()),
        "withdrawals": count_if(col("oper_type") == "WITHDRAW"),
        "nights": count_if(is_nighttime()),
    }
    card_totals = transactions.groupBy("card_num").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        card_totals.join(owners, "card_num")
        .groupBy("client_id")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .select(
            "client_id",
            log("uses").alias("log_count"),
            coalesce(try_divide("log_amounts", "amounts"), lit(0.0)).alias(
                "log_amount"
            ),
            (col("withdrawals") / col("uses")).alias("withdraw_share"),
            (col("nights") / col("uses")).alias("night_share"),
        )
    )


def assign_segments(
    features: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add ``segment`` by running k-means on standardised features, using the lowest-cost of several seeded runs."""
    features = materialize(features)
    client_count, *feature_stats = features.agg(
        count("*"), *(array(avg(name), stddev_pop(name)) for name in CLIENT_FEATURES)
    ).first()
    if not client_count:
        return features.withColumn("segment", lit(0))
    standardised = (
        _standardise(name, *stats)
        for name, stats in zip(CLIENT_FEATURES, feature_stats, strict=True)
    )
    vectors_df = features.withColumn("features", array_to_vector(array(*standardised)))
    training_df = repartition_deterministically(vectors_df, "client_id", client_count)
    jobs = [
        partial(
            KMeans(k=num_segments, seed=seed, predictionCol="segment").fit, training_df
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(features.sparkSession, jobs)
    best_model = min(
        models,
        key=lambda model: round(
            model.summary.trainingCost / client_count, _DECIMAL_PLACES
        ),
    )
    return best_model.transform(vectors_df).drop("features")


def _standardise(column: str, mean: float, stddev: float) -> Column:
    if not round(stddev, 2 * _DECIMAL_PLACES):
        return lit(0.0)
    return F.round((col(column) - mean) / stddev, _DECIMAL_PLACES)
