"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize

MAX_BROADCAST_ROWS = 2_000_000


def working_name(purpose: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:8]}"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame with at most ``MAX_BROADCAST_ROWS`` rows.

    Larger inputs fall back to a shuffle join. Spark's auto-broadcast threshold is too conservative when the
    alternative is shuffling the full corpus text.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def anti_join(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is null or absent from the single-column DataFrame ``excluded_keys``."""
    key_col = working_name("key")
    keys = broadcast_if_small(materialize(excluded_keys.toDF(key_col).distinct()))
    return lookup_join(df.withColumn(key_col, key), keys, key_col, "left_anti").drop(
        key_col
    )


def sample_balanced_labels(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` documents for each of the labels 0 and 1, returning ``doc_id`` and ``label``.

    Sampling is deterministic, based on a hash of the id. Other label values, labels for unknown documents and
    documents with conflicting labels are ignored.
    """
    matched = lookup_join(
        labels.select("doc_id", "label"),
        documents.select("doc_id"),
        "doc_id",
        "left_semi",
    )
    doc_labels = (
        matched.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    negatives, positives = (
        doc_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    return materialize(
        negatives.union(positives).withColumn("label", col("label").cast("int"))
    )
