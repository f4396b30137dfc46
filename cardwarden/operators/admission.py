"""Validate many all-or-nothing batches at once, with the same result as loading them sequentially.

Whether a batch is accepted can depend on which earlier batches were accepted. Instead of running a job
per batch, each iteration resolves every batch whose predecessors are resolved. The iteration count grows
with the longest dependency chain, which is rarely longer than a file and its redelivery.

Inputs have a ``key`` and a ``batch`` column; batches are loaded in ascending ``batch`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, isnotnull, isnull

from cardwarden.functions.columns import union_all
from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize


def find_conflicting_batches(batch_keys: DataFrame) -> DataFrame:
    """Return the batches rejected because they share a key with an earlier *accepted* batch.

    A batch that is the earliest for all its keys is accepted, and later batches with any of those keys are
    rejected. Rejected batches are excluded from the next iteration, so they no longer block later ones.
    """
    rejected = []
    while True:
        # A key occurs at most once per batch, so the window size is bounded by the number of batches.
        conflicts = batch_keys.withColumn(
            "ahead", F.min("batch").over(Window.partitionBy("key"))
        ).filter("ahead < batch")
        dependencies = conflicts.selectExpr(
            "stack(2, ahead, batch, batch, batch) as (ahead, batch)"
        ).distinct()
        # A self-loop marks a batch that is blocked by another batch.
        is_self_loop = col("ahead") == col("batch")
        batch_status = materialize(
            dependencies.withColumn(
                "ahead_waits", bool_or(is_self_loop).over(Window.partitionBy("ahead"))
            )
            .groupBy("batch")
            .agg(bool_and("ahead_waits").alias("undecided"))
        )
        rejected.append(batch_status.filter(~col("undecided")).select("batch"))
        undecided = batch_status.filter("undecided").select("batch")
        if undecided.isEmpty():
            return union_all(rejected)
        batch_keys = materialize(
            lookup_join(batch_keys, undecided, "batch", "left_semi")
        )


def find_batches_with_unmet_dependencies(
    required_keys: DataFrame, provided_keys: DataFrame
) -> DataFrame:
    """Return the batches rejected because they require a key that no earlier *accepted* batch provides.

    Batches with no unmet dependencies are accepted, and their keys can then satisfy later batches. This
    repeats until an iteration resolves no further dependencies.
    """
    while not required_keys.isEmpty():
        accepted_keys = lookup_join(
            provided_keys,
            required_keys.select("batch").distinct(),
            "batch",
            "left_anti",
        )
        first_providers = accepted_keys.groupBy("key").agg(
            F.min("batch").alias("offered_by")
        )
        joined = materialize(
            lookup_join(
                required_keys,
                first_providers,
                "key",
                "left",
                col("offered_by") < col("batch"),
            )
        )
        if joined.filter(isnotnull("offered_by")).isEmpty():
            break
        required_keys = joined.filter(isnull("offered_by")).drop("offered_by")
    return required_keys.select("batch").distinct()
