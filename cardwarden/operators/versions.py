"""Query, validate and repair SCD Type 2 history tables.

A version is valid from ``effective_from`` to ``effective_to``, inclusive. It is *open* if it ends at
``OPEN_END``, and *current* if it is also not a tombstone (``deleted_flg`` 1).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct

from cardwarden.functions.predicates import all_not_null, any_differs
from cardwarden.functions.times import OPEN_END, version_end_time, gap, interval, moment
from cardwarden.operators.constraints import explode_violations
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sequences import top_n_per_key, with_next

# A version ends on a whole second, at least one and less than two seconds before the next version starts.
_MIN_VERSION_DURATION = timedelta(seconds=2)


def is_open() -> Column:
    return col("effective_to") == moment(OPEN_END)


def is_not_deleted() -> Column:
    return col("deleted_flg") == 0


def version_defaults(load_time: datetime) -> dict[str, Column]:
    """Return default values for the SCD2 columns of rows loaded without them."""
    return {
        "effective_from": moment(load_time),
        "effective_to": moment(OPEN_END),
        "deleted_flg": lit(0),
    }


def current_rows(history: DataFrame) -> DataFrame:
    return history.filter(is_open() & is_not_deleted())


def latest_current_rows(history: DataFrame, key: str) -> DataFrame:
    """Return one current row per key, keeping the latest ``effective_from`` if a corrupt history has several."""
    return top_n_per_key(current_rows(history), [key], [desc("effective_from")])


def rows_valid_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return all non-deleted versions valid at ``as_of``, including overlapping ones."""
    return history.filter(
        is_not_deleted()
        & moment(as_of).between(col("effective_from"), col("effective_to"))
    )


def find_version_violations(history: DataFrame, key: str) -> DataFrame:
    """Return one row per version and failed SCD2 integrity check."""
    start = col("effective_from")
    end = col("effective_to")
    next_start = col("next_effective_from")
    latest_starts = (
        current_rows(history).groupBy(key).agg(F.max(start).alias("newest_current"))
    )
    joined = lookup_join(_with_next_start(history, key), latest_starts, key, "left")
    violation_conditions = {
        "null_end": end.isNull(),
        "inverted": end < start,
        "overlap": next_start <= end,
        "gap": gap(end, next_start) >= interval(_MIN_VERSION_DURATION),
        "not_open": next_start.isNull() & ~is_open(),
        "extra_current": is_open() & is_not_deleted() & (start < col("newest_current")),
    }
    return explode_violations(joined, violation_conditions).select(
        key, "effective_from", "problem"
    )


def repair_history(history: DataFrame, key: str) -> DataFrame:
    """Recompute ``effective_to`` from the next version's start, dropping versions too short to have a valid end."""
    duration = gap("effective_from", "next_effective_from")
    valid_versions = _with_next_start(history, key).filter(
        duration.isNull() | (duration >= interval(_MIN_VERSION_DURATION))
    )
    return (
        _with_next_start(valid_versions.select(*history.columns), key)
        .withColumn(
            "effective_to",
            coalesce(version_end_time("next_effective_from"), moment(OPEN_END)),
        )
        .select(*history.columns)
    )


def build_change_log(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per column changed between consecutive versions, with the old and new values as strings."""
    comparisons = [
        struct(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("old_value"),
            col(f"next_{column}").cast("string").alias("new_value"),
        )
        for column in columns
    ]
    return (
        with_next(history, key, ["effective_from"], ["effective_from", *columns])
        .filter(all_not_null("next_effective_from"))
        .select(
            key,
            col("next_effective_from").alias("changed_at"),
            inline(array(*comparisons)),
        )
        .filter(any_differs([("old_value", "new_value")], null_safe=True))
    )


def _with_next_start(history: DataFrame, key: str) -> DataFrame:
    return with_next(history, key, ["effective_from"], ["effective_from"])
