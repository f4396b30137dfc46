"""Time-based aggregations per key: rolling windows and sessionization.

To handle skew, both pre-aggregate a hot key's rows into small time buckets before sorting, so the rows
per task are bounded by the time range rather than by the key's volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    lit,
    window,
)

from cardwarden.functions.predicates import all_not_null
from cardwarden.functions.times import to_date, gap, interval, moment
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.skew import HotKeys

_MICROSECOND = timedelta(microseconds=1)

Measures = Mapping[str, tuple[Column, timedelta]]


def with_rolling_sums(
    df: DataFrame, key: str, time_col: str, measures: Measures, row_id: str
) -> DataFrame:
    """Add a rolling sum of each measure over its own trailing window, dropping rows with a null key or timestamp.

    Window bounds are inclusive. Non-skewed keys need one shuffle. Hot keys are pre-aggregated to one row per
    timestamp and partitioned by day, with the earlier days in the lookback replicated into each partition.
    """
    df = df.filter(all_not_null(key, time_col))
    is_hot = HotKeys.of(df, key, row_id).is_hot()
    lookback_days = ceil(
        max(duration for _, duration in measures.values()) / timedelta(days=1)
    )
    preaggregated = (
        df.filter(is_hot)
        .groupBy(key, time_col)
        .agg(*(F.sum(value).alias(name) for name, (value, _) in measures.items()))
        .withColumn("_days_back", explode(lit(list(range(lookback_days + 1)))))
        .withColumn("_day", date_add(to_date(time_col), "_days_back"))
    )
    hot_measures = {
        name: (col(name), duration) for name, (_, duration) in measures.items()
    }
    hot_sums = _compute_rolling_sums(
        preaggregated, [key, "_day"], time_col, hot_measures
    ).filter(col("_days_back") == 0)
    hot_rows = lookup_join(
        df.filter(is_hot), hot_sums.select(key, time_col, *measures), [key, time_col]
    )
    return _compute_rolling_sums(
        df.filter(~is_hot), [key], time_col, measures
    ).unionByName(hot_rows)


def aggregate_partial_sessions(
    df: DataFrame,
    key: str,
    time_col: str,
    session_gap: timedelta,
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by key and tumbling window of length ``session_gap``; rows in a group always share a session."""
    tumbling_window = window(time_col, f"{session_gap // _MICROSECOND} microseconds")
    return (
        df.filter(all_not_null(key, time_col))
        .groupBy(key, tumbling_window["start"].alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        )
        .drop("_slot")
    )


def merge_sessions(
    sessions: DataFrame, key: str, session_gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge partial or previously computed sessions that overlap or are at most ``session_gap`` apart."""
    window_spec = Window.partitionBy(key).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_after_pause",
            gap(max_previous_end, "session_start") > interval(session_gap),
        )
        .withColumn("_session", count_if("_after_pause").over(window_spec))
        .groupBy(key, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_session")
    )


def _compute_rolling_sums(
    df: DataFrame, partition_cols: Sequence[str], time_col: str, measures: Measures
) -> DataFrame:
    """Compute rolling sums as the difference of two cumulative sums, avoiding a sliding frame's quadratic cost."""
    epoch_micros = (
        gap(moment(date(1970, 1, 1)), time_col).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")
    window_spec = Window.partitionBy(*partition_cols).orderBy("_clock")

    def cumulative_sum(name: str, lag_micros: int) -> Column:
        frame = window_spec.rangeBetween(Window.unboundedPreceding, -lag_micros)
        return coalesce(F.sum(name).over(frame), lit(0))

    values = {name: value for name, (value, _) in measures.items()}
    rolling_sums = {
        name: cumulative_sum(name, 0)
        - cumulative_sum(name, duration // _MICROSECOND + 1)
        for name, (_, duration) in measures.items()
    }
    return (
        df.withColumns({"_clock": epoch_micros, **values})
        .withColumns(rolling_sums)
        .drop("_clock")
    )
