"""Feed health metrics: completeness, freshness and column profiles.

All window functions run on rows pre-aggregated per day or per run, so their size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lead,
    length,
    sequence,
    when,
)

from cardwarden.functions.columns import total
from cardwarden.functions.times import NEVER_LOADED, to_date, moment
from cardwarden.sources.landing import FEEDS, route_files

_FEED_NAMES = [feed.name for feed in FEEDS]


def count_files_per_run(ledger: DataFrame) -> DataFrame:
    """Count the files loaded in each run, in total and per feed."""
    counts = _count_files(ledger, "run_ts")
    return counts.withColumnsRenamed(
        {name: f"{name.removesuffix('s')}_files" for name in _FEED_NAMES}
    )


def compute_freshness(ledger: DataFrame) -> DataFrame:
    """Compute each feed table's last load time and staleness in days, as of each run."""
    running_window = Window.partitionBy("table_name").orderBy("run_ts")
    last_load = F.max(when(col("files") > 0, col("run_ts"))).over(running_window)
    return (
        _count_files(ledger, "run_ts")
        .unpivot("run_ts", _FEED_NAMES, "table_name", "files")
        .select(
            "run_ts",
            "table_name",
            coalesce(last_load, moment(NEVER_LOADED)).alias("last_update"),
        )
        .withColumn("stale_days", datediff(to_date("run_ts"), to_date("last_update")))
    )


def find_missing_days(ledger: DataFrame) -> DataFrame:
    """Find the dates on which a feed has no file, within the overall date range of all feeds.

    Avoids a calendar table join: each date with a file is expanded to cover itself and the gap that follows it.
    """
    day = col("feed_date")
    has_files = col("files") > 0
    feed_window = Window.partitionBy("feed").orderBy(day)
    return (
        _count_files(route_files(ledger).filter(day.isNotNull()), "feed_date")
        .unpivot("feed_date", _FEED_NAMES, "feed", "files")
        .select(
            "feed",
            when(has_files, day + 1).otherwise(day).alias("first_missing"),
            coalesce(lead(day).over(feed_window) - 1, day).alias("last_missing"),
            F.max(when(has_files, day)).over(feed_window).alias("last_delivered"),
        )
        .filter(col("first_missing") <= col("last_missing"))
        .select(
            "feed",
            explode(sequence("first_missing", "last_missing")).alias("feed_date"),
            "last_delivered",
        )
    )


def compute_arrival_delays(transactions: DataFrame) -> DataFrame:
    """Count transactions per business date and arrival delay, with the cumulative share received."""
    day = to_date("trans_date")
    day_window = Window.partitionBy("day")
    arrived_count = F.sum("transactions")
    return (
        transactions.filter(isnotnull("trans_date"))
        .groupBy(day.alias("day"), datediff("feed_date", day).alias("days_late"))
        .agg(count("*").alias("transactions"))
        .withColumn(
            "arrived_share",
            arrived_count.over(day_window.orderBy("days_late"))
            / arrived_count.over(day_window),
        )
    )


def profile_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns per feed date: row count, null count, exact distinct count and min/max length."""
    return (
        lines.unpivot("feed_date", list(columns), "column_name", "value")
        .groupBy("feed_date", "column_name", "value")
        .count()
        .groupBy("feed_date", "column_name")
        .agg(
            total("count").alias("row_count"),
            total(when(isnull("value"), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
        )
    )


def _count_files(files: DataFrame, group_col: str) -> DataFrame:
    feed_counts = (count_if(feed.owns_file()).alias(feed.name) for feed in FEEDS)
    return files.groupBy(group_col).agg(count("*").alias("files"), *feed_counts)
