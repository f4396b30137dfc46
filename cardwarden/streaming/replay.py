"""Replay stored deliveries through a streaming job to backfill its tables or test a change.

Deliveries are replayed in a few batches of whole feed dates, oldest first. The job is started for each batch
and stops once it has caught up, so every batch after the first is also a restart from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import DataStreamWriter

from cardwarden.functions.times import to_date, moment
from cardwarden.scratch import create_temp_folder
from cardwarden.sources.landing import restore_files, route_files

DEFAULT_NUM_BATCHES = 3


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_tables(
    job: Callable[..., DataStreamWriter],
    *tables: DataFrame,
    waves: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Run ``job`` with one input stream per table."""
    spark = tables[0].sparkSession
    input_paths = [create_temp_folder(spark, "inbox") for _ in tables]
    streams = [
        spark.readStream.schema(df.schema).parquet(path)
        for df, path in zip(tables, input_paths, strict=True)
    ]
    for batch_dfs in zip(
        *(split_into_batches(df, waves) for df in tables), strict=True
    ):
        for df, path in zip(batch_dfs, input_paths, strict=True):
            df.write.mode("append").parquet(path)
        run_available_now(job(*streams))


def replay_files(
    job: Callable[[str], DataStreamWriter],
    archive: DataFrame,
    waves: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Restore archived files to a temporary landing folder in batches, running ``job`` after each batch."""
    folder = create_temp_folder(archive.sparkSession, "landing")
    for files in split_into_batches(route_files(archive), waves):
        restore_files(files, folder)
        run_available_now(job(folder))


def split_into_batches(df: DataFrame, waves: int) -> list[DataFrame]:
    """Split ``df`` into date ranges with similar numbers of distinct feed dates. Null dates go in the first batch."""
    feed_date = col("feed_date")
    dates = sorted(df.agg(collect_set(feed_date)).first()[0])
    boundaries = [
        to_date(moment(dates[len(dates) * i // waves])) if dates else lit(None)
        for i in range(1, waves)
    ]
    lower_filters = [lit(True), *(feed_date >= boundary for boundary in boundaries)]
    upper_filters = [
        *(feed_date.isNull() | (feed_date < boundary) for boundary in boundaries),
        lit(True),
    ]
    return [
        df.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]
