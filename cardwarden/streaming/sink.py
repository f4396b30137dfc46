"""An exactly-once streaming sink for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least
from pyspark.sql.streaming import DataStreamWriter

from cardwarden import scratch
from cardwarden.functions.columns import ColumnOrName
from cardwarden.functions.times import to_date, moment
from cardwarden.warehouse.store import WriteTransaction, TableStore

Clock = Callable[[], datetime]


def build_idempotent_writer(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[WriteTransaction, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch atomically with its batch id and skips committed batches.

    The checkpoint is kept inside the store, so the two cannot be separated by accident.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        if batch_id <= store.last_batch(name):
            # A stateful operator commits its state only if its output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch.scope(), store.change() as txn:
            process_batch(txn, batch)
            txn.record_batch(name, batch_id)

    return stream.writeStream.option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    ).foreachBatch(commit_batch)


def partition_day(time_col: ColumnOrName) -> Column:
    """Return the partition date for a timestamp, clamped to the years 1 to 9999."""
    return to_date(least(greatest(time_col, moment(date.min)), moment(date.max)))


def partition_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Add the ``day`` partition column and rebalance, so a large day spans many files and a small day only one."""
    return df.withColumn("day", partition_day(time_col)).hint("rebalance", "day")


def earliest_day(df: DataFrame, day_col: ColumnOrName = "day") -> date | None:
    return df.agg(F.min(day_col)).first()[0]
