"""Streaming feed loads that ingest deliveries as they arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter

from cardwarden.feeds.delivery import FILE_KEY
from cardwarden.operators.sequences import top_n_per_key
from cardwarden.schemas import TRANSACTION_FEED, TRANSACTION_FIELDS, Table
from cardwarden.sources.landing import TRANSACTION_FILES, FeedFiles
from cardwarden.streaming.sink import Clock, build_idempotent_writer
from cardwarden.warehouse.loads import (
    TERMINAL_LOADER,
    TRANSACTION_LOADER,
    load_landing_folder,
    load_rows,
)
from cardwarden.warehouse.store import WriteTransaction, TableStore, TableView

FIRST_DELIVERIES = Table(
    "first_deliveries",
    {**TRANSACTION_FEED.columns, "deliveries": "bigint"},
    "feed_date",
)


def watch_transaction_files(
    store: TableStore, folder: str, clock: Clock = datetime.now
) -> DataStreamWriter:
    """Load transaction files as they arrive in ``folder``. Each must appear atomically, e.g. via a rename.

    The stream carries only file names. The files are then read, validated and recorded as in the daily job.
    """
    file_stream = FeedFiles(store.spark, folder, TRANSACTION_FILES).arrivals()

    def process_batch(txn: WriteTransaction, files: DataFrame) -> None:
        # Deduplicate: Spark reports a batch's files twice if any file name looks like a glob pattern.
        load_landing_folder(
            txn, folder, clock(), [TRANSACTION_LOADER], files.distinct()
        )

    return build_idempotent_writer(
        file_stream, store, "transaction_files", process_batch
    )


def follow_terminal_snapshots(
    store: TableStore, snapshots: DataFrame, clock: Clock = datetime.now
) -> DataStreamWriter:
    """Update terminal version history from a stream. Micro-batches must hold complete snapshots, in date order."""

    def process_batch(txn: WriteTransaction, batch: DataFrame) -> None:
        load_rows(txn, TERMINAL_LOADER, batch, clock())

    return build_idempotent_writer(
        snapshots, store, "terminal_snapshots", process_batch
    )


def keep_first_deliveries(store: TableStore, lines: DataFrame) -> DataStreamWriter:
    """Deduplicate by transaction id, tracking the first line and the delivery count; see ``first_deliveries``.

    Each micro-batch appends the updated state of its ids to ``FIRST_DELIVERIES`` without reading the table. Spark's
    state store retains every id indefinitely, which is why ``build_session`` keeps it off-heap in RocksDB.
    """
    key, *value_columns = TRANSACTION_FIELDS
    first_lines = (
        lines.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            F.min(struct(*FILE_KEY, "line_no", *value_columns)).alias("line"),
            count("*").alias("deliveries"),
        )
        .select(key, "line.*", "deliveries")
    )

    def process_batch(txn: WriteTransaction, updates: DataFrame) -> None:
        txn.append(FIRST_DELIVERIES, updates.hint("rebalance", "feed_date"))

    return build_idempotent_writer(
        first_lines, store, FIRST_DELIVERIES.name, process_batch
    ).outputMode("update")


def first_deliveries(store: TableView) -> DataFrame:
    """Return the latest state of each transaction id, which is the row with the highest delivery count."""
    return top_n_per_key(
        store.read(FIRST_DELIVERIES), ["transaction_id"], [desc("deliveries")]
    )
