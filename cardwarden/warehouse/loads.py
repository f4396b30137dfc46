"""Load feeds into the warehouse. Each load commits its rows, ledger entries and audit records atomically."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from cardwarden import scratch
from cardwarden.concurrency import run_concurrently
from cardwarden.feeds import blacklist, terminals, transactions
from cardwarden.feeds.delivery import Admission, Delivery
from cardwarden.functions.columns import prepend_constants, union_all
from cardwarden.functions.times import moment
from cardwarden.operators.joins import lookup_join, filter_new_keys
from cardwarden.schemas import (
    BLACKLIST,
    BLACKLIST_FEED,
    FILE_VALIDATION_RESULTS,
    LEDGER,
    QUARANTINE,
    STAGED_TRANSACTIONS,
    TERMINAL_FEED,
    TERMINALS,
    TRANSACTION_FEED,
    TRANSACTIONS,
    Table,
    TableSource,
)
from cardwarden.sources.landing import (
    BLACKLIST_FILES,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    Feed,
    FeedFiles,
    classify_files,
    list_files,
    route_files,
)
from cardwarden.warehouse.audit import record_load
from cardwarden.warehouse.store import WriteTransaction, TableView, Writable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Loader:
    """Defines how a feed's files are read, validated and written to its target ``table``.

    ``feed_rows`` is the table that holds feed rows that have been read but not yet loaded.
    ``stage`` applies row-level transformations that should run only once, while the files are read.
    """

    feed: Feed
    feed_rows: Table
    table: Table
    scan: Callable[[FeedFiles], DataFrame]
    admit: Callable[[Delivery, TableSource], Admission]
    write: Callable[[WriteTransaction, Table, DataFrame], DataFrame]
    stage: Callable[[DataFrame], DataFrame] = lambda df: df


TRANSACTION_LOADER = Loader(
    TRANSACTION_FILES,
    TRANSACTION_FEED,
    TRANSACTIONS,
    transactions.scan,
    transactions.admit,
    WriteTransaction.append,
    transactions.staged,
)
TERMINAL_LOADER = Loader(
    TERMINAL_FILES,
    TERMINAL_FEED,
    TERMINALS,
    terminals.scan,
    terminals.admit,
    WriteTransaction.replace,
)
BLACKLIST_LOADER = Loader(
    BLACKLIST_FILES,
    BLACKLIST_FEED,
    BLACKLIST,
    blacklist.scan,
    blacklist.admit,
    WriteTransaction.append,
)
LOADERS = (TRANSACTION_LOADER, TERMINAL_LOADER, BLACKLIST_LOADER)


@dataclass(frozen=True)
class LoadResult:
    """The loaded and rejected file counts of a load, and the rows it wrote."""

    loaded_files: int
    rejected_files: int
    written: DataFrame


def load_landing_folder(
    store: Writable,
    folder: str,
    run_time: datetime,
    loaders: Sequence[Loader] = LOADERS,
    files: DataFrame | None = None,
) -> dict[Table, LoadResult]:
    """Load the folder's pending files, optionally limited to ``files``. Rejected files stay pending for a later run."""
    with scratch.scope():
        return load_deliveries(
            store, read_pending(store, folder, run_time, loaders, files), run_time
        )


def read_pending(
    store: TableView,
    folder: str,
    run_time: datetime,
    loaders: Sequence[Loader] = LOADERS,
    files: DataFrame | None = None,
) -> dict[Loader, Delivery | None]:
    """Stage each feed's pending files in the scratch folder. Loaders with no pending files map to None.

    A restart with the same ``run_time`` skips files that were already validated. Revalidating a file could
    accept it based on later files, which an uninterrupted run would not do.
    """
    spark = store.spark
    statuses = classify_files(
        list_files(spark, folder) if files is None else files, store.read(LEDGER)
    )
    unvalidated = filter_new_keys(
        statuses.filter(col("status") == "pending"),
        _read_run_verdicts(store, run_time),
        "file_name",
    )
    # Only file names are collected to the driver, and only those Spark needs to plan the scans.
    pending = unvalidated.toArrow()
    deliveries = run_concurrently(
        spark,
        [partial(_read_files, spark, loader, folder, pending) for loader in loaders],
    )
    return dict(zip(loaders, deliveries, strict=True))


def load_deliveries(
    store: Writable, deliveries: Mapping[Loader, Delivery | None], run_time: datetime
) -> dict[Table, LoadResult]:
    """Validate the feeds concurrently and commit them in one transaction."""
    validation_tasks = {
        loader: partial(loader.admit, delivery, store)
        for loader, delivery in deliveries.items()
        if delivery
    }
    with scratch.scope():
        admissions = dict(
            zip(
                validation_tasks,
                run_concurrently(store.spark, validation_tasks.values()),
                strict=True,
            )
        )
        return _publish_admissions(
            store, dict.fromkeys(deliveries) | admissions, run_time
        )


def load_rows(
    store: Writable, loader: Loader, df: DataFrame, run_time: datetime
) -> LoadResult:
    """Load feed rows that were already read from their files and have ``file_name`` and ``feed_date`` columns."""
    return load_deliveries(store, {loader: Delivery.of_rows(df)}, run_time)[
        loader.table
    ]


def reload_transaction_day(
    store: TableStore, folder: str, feed_date: date, run_time: datetime
) -> DataFrame:
    """Reload the transactions delivered on ``feed_date`` from that date's files in ``folder``.

    The date's rows and ledger entries are removed and its files revalidated in one atomic commit. The reload is
    idempotent and does not rewrite other partitions. Returns the changes from ``transactions.diff_transactions``.
    """
    is_reload_target = (col("feed") == TRANSACTION_FILES.name) & (
        col("feed_date") == feed_date
    )
    files = (
        route_files(list_files(store.spark, folder))
        .filter(is_reload_target)
        .select("file_name")
    )
    previous_df = store.read(TRANSACTIONS, feed_date).filter(
        col("feed_date") == feed_date
    )
    with store.change() as change:
        change.withdraw(TRANSACTIONS, feed_date)
        change.replace(
            LEDGER,
            route_files(change.read(LEDGER)).filter(~is_reload_target.eqNullSafe(True)),
        )
        validated_this_run = is_reload_target & (col("run_ts") == moment(run_time))
        change.replace(
            FILE_VALIDATION_RESULTS,
            change.read(FILE_VALIDATION_RESULTS).filter(~validated_this_run),
        )
        load_result = load_landing_folder(
            change, folder, run_time, [TRANSACTION_LOADER], files
        )[TRANSACTIONS]
        record_load(change, [TRANSACTIONS], run_time)
    return transactions.diff_transactions(previous_df, load_result.written)


def build_landing_report(
    store: TableView, folder: str, run_time: datetime
) -> DataFrame:
    """Return every file in the folder with its status for the run, plus ``data_rows`` for the files the run loaded."""
    is_loaded = isnull("reason")
    verdicts = _read_run_verdicts(store, run_time).select(
        "file_name",
        when(is_loaded, "loaded").otherwise("rejected").alias("verdict"),
        when(is_loaded, col("data_rows")).alias("data_rows"),
    )
    statuses = classify_files(list_files(store.spark, folder), store.read(LEDGER))
    return (
        lookup_join(statuses, verdicts, "file_name", "left")
        .withColumn("status", coalesce("verdict", "status"))
        .drop("verdict")
    )


def stage_lines(store: Writable, lines: DataFrame) -> DataFrame:
    """Parse raw transaction lines and overwrite the staging table with the typed rows."""
    with store.change() as change:
        return change.replace(STAGED_TRANSACTIONS, transactions.parse_lines(lines))


def load_valid_lines(
    store: Writable, lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Load valid transaction lines regardless of their source file, and quarantine and return the invalid ones.

    Files are recorded in the ledger and skipped if already listed, so reruns are idempotent.
    """
    new_lines = filter_new_keys(lines, store.read(LEDGER), "file_name")
    with scratch.scope(), store.change() as change:
        validated_lines = transactions.validate_lines(new_lines, store)
        quarantined, *_ = run_concurrently(
            store.spark,
            [
                partial(
                    change.append,
                    QUARANTINE,
                    validated_lines.filter(isnotnull("reason")),
                ),
                partial(
                    change.append,
                    TRANSACTIONS,
                    validated_lines.filter(isnull("reason")),
                ),
                partial(_append_to_ledger, change, new_lines, run_time),
                partial(record_load, change, [TRANSACTIONS], run_time),
            ],
        )
        return quarantined


def replace_history(
    store: Writable, history: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the terminal history with a rebuilt or repaired version, which may be derived from the stored one."""
    with store.change() as change:
        written_df = change.replace(TERMINALS, history)
        record_load(change, [TERMINALS], run_time)
        return written_df


def _read_files(
    spark: SparkSession, loader: Loader, folder: str, pending: pa.Table
) -> Delivery | None:
    # Combine chunks because Spark treats an empty Arrow chunk as the end of the table.
    feed_files = pending.filter(pc.field("feed") == loader.feed.name).combine_chunks()
    if not len(feed_files):
        return None
    raw_df = loader.scan(
        FeedFiles(spark, folder, loader.feed, feed_files["file_name"].to_pylist())
    )
    return Delivery.of_scan(spark.createDataFrame(feed_files), loader.stage(raw_df))


def _publish_admissions(
    store: Writable, admissions: Mapping[Loader, Admission | None], run_time: datetime
) -> dict[Table, LoadResult]:
    """Write the validation results, then concurrently write data, ledger and audit rows for feeds with valid files."""
    feed_verdicts = [
        prepend_constants(admission.verdicts, feed=loader.feed.name)
        for loader, admission in admissions.items()
        if admission
    ]
    loaded_counts = Counter()
    rejected_counts = Counter()
    written = {}
    with store.change() as change:
        if feed_verdicts:
            verdicts = change.append(
                FILE_VALIDATION_RESULTS,
                union_all(feed_verdicts).withColumn("run_ts", moment(run_time)),
            )
            for feed, is_valid, file_count in (
                verdicts.groupBy("feed", isnull("reason")).count().collect()
            ):
                (loaded_counts if is_valid else rejected_counts)[feed] = file_count
        if active_loaders := [
            loader for loader in admissions if loaded_counts[loader.feed.name]
        ]:
            tables = [loader.table for loader in active_loaders]
            write_tasks = [
                partial(loader.write, change, loader.table, admissions[loader].rows)
                for loader in active_loaders
            ]
            write_tasks.append(
                partial(
                    _append_to_ledger,
                    change,
                    verdicts.filter(isnull("reason")),
                    run_time,
                )
            )
            write_tasks.append(partial(record_load, change, tables, run_time))
            written = dict(zip(tables, run_concurrently(store.spark, write_tasks)))

    results = {}
    for loader in admissions:
        feed, table = loader.feed.name, loader.table
        log.info(
            "Feed %s: %d files loaded, %d rejected",
            feed,
            loaded_counts[feed],
            rejected_counts[feed],
        )
        results[table] = LoadResult(
            loaded_counts[feed],
            rejected_counts[feed],
            written.get(table) or table.empty(store.spark),
        )
    return results


def _append_to_ledger(
    change: WriteTransaction, files: DataFrame, run_time: datetime
) -> None:
    new_files = filter_new_keys(
        files.select("file_name").distinct(), change.read(LEDGER), "file_name"
    )
    change.append(LEDGER, new_files.withColumn("run_ts", moment(run_time)))


def _read_run_verdicts(store: TableView, run_time: datetime) -> DataFrame:
    return store.read(FILE_VALIDATION_RESULTS).filter(col("run_ts") == moment(run_time))
