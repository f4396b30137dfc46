"""The end-to-end daily job and its individual stages, from raw files to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from cardwarden.functions.columns import prepend_constants, union_all
from cardwarden.functions.times import to_date
from cardwarden.operators.joins import filter_new_keys
from cardwarden.plans.setting import (
    FIRST_RUN_TS,
    LAST_STORED_DAY,
    LOAD_RUN_TS,
    format_history,
    restore_landing_folder,
    create_scratch_warehouse,
)
from cardwarden.schemas import (
    BLACKLIST,
    CARDS,
    FILE_VALIDATION_RESULTS,
    FRAUD_REPORT,
    LANDING_FILES,
    LATER_LANDING_FILES,
    LEDGER,
    TERMINALS,
    TRANSACTIONS,
    Table,
)
from cardwarden.scratch import create_temp_folder
from cardwarden.sources.extracts import Extracts
from cardwarden.sources.landing import restore_files, route_files
from cardwarden.warehouse.audit import table_status
from cardwarden.warehouse.bootstrap import DIMENSIONS, bootstrap
from cardwarden.warehouse.daily import RunSummary, run_daily, build_run_report
from cardwarden.warehouse.loads import (
    BLACKLIST_LOADER,
    LOADERS,
    TERMINAL_LOADER,
    TRANSACTION_LOADER,
    build_landing_report,
    load_landing_folder,
    reload_transaction_day,
)
from cardwarden.warehouse.seed_report import report_seed_length_violations
from cardwarden.warehouse.store import TableStore
from cardwarden.warehouse.views import register_sql_views

_FED_TABLES = (TRANSACTIONS, TERMINALS, BLACKLIST, LEDGER)
_SUCCESSIVE_RUNS = (datetime(2024, 3, 1, 2), datetime(2024, 3, 4, 2))


def warehouse_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the warehouse, load the landing folder, run the rules and return the stored fraud report."""
    store, run_job = _build_daily_job(Extracts(spark, data_dir))
    run_job()
    store.refresh()
    return store.read(FRAUD_REPORT)


def second_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on 1 March 2024 and again on 4 March, when more files and corrections have arrived.

    Return, per run, each file's load status, each table's row count and the hits added by each rule.
    """
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts, *_FED_TABLES)
    landing_dir = create_temp_folder(spark, "landing")
    files = route_files(extracts.read(LANDING_FILES))
    resent_files = extracts.read(LATER_LANDING_FILES)
    is_second_batch = (col("feed_date") >= _SUCCESSIVE_RUNS[0].date()).eqNullSafe(True)
    batches = files.filter(~is_second_batch), union_all(
        [
            filter_new_keys(files.filter(is_second_batch), resent_files, "file_name"),
            resent_files,
        ]
    )
    reports = []
    for run_time, batch in zip(_SUCCESSIVE_RUNS, batches, strict=True):
        restore_files(batch, landing_dir)
        run_daily(spark, landing_dir, store.root, run_time, extracts)
        store.refresh()
        reports.append(build_run_report(store, landing_dir, run_time))
    return union_all(reports)


def reload_feed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the transactions of 21 February 2024 from that day's resent files and return the outcome per ID."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts, TRANSACTIONS, CARDS, LEDGER)
    return reload_transaction_day(
        store, restore_landing_folder(extracts), LAST_STORED_DAY, LOAD_RUN_TS
    )


def terminals_in_service_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL view of active terminals before and after the pending snapshots are loaded."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts, TERMINALS, LEDGER)
    register_sql_views(store, present=LOAD_RUN_TS)
    before = spark.sql("select 'before' as stage, * from terminals_in_service")
    load_landing_folder(
        store, restore_landing_folder(extracts), LOAD_RUN_TS, [TERMINAL_LOADER]
    )
    return before.union(
        spark.sql("select 'after' as stage, * from terminals_in_service")
    )


def check_seed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the seed values that exceed their column's length limit and return a summary per column."""
    extracts = Extracts(spark, data_dir)
    return report_seed_length_violations(create_scratch_warehouse(extracts), extracts)


def resume_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test crash recovery by failing the daily job after three of its data writes and restarting it each time.

    Return the row counts per table and day, which must match those of an uninterrupted run.
    """
    store, run_job = _build_daily_job(Extracts(spark, data_dir))
    for table in (TRANSACTIONS, TERMINALS, FRAUD_REPORT):
        with suppress(_SimulatedCrash):
            run_job(on_write=partial(_crash_after_write, table))
    run_job()

    store.refresh()
    date_cols = {
        TRANSACTIONS: "feed_date",
        TERMINALS: "effective_from",
        BLACKLIST: "entry_dt",
        FRAUD_REPORT: "event_dt",
        LEDGER: "run_ts",
    }
    table_dates = (
        prepend_constants(
            store.read(table).select(to_date(column).alias("day")),
            table_name=table.name,
        )
        for table, column in date_cols.items()
    )
    return (
        union_all(table_dates)
        .groupBy("table_name", "day")
        .agg(count("*").alias("row_count"))
    )


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse twice, a day apart, to check idempotency; return each table's size and audit status."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts)
    for run_time in (FIRST_RUN_TS, FIRST_RUN_TS + timedelta(days=1)):
        bootstrap(TableStore(spark, store.root), extracts, run_time)
    store.refresh()
    return table_status(store)


def seed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse and return the primary and foreign key of every accepted client, account and card."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts)
    bootstrap(store, extracts, FIRST_RUN_TS)
    return union_all(
        store.read(dimension.table).selectExpr(
            f"'{dimension.table.name}' as table_name",
            f"{dimension.key} as key_value",
            f"string({dimension.foreign_key or 'null'}) as parent_key",
        )
        for dimension in DIMENSIONS
    )


def process_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds from the landing folder and return each file's load status."""
    store, landing_dir = _load_all_feeds(Extracts(spark, data_dir))
    return build_landing_report(store, landing_dir, LOAD_RUN_TS)


def rejected_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder and return each rejected file with the reason to report to its sender."""
    store, _ = _load_all_feeds(Extracts(spark, data_dir))
    return (
        store.read(FILE_VALIDATION_RESULTS)
        .filter(isnotnull("reason"))
        .select("file_name", "feed", "feed_date", "reason")
    )


def load_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each pending transaction file all-or-nothing and return the appended transactions."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts, TRANSACTIONS, CARDS, LEDGER)
    results = load_landing_folder(
        store, restore_landing_folder(extracts), LOAD_RUN_TS, [TRANSACTION_LOADER]
    )
    return results[TRANSACTIONS].written


def load_terminal_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending terminal snapshots in date order and return the full updated history."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts, TERMINALS, LEDGER)
    load_landing_folder(
        store, restore_landing_folder(extracts), LOAD_RUN_TS, [TERMINAL_LOADER]
    )
    return format_history(store.read(TERMINALS))


def load_blacklist_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new passports from the pending blacklist workbooks and return the full updated blacklist."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts, BLACKLIST, LEDGER)
    load_landing_folder(
        store, restore_landing_folder(extracts), LOAD_RUN_TS, [BLACKLIST_LOADER]
    )
    return store.read(BLACKLIST)


class _SimulatedCrash(Exception):
    """Raised to simulate a crash between a data write and its metadata update."""


def _crash_after_write(wanted: Table, written: Table) -> None:
    if written is wanted:
        raise _SimulatedCrash(written.name)


def _build_daily_job(
    extracts: Extracts,
) -> tuple[TableStore, Callable[..., RunSummary]]:
    store = create_scratch_warehouse(extracts, *_FED_TABLES)
    return store, partial(
        run_daily,
        extracts.spark,
        restore_landing_folder(extracts),
        store.root,
        LOAD_RUN_TS,
        extracts,
    )


def _load_all_feeds(extracts: Extracts) -> tuple[TableStore, str]:
    store = create_scratch_warehouse(extracts, CARDS, *_FED_TABLES)
    landing_dir = restore_landing_folder(extracts)
    load_landing_folder(store, landing_dir, LOAD_RUN_TS, LOADERS)
    return store, landing_dir
