"""Warehouse loads for feed rows already extracted from their source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwarden.feeds import terminals, transactions
from cardwarden.feeds.delivery import Delivery
from cardwarden.plans.setting import (
    LOAD_RUN_TS,
    format_history,
    create_scratch_warehouse,
)
from cardwarden.schemas import (
    BLACKLIST,
    BLACKLIST_FEED,
    CARDS,
    TERMINAL_FEED,
    TERMINALS,
    TRANSACTION_FEED,
    TRANSACTIONS,
)
from cardwarden.sources.extracts import Extracts
from cardwarden.warehouse.audit import table_status
from cardwarden.warehouse.loads import (
    BLACKLIST_LOADER,
    LOADERS,
    TERMINAL_LOADER,
    TRANSACTION_LOADER,
    load_rows,
    replace_history,
    load_valid_lines,
    stage_lines,
)


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with the parsed transaction lines and return it."""
    extracts = Extracts(spark, data_dir)
    return stage_lines(
        create_scratch_warehouse(extracts), extracts.read(TRANSACTION_FEED)
    )


def append_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid transaction files to the fact table and return the appended rows."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(extracts, TRANSACTIONS, CARDS)
    return load_rows(
        warehouse, TRANSACTION_LOADER, extracts.read(TRANSACTION_FEED), LOAD_RUN_TS
    ).written


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid lines, even from invalid files, and return the quarantined lines with their rejection reasons."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(extracts, TRANSACTIONS, CARDS)
    quarantined = load_valid_lines(
        warehouse, extracts.read(TRANSACTION_FEED), LOAD_RUN_TS
    )
    return quarantined.select(
        "file_name", "line_no", "feed_date", "transaction_id", "reason"
    )


def reconcile_transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction file's validation result with its delivered and loaded row counts and amounts."""
    extracts = Extracts(spark, data_dir)
    lines = extracts.read(TRANSACTION_FEED)
    return transactions.compute_control_totals(
        lines, transactions.admit(Delivery.of_rows(lines), extracts).verdicts
    )


def scd2_apply_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the terminal snapshots into the stored SCD2 history and return the full updated history."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(extracts, TERMINALS)
    load_rows(warehouse, TERMINAL_LOADER, extracts.read(TERMINAL_FEED), LOAD_RUN_TS)
    return format_history(warehouse.read(TERMINALS))


def rebuild_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a non-overlapping SCD2 history from the snapshots alone, using null-safe change detection."""
    extracts = Extracts(spark, data_dir)
    delivery = Delivery.of_rows(extracts.read(TERMINAL_FEED))
    history = terminals.merge_snapshots(
        TERMINALS.empty(spark), delivery, terminals.CLEAN_MERGE
    ).rows
    return format_history(
        replace_history(create_scratch_warehouse(extracts), history, LOAD_RUN_TS)
    )


def merge_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new passports from all valid blacklist files and return the full updated blacklist."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(extracts, BLACKLIST)
    load_rows(warehouse, BLACKLIST_LOADER, extracts.read(BLACKLIST_FEED), LOAD_RUN_TS)
    return warehouse.read(BLACKLIST)


def audit_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds and return the updated audit records with each table's size."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(
        extracts, TRANSACTIONS, TERMINALS, BLACKLIST, CARDS
    )
    for loader in LOADERS:
        load_rows(warehouse, loader, extracts.read(loader.feed_rows), LOAD_RUN_TS)
    return table_status(warehouse)
