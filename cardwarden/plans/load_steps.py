"""Individual feed load steps, for inspecting intermediate results when debugging a load."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from cardwarden.feeds import terminals, transactions
from cardwarden.feeds.delivery import FILE_KEY, Delivery
from cardwarden.feeds.terminals import DAILY_MERGE
from cardwarden.functions import parsing, times
from cardwarden.functions.columns import add_missing_columns
from cardwarden.operators import joins, versions
from cardwarden.plans.setting import LOAD_RUN_TS, format_history
from cardwarden.schemas import (
    BLACKLIST,
    BLACKLIST_FEED,
    TERMINAL_FEED,
    TERMINALS,
    TRANSACTION_FEED,
    TRANSACTION_FIELDS,
    TRANSACTIONS,
)
from cardwarden.scratch import materialize
from cardwarden.sources.extracts import Extracts

_LINE = ("file_name", "line_no")


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the transaction fields and rename them to the fact table's columns, leaving the values as strings."""
    return (
        _read_transaction_feed(spark, data_dir)
        .select(*TRANSACTION_FIELDS)
        .withColumnsRenamed(transactions.COLUMN_MAPPING)
    )


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw amount string and its parsed decimal value."""
    return _read_transaction_feed(spark, data_dir).select(
        *_LINE, "amount", parsing.parse_amount("amount").alias("amt")
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw transaction date and its parsed timestamp."""
    parsed = parsing.parse_timestamp("transaction_date").alias("trans_date")
    return _read_transaction_feed(spark, data_dir).select(
        *_LINE, "transaction_date", parsed
    )


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every line to the fact table schema without validation; values that fail to convert become null."""
    return TRANSACTIONS.conform(
        transactions.parse_lines(_read_transaction_feed(spark, data_dir))
    )


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered transaction files with their sizes and shared run timestamp."""
    return Delivery.of_rows(_read_transaction_feed(spark, data_dir)).files.withColumn(
        "run_ts", times.moment(LOAD_RUN_TS)
    )


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminal snapshot rows with default values for missing SCD2 columns."""
    snapshots = Extracts(spark, data_dir).read(TERMINAL_FEED)
    return format_history(
        add_missing_columns(snapshots, versions.version_defaults(LOAD_RUN_TS))
    )


def unseen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blacklist feed rows whose passport is not yet in the blacklist table."""
    extracts = Extracts(spark, data_dir)
    new_entries = joins.filter_new_keys(
        extracts.read(BLACKLIST_FEED), extracts.read(BLACKLIST), "passport_num"
    )
    return new_entries.select(*FILE_KEY, *BLACKLIST.columns)


def diff_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminals in each snapshot that have no current version."""
    return _diff_snapshots(spark, data_dir, "new", values="new")


def diff_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per snapshot, the new values of terminals that differ from their current version."""
    return _diff_snapshots(spark, data_dir, "changed", values="new")


def diff_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active terminals that are missing from each snapshot."""
    return _diff_snapshots(spark, data_dir, "deleted", values="old")


def materialize_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the changes from applying the valid snapshots in order, before the history is overwritten."""
    extracts = Extracts(spark, data_dir)
    history = extracts.read(TERMINALS)
    snapshots = extracts.read(TERMINAL_FEED)
    accepted_dates = terminals.get_accepted_dates(
        terminals.validate_files(history, Delivery.of_rows(snapshots))
    )
    return materialize(
        DAILY_MERGE.changes(
            history, terminals.add_snapshot_time(snapshots), accepted_dates
        )
    )


def versions_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored open versions that the snapshot changes supersede, with the time each is superseded."""
    annotated_history = DAILY_MERGE.with_superseding_time(
        Extracts(spark, data_dir).read(TERMINALS), materialize_changes(spark, data_dir)
    )
    return annotated_history.filter(isnotnull("superseded_at")).select(
        "terminal_id", "effective_from", "superseded_at"
    )


def closing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored terminal version with the expected end time of its previous version."""
    history = Extracts(spark, data_dir).read(TERMINALS)
    return history.select(
        "terminal_id",
        "effective_from",
        times.version_end_time("effective_from").alias("previous_end"),
    )


def scd2_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after applying only SCD2 inserts, for snapshot terminals with no current version."""
    return _merge_change_type(spark, data_dir, "new")


def scd2_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after applying only SCD2 updates, for active terminals whose attributes changed."""
    return _merge_change_type(spark, data_dir, "changed")


def scd2_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after applying only SCD2 soft deletes, for active terminals missing from a snapshot."""
    return _merge_change_type(spark, data_dir, "deleted")


def _read_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extracts(spark, data_dir).read(TRANSACTION_FEED)


def _diff_snapshots(
    spark: SparkSession, data_dir: str, change_type: str, values: str
) -> DataFrame:
    extracts = Extracts(spark, data_dir)
    preview = DAILY_MERGE.preview(
        extracts.read(TERMINALS),
        terminals.add_snapshot_time(extracts.read(TERMINAL_FEED)),
    )
    return preview.filter(col("change_type") == change_type).select(
        "snapshot_time", "terminal_id", f"{values}.*"
    )


def _merge_change_type(
    spark: SparkSession, data_dir: str, change_type: str
) -> DataFrame:
    extracts = Extracts(spark, data_dir)
    merge = replace(DAILY_MERGE, applied=[change_type])
    delivery = Delivery.of_rows(extracts.read(TERMINAL_FEED))
    return format_history(
        terminals.merge_snapshots(extracts.read(TERMINALS), delivery, merge).rows
    )
