"""Load audit: tracks each table's last load time, including loads that changed nothing."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from cardwarden.concurrency import run_concurrently
from cardwarden.functions.columns import union_all
from cardwarden.functions.times import NEVER_LOADED, moment
from cardwarden.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    FRAUD_REPORT,
    LOAD_AUDIT,
    TERMINALS,
    TRANSACTIONS,
    Table,
)
from cardwarden.warehouse.store import WriteTransaction, TableStore, TableView

AUDITED_TABLES = (
    CLIENTS,
    ACCOUNTS,
    CARDS,
    TERMINALS,
    TRANSACTIONS,
    BLACKLIST,
    FRAUD_REPORT,
)


def read_audit(store: TableView) -> DataFrame:
    """Return one row per audited table, defaulting to ``NEVER_LOADED`` if the audit has not been written yet."""
    if store.was_written(LOAD_AUDIT):
        return store.read(LOAD_AUDIT)
    table_names = explode(lit([table.name for table in AUDITED_TABLES])).alias(
        "table_name"
    )
    return store.spark.range(0, 1, numPartitions=1).select(
        table_names, moment(NEVER_LOADED).alias("last_update")
    )


def record_load(
    change: WriteTransaction, tables: Iterable[Table], run_time: datetime
) -> None:
    """Set the tables' last load time in the same transaction that loads them."""
    is_loaded = col("table_name").isin([table.name for table in tables])
    last_update = when(is_loaded, moment(run_time)).otherwise(col("last_update"))
    change.replace(
        LOAD_AUDIT, read_audit(change).withColumn("last_update", last_update)
    )


def append_audited(
    store: TableStore, table: Table, df: DataFrame, run_time: datetime
) -> DataFrame:
    """Append ``df`` and update the table's load time in one transaction. Return the rows as stored."""
    with store.change() as txn:
        writes = partial(txn.append, table, df), partial(
            record_load, txn, [table], run_time
        )
        return run_concurrently(store.spark, writes)[0]


def restore_audit(store: TableStore, load_history: DataFrame) -> None:
    """Merge ``load_history`` into the audit, keeping the latest ``last_update`` per ``table_name``."""
    all_loads = read_audit(store).unionByName(LOAD_AUDIT.conform(load_history))
    with store.change() as txn:
        txn.replace(
            LOAD_AUDIT,
            all_loads.groupBy("table_name").agg(
                F.max("last_update").alias("last_update")
            ),
        )


def table_status(store: TableView) -> DataFrame:
    """Return the load audit with each table's ``row_count``."""
    counts = [
        store.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in AUDITED_TABLES
    ]
    return union_all(counts).join(read_audit(store), "table_name")
