"""Warehouse initialization. Every step is idempotent and skips work that is already done."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from cardwarden.functions.columns import (
    prepend_constants,
    union_all,
    add_missing_columns,
)
from cardwarden.operators.constraints import find_key_violations
from cardwarden.operators.joins import with_exists_flag
from cardwarden.operators.versions import version_defaults
from cardwarden.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    FILE_VALIDATION_RESULTS,
    LEDGER,
    LOAD_AUDIT,
    Table,
    TableSource,
)
from cardwarden.sources.extracts import Extracts
from cardwarden.warehouse.audit import AUDITED_TABLES, append_audited, read_audit
from cardwarden.warehouse.store import TableStore

log = logging.getLogger(__name__)


class SeedError(ValueError):
    """Raised before anything is seeded if the seed data violates a primary key constraint."""


@dataclass(frozen=True)
class Dimension:
    """A seeded dimension table with its primary key, string length limits and optional foreign key to a parent."""

    table: Table
    key: str
    lengths: Mapping[str, int]
    foreign_key: str | None = None
    parent: Dimension | None = None


# Keys and maximum column lengths (in code points) of the seeded tables.
_CLIENTS = Dimension(
    CLIENTS,
    "client_id",
    {
        "client_id": 8,
        "last_name": 128,
        "first_name": 128,
        "patronymic": 128,
        "passport_num": 11,
        "phone": 16,
    },
)
_ACCOUNTS = Dimension(
    ACCOUNTS, "account_num", {"account_num": 20, "client": 8}, "client", _CLIENTS
)
_CARDS = Dimension(
    CARDS, "card_num", {"card_num": 19, "account_num": 20}, "account_num", _ACCOUNTS
)
DIMENSIONS = (_CLIENTS, _ACCOUNTS, _CARDS)


def bootstrap(store: TableStore, seed: TableSource | None, run_time: datetime) -> None:
    """Seed any empty dimensions if ``seed`` is given, then create the missing tables."""
    if seed is not None:
        seed_dimensions(store, seed, run_time)
    create_tables(store)


def create_tables(store: TableStore) -> None:
    """Create the typed tables and the load audit if they do not exist."""
    with store.change() as txn:
        for table in (*AUDITED_TABLES, LEDGER, FILE_VALIDATION_RESULTS):
            txn.create(table)
        if not txn.was_written(LOAD_AUDIT):
            txn.replace(LOAD_AUDIT, read_audit(txn))


def adopt(store: TableStore, extracts: Extracts, *tables: Table) -> list[Table]:
    """Attach extracts in place as the initial data of any ``tables`` not yet written, and return those tables."""
    unwritten_tables = [table for table in tables if not store.was_written(table)]
    with store.change() as txn:
        for table in unwritten_tables:
            txn.attach(table, extracts.path(table))
    return unwritten_tables


def seed_dimensions(store: TableStore, seed: TableSource, run_time: datetime) -> None:
    """Load clients, accounts and cards once, parent tables first. Orphan rows are dropped.

    Each table is committed separately, so a rerun skips the seeded tables and loads the rest.
    """
    unseeded = [
        dimension for dimension in DIMENSIONS if not store.was_written(dimension.table)
    ]
    if unseeded:
        _validate_primary_keys(seed, unseeded)
    for dimension in unseeded:
        seed_df = add_missing_columns(
            seed.read(dimension.table), version_defaults(run_time)
        )
        append_audited(
            store,
            dimension.table,
            _filter_orphan_rows(seed_df, dimension, store),
            run_time,
        )
        log.info("Seeded %s", dimension.table.name)


def _validate_primary_keys(seed: TableSource, dimensions: list[Dimension]) -> None:
    violations = union_all(
        prepend_constants(
            find_key_violations(seed.read(dimension.table), [dimension.key]),
            key=dimension.key,
        )
        for dimension in dimensions
    )
    if (
        summary := violations.groupBy("key", "problem")
        .agg(F.sum("row_count"))
        .collect()
    ):
        raise SeedError(
            "; ".join(
                f"{key} is {problem} in {count} rows"
                for key, problem, count in sorted(summary)
            )
        )


def _filter_orphan_rows(
    df: DataFrame, dimension: Dimension, store: TableStore
) -> DataFrame:
    if dimension.parent is None:
        return df
    parent_keys = store.read(dimension.parent.table).select(
        col(dimension.parent.key).alias(dimension.foreign_key)
    )
    flagged_df = with_exists_flag(df, parent_keys, dimension.foreign_key, "has_parent")
    return flagged_df.filter(col("has_parent") | isnull(dimension.foreign_key))
