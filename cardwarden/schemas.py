"""Table schemas for the warehouse and the three daily feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema. ``partition_by`` names a non-null date column."""

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"cast({name} as {dtype}) as {name}"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"cast(null as {dtype}) as {name}" for name, dtype in self.columns.items()
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)


class TableSource(Protocol):
    """Interface for reading tables from a source such as a folder of Parquet extracts or a warehouse."""

    def read(self, table: Table) -> DataFrame: ...


_SCD2_COLUMNS = {
    "effective_from": "timestamp_ntz",
    "effective_to": "timestamp_ntz",
    "deleted_flg": "int",
}
_FILE_COLUMNS = {"file_name": "string", "feed_date": "date"}

TERMINAL_ATTRIBUTES = ("terminal_type", "terminal_city", "terminal_address")
TERMINAL_FIELDS = ("terminal_id", *TERMINAL_ATTRIBUTES)
TRANSACTION_FIELDS = (
    "transaction_id",
    "transaction_date",
    "card_num",
    "oper_type",
    "amount",
    "oper_result",
    "terminal",
)

CLIENTS = Table(
    "clients",
    {
        "client_id": "string",
        "last_name": "string",
        "first_name": "string",
        "patronymic": "string",
        "date_of_birth": "date",
        "passport_num": "string",
        "passport_valid_to": "date",
        "phone": "string",
        **_SCD2_COLUMNS,
    },
)
ACCOUNTS = Table(
    "accounts",
    {"account_num": "string", "valid_to": "date", "client": "string", **_SCD2_COLUMNS},
)
CARDS = Table("cards", {"card_num": "string", "account_num": "string", **_SCD2_COLUMNS})
TERMINALS = Table(
    "terminals", {**dict.fromkeys(TERMINAL_FIELDS, "string"), **_SCD2_COLUMNS}
)
TRANSACTIONS = Table(
    "transactions",
    {
        "trans_id": "bigint",
        "trans_date": "timestamp_ntz",
        "card_num": "string",
        "oper_type": "string",
        "amt": "decimal(16,2)",
        "oper_result": "string",
        "terminal": "string",
        "feed_date": "date",
    },
    partition_by="feed_date",
)
BLACKLIST = Table("blacklist", {"passport_num": "string", "entry_dt": "date"})
FRAUD_REPORT = Table(
    "fraud_report",
    {
        "event_dt": "timestamp_ntz",
        "passport": "string",
        "fio": "string",
        "phone": "string",
        "event_code": "int",
        "event_type": "string",
        "report_dt": "timestamp_ntz",
    },
)
FRAUD_LABELS = Table("fraud_labels", {"trans_id": "bigint", "is_fraud": "int"})

LEDGER = Table("ledger", {"file_name": "string", "run_ts": "timestamp_ntz"})
LOAD_AUDIT = Table(
    "load_audit", {"table_name": "string", "last_update": "timestamp_ntz"}
)
FILE_VALIDATION_RESULTS = Table(
    "file_verdicts",
    {
        **_FILE_COLUMNS,
        "feed": "string",
        "data_rows": "bigint",
        "reason": "string",
        "run_ts": "timestamp_ntz",
    },
)

TRANSACTION_FEED = Table(
    "transaction_feed",
    {
        **dict.fromkeys(TRANSACTION_FIELDS, "string"),
        **_FILE_COLUMNS,
        "line_no": "bigint",
    },
)
TERMINAL_FEED = Table(
    "terminal_feed", {**dict.fromkeys(TERMINAL_FIELDS, "string"), **_FILE_COLUMNS}
)
BLACKLIST_FEED = Table("blacklist_feed", {**BLACKLIST.columns, **_FILE_COLUMNS})
LANDING_FILES = Table("landing_files", {"file_name": "string", "content": "binary"})
LATER_LANDING_FILES = Table("later_landing_files", LANDING_FILES.columns)
NETWORK_TRANSACTIONS = Table("network_transactions", TRANSACTIONS.columns)

STAGED_TRANSACTIONS = Table(
    "staged_transactions",
    {
        "file_name": "string",
        "line_no": "bigint",
        **{
            name: dtype
            for name, dtype in TRANSACTIONS.columns.items()
            if name != "feed_date"
        },
        "malformed": "boolean",
    },
)
QUARANTINE = Table("quarantine", {**TRANSACTION_FEED.columns, "reason": "string"})
SEED_VIOLATIONS = Table(
    "seed_misfits",
    {
        **dict.fromkeys(
            ("table_name", "column_name", "row_key", "bad_value"), "string"
        ),
        "row_count": "bigint",
    },
)
