"""Reader for a folder of Parquet extracts, with one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwarden.folders import Folder
from cardwarden.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    LEDGER,
    TERMINALS,
    TRANSACTIONS,
    Table,
)

_EXTRACT_NAMES = {
    CLIENTS: "bank_clients",
    ACCOUNTS: "bank_accounts",
    CARDS: "bank_cards",
    TERMINALS: "terminal_history",
    TRANSACTIONS: "card_transactions",
    BLACKLIST: "passport_blacklist",
    LEDGER: "load_ledger",
}


def get_extract_name(table: Table) -> str:
    return _EXTRACT_NAMES.get(table, table.name)


@dataclass(frozen=True)
class Extracts:
    """Reads extracts using the declared schemas, avoiding a schema inference job per table.

    Set ``infer_schemas`` to use the files' own schemas, so that missing columns can be given defaults.
    """

    spark: SparkSession
    folder: str
    infer_schemas: bool = False

    def path(self, table: Table) -> str:
        return f"{self.folder}/{get_extract_name(table)}.parquet"

    def holds(self, table: Table) -> bool:
        return Folder(self.spark, self.path(table)).exists()

    def read(self, table: Table) -> DataFrame:
        reader = (
            self.spark.read if self.infer_schemas else self.spark.read.schema(table.ddl)
        )
        return reader.parquet(self.path(table))
