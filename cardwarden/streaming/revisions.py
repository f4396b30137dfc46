"""Append-only changelogs of inserts and retractions, for results that late-arriving rows can change."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardwarden.functions.columns import prepend_constants, union_all
from cardwarden.operators.joins import lookup_join
from cardwarden.schemas import Table
from cardwarden.streaming.sink import partition_by_day
from cardwarden.warehouse.store import WriteTransaction, TableStore, TableView


class ChangelogTable:
    """A changelog partitioned by the day of ``time``. Each ``log`` row has a ``sign``: 1 (insert) or -1 (retract)."""

    def __init__(self, name: str, columns: Mapping[str, str], key: str, time: str):
        self.name, self.key, self.time = name, key, time
        self._rows = Table(name, columns)
        self.log = Table(
            name, {**columns, "sign": "int", "day": "date"}, partition_by="day"
        )

    def read(self, store: TableView) -> DataFrame:
        """Return the current rows, with retractions applied."""
        return self._net(store.read(self.log)).drop("sign")

    def within(
        self, store: TableView, key_bounds: DataFrame, since: date, where: Column
    ) -> DataFrame:
        """Return current rows from day ``since`` onward that match ``key_bounds`` on the key and satisfy ``where``."""
        return self._net(
            lookup_join(
                store.read(self.log, since), key_bounds, self.key, "left_semi", where
            )
        ).drop("sign")

    def revise(
        self, txn: WriteTransaction, old_df: DataFrame, new_df: DataFrame
    ) -> None:
        """Replace the current rows in ``old_df`` with ``new_df``, writing only the difference."""
        deltas = [
            prepend_constants(self._rows.conform(df), sign=sign)
            for sign, df in ((-1, old_df), (1, new_df))
        ]
        txn.append(self.log, partition_by_day(self._net(union_all(deltas)), self.time))

    def compact(self, store: TableStore) -> None:
        """Remove retracted rows from the log. Run only while the stream is stopped."""
        with store.change() as txn:
            txn.replace(
                self.log, partition_by_day(self._net(txn.read(self.log)), self.time)
            )

    def _net(self, changelog: DataFrame) -> DataFrame:
        return (
            changelog.groupBy(*self._rows.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter(col("sign") != 0)
        )
