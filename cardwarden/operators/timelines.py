"""Lag and lead per key in a single shuffle, for large tables with known hot keys.

Regular keys use a plain window. Hot keys and the null key are split into time buckets (``_stretch``) that go to
different tasks, and only the few rows at the bucket boundaries are processed a second time. Rows with the same
key and second share a bucket; ``sequences`` needs neither timestamps nor known hot keys, but shuffles twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    when,
)

from cardwarden.functions.times import gap, moment, interval_to_seconds
from cardwarden.operators.skew import HotKeys, get_shuffle_partitions
from cardwarden.scratch import materialize


@dataclass(frozen=True)
class Timelines:
    """``rows`` keyed by ``hot.column``. ``order`` must start with a non-null timestamp and be unique per key."""

    rows: DataFrame
    hot: HotKeys
    order: Sequence[str]
    forks: Sequence[str] = ()

    @classmethod
    def of(
        cls, df: DataFrame, hot: HotKeys, order: Sequence[str], buckets_per_day: int = 1
    ) -> Timelines:
        seconds = interval_to_seconds(gap(moment(date.min), order[0]))
        time_bucket = when(
            hot.is_hot() | isnull(hot.column), floor(seconds * buckets_per_day / 86_400)
        )
        salt = pmod(coalesce("_stretch", lit(0)), hot.piece_count())
        return cls(
            df.withColumn("_stretch", time_bucket).withColumn("_piece", salt),
            hot,
            order,
        )

    def keeping(self, *columns: str) -> Timelines:
        """Select only ``columns`` and the columns needed for partitioning and ordering."""
        projected = self.rows.select(
            self.hot.column, *self.forks, *self.order, *columns, "_stretch", "_piece"
        )
        return replace(self, rows=projected)

    def forked(self, column: str, values: Sequence[object]) -> Timelines:
        """Replicate each key's timeline once for each of the ``values`` of a new ``column``.

        Rows are replicated after the shuffle, and the partition count is scaled to match so that sorts do not grow.
        """
        num_partitions = len(values) * get_shuffle_partitions(self.rows)
        repartitioned = self.rows.repartition(
            num_partitions, self.hot.column, "_piece", "_stretch"
        )
        replicated = repartitioned.withColumn(column, explode(array(*map(lit, values))))
        return replace(self, rows=replicated, forks=(*self.forks, column))

    def joined(self, dimension: DataFrame) -> Timelines:
        """Left join a dimension with one row per key. If the join shuffles, the window reuses its partitioning."""
        replicated = dimension.withColumn("_piece", self.hot.each_piece())
        return replace(
            self, rows=self.rows.join(replicated, [self.hot.column, "_piece"], "left")
        )

    def with_previous(
        self, columns: Sequence[str], depth: int = 1, where: Column | None = None
    ) -> DataFrame:
        """Add ``prev_<column>_<n>`` for ``n`` from 1 to ``depth``.

        If ``where`` is given, only matching rows are returned. They are materialized together with the
        boundary rows, which avoids rescanning the hot keys.
        """
        lag_specs = {
            f"prev_{column}_{n}": (column, n)
            for n in range(1, depth + 1)
            for column in columns
        }
        return self._with_rows_behind(
            [asc(column) for column in self.order], lag_specs, where
        )

    def with_next(self, columns: Sequence[str]) -> DataFrame:
        """Add ``next_<column>``, the value in the next row."""
        lead_specs = {f"next_{column}": (column, 1) for column in columns}
        return self._with_rows_behind(
            [desc(column) for column in self.order], lead_specs
        )

    def _with_rows_behind(
        self,
        sort_exprs: Sequence[Column],
        lag_specs: Mapping[str, tuple[str, int]],
        where: Column | None = None,
    ) -> DataFrame:
        def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: lag(column, offset).over(window)
                for name, (column, offset) in lag_specs.items()
            }

        keys = (self.hot.column, *self.forks)
        depth = max(offset for _, offset in lag_specs.values())
        bucket_window = Window.partitionBy(*keys, "_piece", "_stretch").orderBy(
            *sort_exprs
        )
        is_bucketed = isnotnull("_stretch")
        boundary_flags = {
            "_opens": is_bucketed & lag("_piece", depth).over(bucket_window).isNull(),
            "_closes": is_bucketed & lead("_piece", depth).over(bucket_window).isNull(),
        }
        df = self.rows.withColumns(build_lag_columns(bucket_window) | boundary_flags)
        is_boundary = col("_opens") | col("_closes")
        if where is not None:
            df = materialize(df.filter(where | is_boundary))
        boundary_rows = df.filter(is_boundary).withColumns(
            build_lag_columns(Window.partitionBy(*keys).orderBy(*sort_exprs))
        )
        result = (
            df.filter(~col("_opens"))
            .union(boundary_rows.filter("_opens"))
            .drop("_stretch", "_piece", *boundary_flags)
        )
        return result if where is None else result.filter(where)
