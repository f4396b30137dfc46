"""Point-in-time joins against a history table whose versions may overlap or have gaps.

Where non-deleted versions overlap, the one with the latest start takes precedence. Overlaps are resolved
before the join, so each row of the large table matches at most one version and needs no deduplication.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from cardwarden.functions.times import gap, interval, interval_to_seconds
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sequences import with_next
from cardwarden.operators.skew import HotKeys
from cardwarden.operators.versions import is_not_deleted
from cardwarden.scratch import materialize

_TICK = timedelta(microseconds=1)
_GRID_COLUMNS = ("_cells", "_origin", "_cell_seconds")


def build_disjoint_spans(history: DataFrame, key: str) -> DataFrame:
    """Return non-deleted versions with disjoint, inclusive validity intervals from ``span_from`` to ``span_to``.

    A version is valid until it ends or the next one starts. A version that ends after its successor, which
    only happens with corrupt data, may become valid again in the gaps left by later versions.
    """
    start = col("effective_from")
    end = col("effective_to")
    tick = interval(_TICK)
    valid_versions = history.filter(is_not_deleted() & (start <= end))
    versions_with_next = materialize(
        with_next(
            valid_versions, key, ["effective_from"], ["effective_from", "effective_to"]
        )
    )
    before_next_start = col("next_effective_from") - tick
    base_spans = versions_with_next.withColumns(
        {"span_from": start, "span_to": least(end, before_next_start)}
    )

    gaps = versions_with_next.filter(
        before_next_start.isNull() | (end < before_next_start)
    ).select(key, (end + tick).alias("hole_from"), before_next_start.alias("hole_to"))
    enclosing_versions = versions_with_next.filter(end > col("next_effective_to"))
    newer_window = (
        Window.partitionBy(key, "hole_from")
        .orderBy(start.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_spans = (
        lookup_join(
            gaps, enclosing_versions, key, where=col("hole_from").between(start, end)
        )
        .withColumn(
            "span_from", coalesce(F.max(end).over(newer_window) + tick, "hole_from")
        )
        .withColumn("span_to", least(end, "hole_to"))
        .filter(col("span_from") <= col("span_to"))
    )
    columns = [*history.columns, "span_from", "span_to"]
    return base_spans.select(*columns).unionByName(gap_spans.select(*columns))


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_column: str,
    salt_by: str | None = None,
    hot: HotKeys | None = None,
    many_versions: int = 32,
) -> DataFrame:
    """Left join each row to the version valid at its ``time_column``, with nulls if there is none.

    Each row is compared with every span of its key. To keep that cheap, keys with more than ``many_versions``
    versions are split into time buckets (cells) that become part of the join key. Other keys use a single
    bucket, with the same result. See ``lookup_join`` for ``salt_by`` and ``hot``.
    """
    grids = materialize(_build_time_grids(history, key, many_versions))
    spans = materialize(
        lookup_join(build_disjoint_spans(history, key), grids, key, "left")
        .withColumn("_cell", explode(sequence(_cell("span_from"), _cell("span_to"))))
        .drop(*_GRID_COLUMNS)
    )
    salt_options = (
        {"salt_by": salt_by, "hot": hot or HotKeys.of(df, key, salt_by)}
        if salt_by
        else {}
    )
    bucketed = (
        lookup_join(df, grids, key, "left", **salt_options)
        .withColumn("_cell", _cell(time_column))
        .drop(*_GRID_COLUMNS)
    )
    in_span = col(time_column).between(col("span_from"), col("span_to"))
    return lookup_join(
        bucketed, spans, [key, "_cell"], "left", in_span, **salt_options
    ).drop("_cell", "span_from", "span_to")


def _build_time_grids(history: DataFrame, key: str, many_versions: int) -> DataFrame:
    """Define about one time bucket per version for each key with more than ``many_versions`` versions."""
    range_seconds = interval_to_seconds(
        gap(F.min("effective_from"), F.max("effective_from"))
    )
    return (
        history.groupBy(key)
        .agg(
            count("*").alias("_cells"),
            F.min("effective_from").alias("_origin"),
            (range_seconds / count("*") + 1).alias("_cell_seconds"),
        )
        .filter(col("_cells") > many_versions)
    )


def _cell(time_column: str) -> Column:
    bucket_index = floor(
        interval_to_seconds(gap("_origin", time_column)) / col("_cell_seconds")
    )
    return least(greatest(bucket_index, lit(0)), "_cells")
