"""Ordered window operations per key that avoid sorting an entire hot key in a single task.

``Window.partitionBy(key)`` sends all rows of a key to one task, and adaptive query execution cannot split it.
These operators instead range-partition the rows by (key, order) into evenly sized partitions (``_slice``),
so a hot key spans as many partitions as it needs, even if all its rows have the same timestamp. Only a small
amount of boundary data is then passed between partitions.

``order_by`` must uniquely identify a row within its key. Null keys are treated as a single group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from cardwarden.functions.columns import ColumnOrName
from cardwarden.operators.joins import null_safe_join
from cardwarden.operators.skew import get_shuffle_partitions
from cardwarden.scratch import materialize

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITIONS_PER_PARTITION = 1 << 33


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Add ``prev_<column>_<n>``, the value ``n`` rows earlier, for ``n`` from 1 to ``depth``."""
    lag_specs = {
        f"prev_{column}_{n}": (column, n)
        for n in range(1, depth + 1)
        for column in columns
    }
    return _with_partitioned_lead(
        df, key, [desc(column) for column in order_by], lag_specs
    )


def with_next(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<column>``, the value in the next row."""
    lead_specs = {f"next_{column}": (column, 1) for column in columns}
    return _with_partitioned_lead(
        df, key, [asc(column) for column in order_by], lead_specs
    )


def with_running_sum(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Add ``output_column``, the cumulative sum of the non-null ``value`` per key, including the current row."""
    partitioned = materialize(
        df.repartitionByRange(key, *order_by).withColumn("_slice", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first key can start in an earlier partition, so this has at most one row per partition.
    preceding_totals = (
        partitioned.groupBy(key, "_slice")
        .agg(F.sum(value).alias("_total"))
        .select(key, "_slice", F.sum("_total").over(preceding_window).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        null_safe_join(
            partitioned, broadcast(preceding_totals), [key, "_slice"], "left"
        )
        .withColumn(
            output_column,
            F.sum(value).over(running_window) + coalesce("_carried", lit(0)),
        )
        .drop("_slice", "_carried")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark applies the limit both before and after the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def _with_partitioned_lead(
    df: DataFrame,
    key: str,
    sort_exprs: Sequence[Column],
    lead_specs: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Compute ``lead`` over range partitions by replicating each one's first rows to the preceding partitions.

    Only the last range partition can be empty, so a lookahead of ``depth`` rows reaches at most
    ``depth`` partitions ahead and needs only the first ``depth`` rows of each.
    """
    depth = max(offset for _, offset in lead_specs.values())
    is_leading_row = monotonically_increasing_id() % _POSITIONS_PER_PARTITION < depth
    window = Window.partitionBy(key, "_slice").orderBy(*sort_exprs)
    return (
        df.repartitionByRange(key, *sort_exprs)
        .sortWithinPartitions(key, *sort_exprs)
        .withColumns(
            {
                "_home": spark_partition_id(),
                "_loans": when(is_leading_row, depth).otherwise(0),
            }
        )
        .withColumn("_slice", explode(sequence(col("_home") - col("_loans"), "_home")))
        .repartitionById(get_shuffle_partitions(df), "_slice")
        .withColumns(
            {
                name: lead(column, offset).over(window)
                for name, (column, offset) in lead_specs.items()
            }
        )
        .filter(col("_slice") == col("_home"))
        .drop("_home", "_loans", "_slice")
    )
