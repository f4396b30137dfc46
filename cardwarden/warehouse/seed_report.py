"""Check seed values against warehouse column lengths. Violations are only reported; seeding stores values unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from cardwarden.functions.columns import prepend_constants, union_all
from cardwarden.operators.constraints import ColumnRules, count_invalid_values
from cardwarden.schemas import SEED_VIOLATIONS, TableSource
from cardwarden.sources.extracts import get_extract_name
from cardwarden.warehouse.bootstrap import DIMENSIONS, Dimension
from cardwarden.warehouse.store import TableStore


def report_seed_length_violations(store: TableStore, seed: TableSource) -> DataFrame:
    """Overwrite ``SEED_VIOLATIONS`` with all over-length values, untruncated, and return one summary row per text column."""
    violations, summaries = [], []
    for dimension in DIMENSIONS:
        seed_df = seed.read(dimension.table)
        table_name = get_extract_name(dimension.table)
        invalid_df = count_invalid_values(
            seed_df,
            ColumnRules(lengths=dimension.lengths).type_faults(),
            by=dimension.key,
        )
        violations.append(
            prepend_constants(
                invalid_df.withColumnRenamed(dimension.key, "row_key"),
                table_name=table_name,
            )
        )
        summaries.append(
            prepend_constants(
                _summarize_lengths(seed_df, dimension), table_name=table_name
            )
        )
    with store.change() as change:
        change.replace(SEED_VIOLATIONS, union_all(violations))
    return union_all(summaries)


def _summarize_lengths(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Compute length statistics in one scan. The global aggregation yields a row per column even for an empty table."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(limit).alias("allowed_length"),
            count(name).alias("filled_rows"),
            F.max(length(name)).alias("max_length"),
            count_if(length(name) > limit).alias("bad_rows"),
            F.min(when(length(name) > limit, col(dimension.key))).alias(
                "first_bad_key"
            ),
        )
        for name, limit in dimension.lengths.items()
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
