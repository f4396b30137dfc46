"""Table constraint checks. Parquet does not enforce constraints, so each check queries for violations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from cardwarden.functions.columns import any_of, first_matching_label
from cardwarden.functions.predicates import all_not_null


@dataclass(frozen=True)
class ColumnRules:
    """Validation rules for a feed's string columns. Null values pass every rule."""

    parsers: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    lengths: Mapping[str, int] = field(default_factory=dict)
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def type_faults(self) -> dict[str, Column]:
        """Return per-column conditions for values that fail to parse or exceed the length limit in code points."""
        unparsable = {
            name: all_not_null(name) & parse(name).isNull()
            for name, parse in self.parsers.items()
        }
        return unparsable | {
            name: length(name) > limit for name, limit in self.lengths.items()
        }

    def domain_faults(self) -> dict[str, Column]:
        """Return per-column conditions for values outside the allowed set."""
        return {
            name: ~col(name).isin(*allowed) for name, allowed in self.domains.items()
        }

    def first_fault(self) -> Column:
        """Return the first failing check, ``type`` or ``domain``, or null for a valid row."""
        return first_matching_label(
            {
                "type": any_of(self.type_faults().values()),
                "domain": any_of(self.domain_faults().values()),
            }
        )


def explode_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``problem``."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    return df.withColumn("problem", explode(labels)).filter(all_not_null("problem"))


def count_invalid_values(
    df: DataFrame, conditions: Mapping[str, Column], by: str
) -> DataFrame:
    """Count rows per ``by``, column name and invalid value, checking all columns in a single scan."""
    violations = [
        struct(
            lit(name).alias("column_name"),
            when(is_invalid, col(name)).alias("bad_value"),
        )
        for name, is_invalid in conditions.items()
    ]
    return (
        df.select(by, inline(array(*violations)))
        .filter(all_not_null("bad_value"))
        .groupBy(by, "column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def find_key_violations(
    df: DataFrame,
    keys: Sequence[str],
    group_columns: Sequence[str] = (),
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return keys that are ``null``, ``repeated`` within their group or already ``stored``, with ``row_count``.

    The keys in ``existing`` must be unique.
    """
    key_counts = df.groupBy(*group_columns, *keys).agg(count("*").alias("row_count"))
    conditions = {
        "null": ~all_not_null(*keys),
        "repeated": all_not_null(*keys) & (col("row_count") > 1),
    }
    if existing is not None:
        key_counts = key_counts.join(
            existing.select(*keys, lit(True).alias("_stored")), list(keys), "left"
        )
        conditions["stored"] = col("_stored")
    return explode_violations(key_counts, conditions).select(
        *group_columns, *keys, "problem", "row_count"
    )


def find_missing_foreign_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each orphaned foreign key as ``missing_value``, with its ``row_count``. Nulls are ignored."""
    return (
        child_df.filter(all_not_null(foreign_key))
        .groupBy(col(foreign_key).alias("missing_value"))
        .agg(count("*").alias("row_count"))
        .join(
            parent_df.select(col(parent_key).alias("missing_value")).distinct(),
            "missing_value",
            "left_anti",
        )
    )
