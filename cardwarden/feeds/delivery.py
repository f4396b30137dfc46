"""Input and output types for a feed load, and file-level validation helpers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from cardwarden.functions.columns import union_all
from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize

# Composite key that identifies a file and defines the load order.
FILE_KEY = ("feed_date", "file_name")


def file_batch_key() -> Column:
    """Return the file key as the ``batch`` struct expected by the admission operators."""
    return struct(*FILE_KEY).alias("batch")


@dataclass(frozen=True)
class Delivery:
    """Input files for one feed. Summing ``tallies`` per file gives its ``data_rows`` count, or null if unreadable."""

    tallies: DataFrame
    rows: DataFrame

    @classmethod
    def of_rows(cls, df: DataFrame) -> Delivery:
        """Build a delivery from previously read rows that include their file name and feed date."""
        return cls(df.select(*FILE_KEY, lit(1).alias("data_rows")), df)

    @classmethod
    def of_scan(cls, expected_files: DataFrame, raw_df: DataFrame) -> Delivery:
        """Build a delivery from reader output, materializing it so that each file is parsed only once."""
        staged_df = materialize(
            lookup_join(raw_df, expected_files.select(*FILE_KEY), "file_name")
        )
        row_counts = staged_df.select(
            *FILE_KEY, (~col("is_header")).cast("int").alias("data_rows")
        )
        return cls(
            union_all([expected_files.select(*FILE_KEY), row_counts]),
            data_rows(staged_df),
        )

    @property
    def files(self) -> DataFrame:
        return self.tallies.groupBy(*FILE_KEY).agg(
            F.sum("data_rows").alias("data_rows")
        )


@dataclass(frozen=True)
class Admission:
    """Validation result: the ``rows`` to write, and per-file ``verdicts`` with a ``reason`` for rejected files."""

    rows: DataFrame
    verdicts: DataFrame


def data_rows(raw_df: DataFrame) -> DataFrame:
    """Filter out the header rows that readers emit to mark a file as readable."""
    return raw_df.filter(~col("is_header")).drop("is_header")


def get_first_reason_per_file(check_results: DataFrame) -> DataFrame:
    """Return the alphabetically first ``reason`` for each file that failed validation."""
    return (
        check_results.filter(isnotnull("reason"))
        .groupBy(*FILE_KEY)
        .agg(F.min("reason").alias("reason"))
    )


def file_verdicts(delivery: Delivery, check_results: DataFrame) -> DataFrame:
    """Return each file's ``data_rows`` count and rejection ``reason``, if any: unreadable, or its first error."""
    per_file = union_all(
        [delivery.tallies, check_results.select(*FILE_KEY, "reason")]
    ).groupBy(*FILE_KEY)
    reason = when(F.sum("data_rows").isNull(), "unreadable").otherwise(F.min("reason"))
    return per_file.agg(F.sum("data_rows").alias("data_rows"), reason.alias("reason"))
