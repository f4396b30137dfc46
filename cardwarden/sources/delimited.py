"""Reader for semicolon-delimited files whose column order varies by file.

Spark's CSV source applies one header to all files, so these are read as text and parsed with column
expressions. Text input is splittable, so large files are read in parallel, and all parsing stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    bool_and,
    col,
    concat,
    count,
    explode,
    is_valid_utf8,
    left,
    length,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from cardwarden.functions.columns import all_of
from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize
from cardwarden.sources.landing import FeedFiles

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def read_delimited(files: FeedFiles, columns: Sequence[str]) -> DataFrame:
    """Return ``file_name``, ``is_header`` and the requested string columns, with empty or missing fields as null.

    Each readable file produces one row with ``is_header`` set, so header-only files still appear. A file
    produces no rows if it is empty, is not UTF-8, lacks a column or has a line with more fields than its header.
    """
    lines = _read_lines(files)
    layouts = materialize(_detect_headers(lines, columns))
    data_lines = lookup_join(
        lines.select("file_name", "line"),
        layouts,
        "file_name",
        where=col("line") != col("header"),
    )
    # Treat repeated header lines as data so they fail validation like any other malformed line.
    header_lines = layouts.select(
        "file_name",
        col("header").alias("line"),
        "places",
        explode(sequence(lit(1), "copies")).alias("copy"),
    )
    return (
        data_lines.select("file_name", "line", "places", lit(False).alias("is_header"))
        .unionByName(
            header_lines.withColumn("is_header", col("copy") == 1).drop("copy")
        )
        .withColumn("fields", _split_fields(col("line")))
        .withColumns(
            {name: try_element_at("fields", col("places")[name]) for name in columns}
        )
        .select(
            "file_name",
            "is_header",
            *(nullif(_unquote(col(c)), lit("")).alias(c) for c in columns),
        )
    )


def _read_lines(files: FeedFiles) -> DataFrame:
    """Read non-blank lines with their input split offsets, stripping line endings."""
    raw_line = col("value")
    line = when(
        raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
    ).otherwise(raw_line)
    return (
        files.load("text", lineSep="\n")
        .filter(ltrim(raw_line, lit(" \t\r")) != "")
        .select(
            "file_name",
            "split",
            line.alias("line"),
            is_valid_utf8(raw_line).alias("is_utf8"),
        )
    )


def _detect_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each readable file's ``header``, header count (``copies``) and column positions (``places``).

    Only candidate header lines get their own grouping key, so each input split aggregates to one or two rows.
    """
    line = col("line")
    validation_aggs = (
        F.max("width").alias("width"),
        bool_and("is_utf8").alias("is_utf8"),
    )
    per_split = (
        lines.withColumns(
            {
                "position": monotonically_increasing_id(),
                "width": size(_split_fields(line)),
            }
        )
        .groupBy(
            "file_name",
            "split",
            when(all_of(line.contains(name) for name in columns), line).alias("header"),
        )
        .agg(
            F.min("position").alias("position"),
            count("*").alias("copies"),
            *validation_aggs,
        )
    )
    per_file = (
        per_split.groupBy("file_name", "header")
        .agg(
            F.min(struct("split", "position")).alias("position"),
            F.sum("copies").alias("copies"),
            *validation_aggs,
        )
        .groupBy("file_name")
        .agg(
            *(min_by(name, "position").alias(name) for name in ("header", "copies")),
            *validation_aggs,
        )
    )
    header_names = transform(_split_fields(col("header")), _unquote)
    has_required_columns = size(array_except(lit(list(columns)), header_names)) == 0
    column_positions = struct(
        *(array_position("names", name).cast("int").alias(name) for name in columns)
    )
    return (
        per_file.filter(
            col("is_utf8") & has_required_columns & (col("width") <= size(header_names))
        )
        .withColumn("names", header_names)
        .select("file_name", "header", "copies", column_positions.alias("places"))
    )


def _split_fields(line: Column) -> Column:
    """Split on semicolons outside double quotes, preserving the quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(";")), lit(f"({_QUOTED_FIELD_PATTERN}|[^;]*+);"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ";"))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted
    ).otherwise(field)
