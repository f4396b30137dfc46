"""Helpers for comparing results as multisets of rows, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row


def parametrize_plans(*plan_names, on=("awkward_dir", "sample_dir")):
    """Parametrize a test over plans and folder fixtures. The test can request ``plan``, ``data_dir`` and ``result``."""
    return pytest.mark.parametrize(
        ("plan", "folder"), [(name, folder) for folder in on for name in plan_names]
    )


def as_rows(table):
    return [Row(**row) for row in table.to_pylist()]


def bag(rows):
    """Return a multiset of rows from a DataFrame, Arrow table, tuples or dicts. Round floats to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in values
    )


def assert_same_rows(actual, expected):
    actual, expected = bag(actual), bag(expected)
    missing = list((expected - actual).elements())
    extra = list((actual - expected).elements())
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:3]}; {len(extra)} extra: {extra[:3]}"


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet extracts in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"create view {path.stem} as select * from '{path}'")
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
