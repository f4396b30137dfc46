"""Helpers for building small test tables from Python rows."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from cardwarden.functions.times import OPEN_END
from cardwarden.schemas import Table
from cardwarden.sources.extracts import get_extract_name

CURRENT_VERSION_FIELDS = (datetime(1900, 1, 1), OPEN_END, 0)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(16,2)": pa.decimal128(16, 2),
}


def as_arrow(table, rows):
    """Build an Arrow table from tuples in column order or from dicts, where missing columns default to null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, table, rows):
    """Create a DataFrame from rows. ``table`` is a ``Table`` or a DDL schema such as ``"id bigint, name string"``."""
    if isinstance(table, str):
        table = Table("rows", dict(column.split() for column in table.split(", ")))
    return spark.createDataFrame(as_arrow(table, rows), table.ddl)


class InMemoryTableSource:
    """Table source backed by Python rows. Tables that are not provided are read as empty DataFrames."""

    def __init__(self, spark, tables):
        self.spark, self.tables = spark, tables

    def read(self, table):
        return create_df(self.spark, table, self.tables.get(table, []))


def write_extracts(data_dir, tables):
    for table, rows in tables.items():
        pq.write_table(
            as_arrow(table, rows), f"{data_dir}/{get_extract_name(table)}.parquet"
        )
    return str(data_dir)


def read_extract(data_dir, table):
    return pq.read_table(f"{data_dir}/{get_extract_name(table)}.parquet").to_pylist()
