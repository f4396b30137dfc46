"""XLSX workbooks as a Spark source.

Zip archives are not splittable, so the unit of parallelism is the workbook. The XLSX limit of
1,048,576 rows per sheet bounds task memory; larger snapshots are delivered as multiple workbooks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema

from cardwarden.functions.parsing import parse_date, parse_date_serial
from cardwarden.sources import sheet_cells
from cardwarden.sources.landing import FeedFiles

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sheet_cells)


def read_workbooks(
    files: FeedFiles, columns: Sequence[str], allow_others: bool
) -> DataFrame:
    """Read ``columns`` from each workbook's first sheet, plus ``file_name``, ``is_header`` and ``counts_from_1904``.

    Each cell is a struct of ``text`` and ``is_number``, or null if empty; all-null rows are dropped.
    Every readable workbook yields one row with ``is_header`` set. A workbook yields no rows if it is
    corrupt, is missing a column, or has extra columns while ``allow_others`` is false.
    """
    decode = partial(
        sheet_cells.decode_workbooks, columns=tuple(columns), allow_others=allow_others
    )
    return (
        files.load("binaryFile")
        .select("file_name", "content")
        .mapInArrow(decode, from_arrow_schema(sheet_cells.CELL_ROWS))
        .withColumns({name: col("cells")[index] for index, name in enumerate(columns)})
        .drop("cells")
    )


def parse_cell_date(column: str) -> Column:
    """Parse a date cell from an Excel serial number (in the workbook's date system) or ``yyyy-MM-dd`` text."""
    cell = col(column)
    date_from_serial = parse_date_serial(cell["text"], "counts_from_1904")
    return when(cell["is_number"], date_from_serial).otherwise(parse_date(cell["text"]))
