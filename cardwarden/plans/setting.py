"""Dates and initial warehouse setup shared by the predefined jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from cardwarden.functions.times import format_timestamp
from cardwarden.schemas import LANDING_FILES, Table
from cardwarden.scratch import create_temp_folder
from cardwarden.sources.extracts import Extracts
from cardwarden.sources.landing import restore_files
from cardwarden.warehouse.bootstrap import adopt
from cardwarden.warehouse.store import TableStore

# The stored tables cover FIRST_DAY to LAST_STORED_DAY; feed rows and landing files come after that.
FIRST_DAY = date(2024, 1, 1)
LAST_STORED_DAY = date(2024, 2, 21)
FIRST_RUN_TS = datetime(2024, 1, 1)
REPORT_RUN_TS = datetime(2024, 2, 22, 2)
LOAD_RUN_TS = datetime(2024, 3, 3, 2)


def create_scratch_warehouse(extracts: Extracts, *tables: Table) -> TableStore:
    """Create a temporary warehouse seeded with the extracts of ``tables``."""
    store = TableStore(extracts.spark, create_temp_folder(extracts.spark, "warehouse"))
    adopt(store, extracts, *tables)
    return store


def restore_landing_folder(extracts: Extracts) -> str:
    """Restore the archived landing files to a temporary folder and return its path."""
    folder = create_temp_folder(extracts.spark, "landing")
    restore_files(extracts.read(LANDING_FILES), folder)
    return folder


def format_history(history: DataFrame) -> DataFrame:
    """Format ``effective_to`` as a string, since the year 2999 is out of range for pandas and many BI tools."""
    return history.select(
        *history.drop("effective_to", "deleted_flg").columns,
        format_timestamp("effective_to").alias("effective_to"),
        "deleted_flg",
    )
