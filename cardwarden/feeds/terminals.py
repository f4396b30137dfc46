"""Terminal feed: all files for a date form one full snapshot as of 00:00 on that date."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, least, when

from cardwarden.feeds.delivery import Admission, Delivery, file_verdicts
from cardwarden.functions.banking import TERMINAL_TYPES
from cardwarden.functions.columns import first_matching_label
from cardwarden.functions.times import start_of_day
from cardwarden.operators.constraints import ColumnRules
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.snapshots import SnapshotMerge
from cardwarden.schemas import (
    TERMINAL_ATTRIBUTES,
    TERMINAL_FIELDS,
    TERMINALS,
    TableSource,
)
from cardwarden.scratch import materialize
from cardwarden.sources.landing import FeedFiles
from cardwarden.sources.workbooks import read_workbooks

# Maximum lengths and allowed values for the terminal columns.
RULES = ColumnRules(
    lengths={
        "terminal_id": 5,
        "terminal_type": 3,
        "terminal_city": 128,
        "terminal_address": 128,
    },
    domains={"terminal_type": TERMINAL_TYPES},
)
DAILY_MERGE = SnapshotMerge("terminal_id", TERMINAL_ATTRIBUTES)
CLEAN_MERGE = replace(DAILY_MERGE, null_safe=True, close_tombstones=True)


def scan(files: FeedFiles) -> DataFrame:
    """Read the four terminal columns as strings. A workbook with any other header is treated as unreadable."""
    cells = read_workbooks(files, TERMINAL_FIELDS, allow_others=False)
    return cells.select(
        "file_name",
        "is_header",
        *(col(name)["text"].alias(name) for name in TERMINAL_FIELDS),
    )


def add_snapshot_time(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_time", start_of_day("feed_date"))


def admit(delivery: Delivery, stored: TableSource) -> Admission:
    """Merge the daily snapshots into the stored terminal history."""
    return merge_snapshots(stored.read(TERMINALS), delivery, DAILY_MERGE)


def merge_snapshots(
    history: DataFrame, delivery: Delivery, merge: SnapshotMerge
) -> Admission:
    """Apply valid snapshots in date order. The output rows are the full updated SCD Type 2 history.

    An entire snapshot is rejected if it is not newer than every stored version, or has an unreadable file,
    an invalid value, or a null or duplicate ID. Applying a partial snapshot would delete the omitted terminals.
    """
    file_results = validate_files(history, delivery)
    return Admission(
        merge.apply(
            history, add_snapshot_time(delivery.rows), get_accepted_dates(file_results)
        ),
        file_results,
    )


def validate_files(history: DataFrame, delivery: Delivery) -> DataFrame:
    """Return the delivered files, each with a ``reason`` if its snapshot is rejected.

    An invalid file gets its own reason, and an ID duplicated across two files marks both as ``repeat``.
    Valid files in a rejected snapshot get ``snapshot_rejected``.
    """
    max_effective_from = history.agg(F.max("effective_from")).scalar()
    outdated_error = when(start_of_day("feed_date") <= max_effective_from, "outdated")
    key_columns = ["feed_date", "terminal_id"]
    duplicate_keys = (
        delivery.rows.groupBy(*key_columns).count().filter(col("count") > 1)
    )
    key_error = first_matching_label(
        {"null_id": isnull("terminal_id"), "repeat": isnotnull("count")}
    )
    row_error = least(RULES.first_fault(), key_error)
    file_results = file_verdicts(
        delivery,
        lookup_join(delivery.rows, duplicate_keys, key_columns, "left").withColumn(
            "reason", row_error
        ),
    )
    snapshot_has_errors = count("reason").over(Window.partitionBy("feed_date")) > 0
    return materialize(
        file_results.withColumn(
            "reason",
            coalesce(
                "reason", outdated_error, when(snapshot_has_errors, "snapshot_rejected")
            ),
        )
    )


def get_accepted_dates(file_results: DataFrame) -> list[date]:
    return (
        file_results.filter(isnull("reason"))
        .select("feed_date")
        .distinct()
        .toArrow()["feed_date"]
        .to_pylist()
    )
