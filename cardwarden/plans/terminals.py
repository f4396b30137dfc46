"""Jobs that query, validate and repair the terminal SCD2 history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardwarden.analytics.fleet import count_daily_active_terminals
from cardwarden.feeds.terminals import DAILY_MERGE, add_snapshot_time
from cardwarden.fraud.bank import join_current_location, join_location_as_of
from cardwarden.operators import versions
from cardwarden.plans.setting import (
    FIRST_DAY,
    LAST_STORED_DAY,
    LOAD_RUN_TS,
    format_history,
    create_scratch_warehouse,
)
from cardwarden.schemas import (
    TERMINAL_ATTRIBUTES,
    TERMINAL_FEED,
    TERMINAL_FIELDS,
    TERMINALS,
    TRANSACTIONS,
)
from cardwarden.sources.extracts import Extracts
from cardwarden.warehouse.loads import replace_history

_KEY = "terminal_id"
_LOOK_BACK_TO = datetime(2024, 2, 1)


def current_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each active terminal."""
    return versions.latest_current_rows(_read_history(spark, data_dir), _KEY).select(
        *TERMINAL_FIELDS, "effective_from"
    )


def terminals_valid_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminal versions valid as of 2024-02-01 00:00."""
    return versions.rows_valid_at(_read_history(spark, data_dir), _LOOK_BACK_TO).select(
        *TERMINAL_FIELDS, "effective_from"
    )


def check_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that overlap, leave a gap, end before they start, or are incorrectly open or closed."""
    return versions.find_version_violations(_read_history(spark, data_dir), _KEY)


def repair_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history so versions are contiguous and only the latest is open, and return the result."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts, TERMINALS)
    return format_history(
        replace_history(
            store, versions.repair_history(store.read(TERMINALS), _KEY), LOAD_RUN_TS
        )
    )


def terminal_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level changes between consecutive versions of each terminal."""
    return versions.build_change_log(
        _read_history(spark, data_dir), _KEY, [*TERMINAL_ATTRIBUTES, "deleted_flg"]
    )


def terminal_fleet_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active terminals per city at the end of each stored day."""
    return count_daily_active_terminals(
        _read_history(spark, data_dir), FIRST_DAY, LAST_STORED_DAY
    )


def terminal_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each snapshot independently against the current terminals, returning new, changed and deleted rows."""
    snapshots = add_snapshot_time(Extracts(spark, data_dir).read(TERMINAL_FEED))
    diff_columns = [
        col(side)[name].alias(name.replace("terminal", side))
        for side in ("old", "new")
        for name in TERMINAL_ATTRIBUTES
    ]
    differences = DAILY_MERGE.preview(_read_history(spark, data_dir), snapshots)
    return differences.select(
        col("snapshot_time").cast("date").alias("feed_date"),
        _KEY,
        "change_type",
        *diff_columns,
    )


def join_terminal_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the terminal version valid at transaction time and to the terminal's current city."""
    history = _read_history(spark, data_dir)
    with_current_location = join_current_location(
        Extracts(spark, data_dir).read(TRANSACTIONS), history, "left"
    )
    with_location_as_of = join_location_as_of(
        with_current_location.selectExpr(
            "trans_id", "trans_date", "terminal", "terminal_city as city_now"
        ),
        history,
    )
    return with_location_as_of.selectExpr(
        "trans_id",
        "terminal",
        "effective_from as version_from",
        "terminal_type as type_then",
        "terminal_city as city_then",
        "terminal_address as address_then",
        "city_now",
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extracts(spark, data_dir).read(TERMINALS)
