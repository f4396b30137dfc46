"""Wall-clock time arithmetic.

All timestamps use ``timestamp_ntz``. ``date_trunc``, ``date_format`` and ``timestampdiff`` are
avoided because they convert through the session time zone and shift times around DST transitions.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, extract, lit, substring_index

from cardwarden.functions.columns import ColumnOrName, as_column

# Sentinels for the end time of an open version and the load time of a table that was never loaded.
OPEN_END = datetime(2999, 12, 31, 23, 59, 59)
NEVER_LOADED = datetime(1900, 1, 1)


def moment(value: datetime | date) -> Column:
    """Return a timestamp literal. A date is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    return expr(f"interval '{duration.total_seconds():.6f}' second")


def to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    return as_column(day).cast("timestamp_ntz")


def on_or_after(timestamp: ColumnOrName, day: ColumnOrName) -> Column:
    """Return whether ``timestamp`` is at or after the start of ``day``."""
    return as_column(timestamp) >= start_of_day(day)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def version_end_time(next_start: ColumnOrName) -> Column:
    """Return a version's end time: one second before the next version starts, truncated to whole seconds."""
    return format_timestamp(
        as_column(next_start) - interval(timedelta(seconds=1))
    ).cast("timestamp_ntz")


def gap(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact interval between two timestamps."""
    return as_column(end) - as_column(start)


def interval_to_seconds(duration: ColumnOrName) -> Column:
    return as_column(duration).cast("bigint")


def hour_part(duration: ColumnOrName) -> Column:
    """Extract the hour field (0 to 23) of an interval. For example, 1 day 30 minutes returns 0."""
    return extract(lit("hour"), duration).cast("int")


def minute_part(duration: ColumnOrName) -> Column:
    """Extract the minute field (0 to 59) of an interval. For example, 1 hour 5 minutes returns 5."""
    return extract(lit("minute"), duration).cast("int")
