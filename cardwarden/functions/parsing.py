"""Strict parsers for feed strings. Each returns null for malformed input and never raises.

Spark's casts trim whitespace and accept many more formats, so the format is validated before the cast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_add, lit, regexp_replace, replace, when

from cardwarden.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = "-?[0-9]+"
_AMOUNT_PATTERN = "-?[0-9]+(?:[.,][0-9]+)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Epochs of the two spreadsheet date systems. The 1900 system includes the nonexistent date 29 February 1900.
_EPOCH_1900 = date(1899, 12, 31)
_EPOCH_1904 = date(1904, 1, 1)
_PHANTOM_LEAP_DAY = 60


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount with a decimal comma or point, rounding half away from zero with no intermediate float."""
    return replace(
        _null_unless_matches(text, _AMOUNT_PATTERN), lit(","), lit(".")
    ).try_cast("decimal(16,2)")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _null_unless_matches(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a valid date in ``DDMMYYYY`` format."""
    return parse_date(
        regexp_replace(
            _null_unless_matches(text, "[0-9]{8}"), "(..)(..)(....)", "$3-$2-$1"
        )
    )


def parse_date_serial(text: ColumnOrName, uses_1904_epoch: ColumnOrName) -> Column:
    """Convert a spreadsheet serial number to a date, dropping the time of day."""
    serial = as_column(text).try_cast("double")
    adjusted_days = when(serial >= _PHANTOM_LEAP_DAY + 1, serial - 1).when(
        (serial >= 1) & (serial < _PHANTOM_LEAP_DAY), serial
    )
    return when(
        as_column(uses_1904_epoch), _try_add_days(_EPOCH_1904, serial)
    ).otherwise(_try_add_days(_EPOCH_1900, adjusted_days))


def _try_add_days(epoch: date, days: Column) -> Column:
    in_range = (days >= 0) & (days < (date.max - epoch).days + 1)
    return when(in_range, date_add(lit(epoch), days.try_cast("int")))
