from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from cardwarden.functions import banking, parsing, predicates, times
from cardwarden.functions.columns import add_missing_columns
from tests.support.results import assert_same_rows
from tests.support.tables import create_df

# This timestamp falls in a DST gap in the session time zone (America/Los_Angeles).
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

CONVERSIONS = {
    parsing.parse_integer: (
        {"007": 7, "-0": 0, "-9223372036854775808": -(2**63), "0" * 40 + "1": 1},
        ["9223372036854775808", "+1", " 1", "1\n", "1.0", "١", "-"],
    ),
    parsing.parse_amount: (
        {
            "1046,405": Decimal("1046.41"),
            "-0.005": Decimal("-0.01"),
            "5": 5,
            "99999999999999,9949": Decimal("99999999999999.99"),
        },
        ["99999999999999,995", "1,", ",5", "1e3", "1 250,00", "1,2,3", "NaN"],
    ),
    parsing.parse_timestamp: (
        {"2024-03-10 02:30:00": DST_GAP_TIME, "0001-01-01 00:00:00": datetime.min},
        [
            "2023-02-29 00:00:00",
            "0000-01-01 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01",
            "2024-1-1 1:00:00",
        ],
    ),
    parsing.parse_day_first_date: (
        {"29022024": date(2024, 2, 29)},
        ["29022023", "01010000", "0101202", "2024-1-1"],
    ),
}


@pytest.mark.parametrize("parse", CONVERSIONS, ids=lambda parse: parse.__name__)
def test_parsers_accept_only_exact_format(spark, parse):
    valid, invalid = CONVERSIONS[parse]
    expected = valid | dict.fromkeys([*invalid, "", None])
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert_same_rows(df.select("text", parse("text")), expected.items())


def test_parse_date_serial_respects_excel_date_system(spark):
    cases = [
        ("45352", False, date(2024, 3, 1)),
        ("45352.99", False, date(2024, 3, 1)),
        ("4.3890E4", True, date(2024, 3, 1)),
        ("0", True, date(1904, 1, 1)),
        ("59", False, date(1900, 2, 28)),
        ("61", False, date(1900, 3, 1)),
        ("2958465", False, date.max),
        *(
            (serial, False, None)
            for serial in ("0", "60", "-1", "2958466", "1e300", "NaN", "x")
        ),
    ]
    df = create_df(
        spark, "text string, from_1904 boolean", [case[:2] for case in cases]
    )
    assert_same_rows(
        df.select("*", parsing.parse_date_serial("text", "from_1904")), cases
    )


def test_interval_parts_wrap_around_and_ignore_dst(spark):
    cases = {
        7199.999999: (7199, 1, 59),
        7200: (7200, 2, 0),
        88200: (88200, 0, 30),
        0: (0, 0, 0),
    }
    start = DST_GAP_TIME - timedelta(hours=1)
    df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(start, start + timedelta(seconds=s)) for s in cases],
    )
    interval = times.gap("a", "b")
    assert_same_rows(
        df.select(
            times.interval_to_seconds(interval),
            times.hour_part(interval),
            times.minute_part(interval),
        ),
        cases.values(),
    )


def test_version_end_time_is_previous_whole_second(spark):
    df = create_df(
        spark,
        "start timestamp_ntz",
        [(DST_GAP_TIME.replace(microsecond=999999),), (datetime(1960, 1, 1),)],
    )
    assert_same_rows(
        df.select(times.format_timestamp(times.version_end_time("start"))),
        [("2024-03-10 02:29:59",), ("1959-12-31 23:59:59",)],
    )


def test_full_name_skips_nulls_but_not_empty_strings(spark):
    df = create_df(
        spark,
        "last_name string, first_name string, patronymic string",
        [("А", None, "В"), ("А", "", " В"), (None,) * 3],
    )
    assert_same_rows(df.select(banking.full_name()), [("А В",), ("А   В",), ("",)])


def test_defaults_apply_only_to_missing_columns(spark):
    df = add_missing_columns(
        create_df(spark, "a int", [(None,)]), {"a": lit(1), "b": lit(2)}
    )
    assert_same_rows(df, [(None, 2)])


def test_isin_strings_handles_arbitrary_strings(spark):
    values = ["it's", "\\", "", "я😀", "${a}"]
    df = create_df(spark, "text string", [(text,) for text in [*values, "other", None]])
    assert_same_rows(
        df.filter(predicates.isin_strings("text", [*values, None])), zip(values)
    )
    assert df.filter(predicates.isin_strings("text", [])).isEmpty()
