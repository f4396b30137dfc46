"""Terminal fleet size over time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from cardwarden.functions.columns import total
from cardwarden.functions.times import to_date, interval
from cardwarden.operators.as_of import build_disjoint_spans

_END_OF_DAY = timedelta(hours=23, minutes=59, seconds=59)


def count_daily_active_terminals(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count active terminals per city as of 23:59:59 on each day.

    Terminals are pre-aggregated by city, type and active date range before the range is
    exploded, which avoids generating one row per terminal per day.
    """
    eod_offset = interval(_END_OF_DAY)
    first_active_day = date_add(
        to_date(col("span_from") - eod_offset - interval(timedelta(microseconds=1))), 1
    )
    last_active_day = to_date(col("span_to") - eod_offset)
    return (
        build_disjoint_spans(history, "terminal_id")
        .groupBy(
            "terminal_city",
            "terminal_type",
            greatest(first_active_day, lit(start_date)).alias("first_day"),
            least(last_active_day, lit(end_date)).alias("last_day"),
        )
        .count()
        .filter(col("first_day") <= col("last_day"))
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .groupBy("day", "terminal_city")
        .agg(
            total("count").alias("terminals"),
            total(when(col("terminal_type") == "ATM", col("count"))).alias(
                "atm_terminals"
            ),
            total(when(col("terminal_type") == "POS", col("count"))).alias(
                "pos_terminals"
            ),
        )
    )
