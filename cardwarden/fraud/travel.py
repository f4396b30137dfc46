"""Detect travel between cities from consecutive transactions of the same passport.

A *visit* is a timestamped transaction enriched with its owner's ``passport_num`` and its ``terminal_city``. Visits are
represented as ``Timelines`` keyed by passport.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from cardwarden.fraud.bank import (
    BankData,
    HotSpots,
    build_timelines,
    join_location_changes,
    join_owners,
    join_current_location,
    join_location_as_of,
)
from cardwarden.functions.banking import TIME_ORDER
from cardwarden.functions.columns import total
from cardwarden.functions.predicates import any_differs
from cardwarden.functions.times import (
    to_date,
    gap,
    hour_part,
    interval,
    interval_to_seconds,
)
from cardwarden.operators.skew import HotKeys, hash_sample
from cardwarden.operators.timelines import Timelines

HOP_LIMIT = timedelta(hours=1)


def build_visits(
    transactions: DataFrame,
    owners: DataFrame,
    history: DataFrame,
    hot: HotSpots | None = None,
) -> Timelines:
    """Build visits using current terminal locations. Transactions at unknown or deleted terminals are dropped."""
    hot = hot or HotSpots.of(transactions, owners)
    with_location = join_current_location(
        transactions.filter(isnotnull("trans_date")), history, hot=hot.terminals
    )
    return build_timelines(
        join_owners(with_location, owners, hot=hot.cards), hot.passports, hot.days
    )


def build_visits_as_of(
    transactions: DataFrame, owners: DataFrame, history: DataFrame
) -> Timelines:
    """Build visits using terminal locations as of the transaction time, so later relocations do not affect them."""
    hot = HotSpots.of(transactions, owners)
    with_location = join_location_as_of(transactions, history, hot.terminals).filter(
        isnotnull("effective_from")
    )
    return build_timelines(
        join_owners(with_location, owners, hot=hot.cards), hot.passports, hot.days
    )


def build_visits_before_and_after_load(
    bank: BankData, appended: DataFrame, history: DataFrame, hot: HotSpots
) -> Timelines:
    """Compute the ``build_visits`` result before and after loading ``appended`` transactions and a new terminal ``history``.

    The boolean ``loaded`` column distinguishes the two snapshots, and cities are encoded as numbers. Both share one shuffle.
    """
    stored = bank.transactions.withColumn("stored", lit(True))
    timestamped = stored.unionByName(appended.withColumn("stored", lit(False))).filter(
        isnotnull("trans_date")
    )
    with_location = join_location_changes(
        timestamped, bank.terminals, history, hot.terminals
    )
    with_owner = join_owners(
        with_location, bank.owners.select("card_num", "passport_num"), hot=hot.cards
    )
    snapshots = build_timelines(with_owner, hot.passports, hot.days).forked(
        "loaded", [False, True]
    )
    loaded = col("loaded")
    change = col("place_change")
    is_visit = when(loaded, ~change.eqNullSafe("removed")).otherwise(
        col("stored") & ~change.eqNullSafe("added")
    )
    city = when(loaded | change.isNull(), col("terminal_city")).otherwise(
        col("former_city")
    )
    return replace(
        snapshots,
        rows=snapshots.rows.filter(is_visit).withColumn("terminal_city", city),
    )


def to_visit_timelines(df: DataFrame) -> Timelines:
    """Build visit timelines from rows already enriched with a passport and city."""
    sample = hash_sample(df, "trans_id").withColumn("day", to_date("trans_date"))
    return build_timelines(df, *HotKeys.of_each(sample, ["passport_num", "day"]))


def passes_hour_test(length: Column) -> Column:
    """Apply the report's travel time check: the gap's hour *field* is 0 or 1, so 1:59:59 and 24:30:00 both pass."""
    return hour_part(length) <= 1


def within_hop_limit(length: Column) -> Column:
    return length <= interval(HOP_LIMIT)


def find_city_changes(
    visits: Timelines,
    gap_predicate: Callable[[Column], Column],
    evidence: Sequence[str] = (),
) -> DataFrame:
    """Find visits whose city differs from the previous visit's and whose ``gap`` satisfies ``gap_predicate``.

    The previous visit's id, time and city are added as ``prev_<column>_1``. The columns in ``evidence`` are kept, and
    the previous visit's value is also added for the first of them.
    """
    lag_columns = [*TIME_ORDER, "terminal_city", *evidence[:1]]
    projected = visits.keeping("terminal_city", *evidence)
    since_previous = gap("prev_trans_date_1", "trans_date")
    is_hop = any_differs([("prev_terminal_city_1", "terminal_city")]) & gap_predicate(
        since_previous
    )
    return projected.with_previous(lag_columns, where=is_hop).withColumn(
        "gap", since_previous
    )


def find_quick_hops(visits: Timelines, limit: timedelta = HOP_LIMIT) -> DataFrame:
    """Find city changes within ``limit`` of elapsed time for non-null passports, with both transactions as evidence."""
    return _find_city_changes_within(visits, limit).select(
        "trans_id",
        col("prev_trans_id_1").alias("previous_trans_id"),
        col("passport_num").alias("passport"),
        col("trans_date").alias("event_dt"),
        col("prev_terminal_city_1").alias("from_city"),
        col("terminal_city").alias("to_city"),
        interval_to_seconds("gap").alias("gap_seconds"),
    )


def add_next_visit(visits: Timelines) -> DataFrame:
    """Return each visit with the same passport's next visit and the time between them."""
    until_next = gap("trans_date", "next_trans_date")
    return visits.with_next([*TIME_ORDER, "terminal_city"]).select(
        "trans_id",
        "passport_num",
        "trans_date",
        "terminal_city",
        "next_trans_id",
        "next_trans_date",
        col("next_terminal_city").alias("next_city"),
        interval_to_seconds(until_next).alias("gap_seconds"),
        hour_part(until_next).alias("gap_hour_part"),
    )


def sweep_time_limits(visits: Timelines, limit_minutes: Sequence[int]) -> DataFrame:
    """For each time limit, count the hops within it, their distinct passports, and the hops that also pass the hour test."""
    passport_aggs, limit_aggs = [], []
    for minutes in limit_minutes:
        within_limit = col("gap") <= interval(timedelta(minutes=minutes))
        passport_aggs += [
            count_if(within_limit).alias(f"hops_{minutes}"),
            count_if(within_limit & passes_hour_test(col("gap"))).alias(
                f"caught_{minutes}"
            ),
        ]
        limit_aggs.append(
            struct(
                lit(minutes).alias("limit_minutes"),
                total(f"hops_{minutes}").alias("hops"),
                count_if(col(f"hops_{minutes}") > 0).alias("passports"),
                total(f"caught_{minutes}").alias("hour_test_hops"),
            )
        )
    return (
        _find_city_changes_within(visits, timedelta(minutes=max(limit_minutes)))
        .groupBy("passport_num")
        .agg(*passport_aggs)
        .agg(array(*limit_aggs).alias("limits"))
        .select(inline("limits"))
    )


def _find_city_changes_within(visits: Timelines, limit: timedelta) -> DataFrame:
    with_passport = replace(visits, rows=visits.rows.filter(isnotnull("passport_num")))
    return find_city_changes(with_passport, lambda length: length <= interval(limit))
