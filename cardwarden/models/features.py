"""Numeric transaction features. They are never null and never depend on later transactions."""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    hour,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    when,
)

from cardwarden.fraud.bank import BankData, add_blacklist_date, join_current_location
from cardwarden.functions.banking import TIME_ORDER, rejected
from cardwarden.functions.predicates import all_not_null
from cardwarden.functions.times import gap, interval, on_or_after, interval_to_seconds
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sequences import with_previous
from cardwarden.operators.skew import HotKeys
from cardwarden.scratch import materialize

FEATURES = (
    "amount",
    "is_round_amount",
    "hour",
    "is_rejected",
    "is_withdrawal",
    "is_deposit",
    "recent_of_last_three",
    "recent_rejects_of_last_three",
    "minutes_since_previous",
    "follows_reject",
    "amount_fell",
    "city_changed",
    "is_new_city",
    "has_invalid_document",
)

# Of the card's previous three transactions, those within the past hour count as recent.
_RECENT_COUNT = 3
_RECENT_WINDOW = timedelta(hours=1)
_LAG_COLUMNS = ("trans_date", "amt", "oper_result", "terminal_city")
# The maximum gap (also used when there is no previous transaction), and how long a city counts as new to a card.
_LONG_GAP = timedelta(days=7)
_NEW_CITY_WINDOW = timedelta(hours=6)
_TRAINING_ROWS_PER_TASK = 250_000


def build_transaction_features(bank: BankData) -> DataFrame:
    """Return ``trans_id``, ``trans_date`` and ``FEATURES`` for every transaction with a timestamp."""
    enriched_df = _add_card_history(bank)
    has_previous = all_not_null("card_num", "prev_trans_date_1")
    gaps = {
        n: when(has_previous, gap(f"prev_trans_date_{n}", "trans_date"))
        for n in range(1, _RECENT_COUNT + 1)
    }
    recent_flags = {
        n: elapsed <= interval(_RECENT_WINDOW) for n, elapsed in gaps.items()
    }
    feature_exprs = {
        "amount": col("amt"),
        "is_round_amount": col("amt") % 100 == 0,
        "hour": hour("trans_date"),
        "is_rejected": rejected(),
        "is_withdrawal": col("oper_type") == "WITHDRAW",
        "is_deposit": col("oper_type") == "DEPOSIT",
        "recent_of_last_three": sum(
            _to_double_or_zero(is_recent) for is_recent in recent_flags.values()
        ),
        "recent_rejects_of_last_three": sum(
            _to_double_or_zero(is_recent & rejected(f"prev_oper_result_{n}"))
            for n, is_recent in recent_flags.items()
        ),
        "minutes_since_previous": floor(
            interval_to_seconds(least(gaps[1], interval(_LONG_GAP))) / 60
        ),
        "follows_reject": has_previous & rejected("prev_oper_result_1"),
        "amount_fell": has_previous & (col("amt") < col("prev_amt_1")),
        "city_changed": has_previous
        & (col("terminal_city") != col("prev_terminal_city_1")),
        "is_new_city": has_previous
        & (gap("arrived", "trans_date") < interval(_NEW_CITY_WINDOW)),
        "has_invalid_document": on_or_after("trans_date", "first_bad_day"),
    }
    return enriched_df.select(
        "trans_id",
        "trans_date",
        *(_to_double_or_zero(feature_exprs[name]).alias(name) for name in FEATURES),
    )


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Partition and sort rows by their unique key. MLlib seeds each partition, so this makes training reproducible."""
    num_partitions = max(ceil(row_count / _TRAINING_ROWS_PER_TASK), 4)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def _add_card_history(bank: BankData) -> DataFrame:
    """Add lag columns, ``first_bad_day`` and ``arrived`` (the card's first use in the city) to timestamped rows.

    Regular cards need a single shuffle for all three. Only hot keys and rows with a null card number take the
    skew-handling path, whose extra shuffles spread a card across many tasks.
    """
    timestamped_df = bank.transactions.filter(isnotnull("trans_date"))
    located_df = join_current_location(
        timestamped_df, bank.terminals, "left"
    ).withColumn("city", _city())
    first_invalid_date = least(
        "entry_dt", "passport_valid_to", "account_valid_to"
    ).alias("first_bad_day")
    validity_df = materialize(
        add_blacklist_date(bank.owners, bank.blacklist).select(
            "card_num", first_invalid_date
        )
    )
    hot_keys = HotKeys.of(timestamped_df, "card_num", "trans_id")
    is_skewed = isnull("card_num") | hot_keys.is_hot()

    card_window = Window.partitionBy("card_num").orderBy(*TIME_ORDER)
    lags = range(1, _RECENT_COUNT + 1)
    regular_df = (
        located_df.filter(~is_skewed)
        .join(validity_df, "card_num", "left")
        .withColumn(
            "arrived", F.min("trans_date").over(Window.partitionBy("card_num", _city()))
        )
        .withColumns(
            {
                f"prev_{name}_{n}": lag(name, n).over(card_window)
                for n in lags
                for name in _LAG_COLUMNS
            }
        )
    )

    skewed_df = located_df.filter(is_skewed)
    first_seen_df = skewed_df.groupBy("card_num", "city").agg(
        F.min("trans_date").alias("arrived")
    )
    lookup_df = materialize(
        lookup_join(first_seen_df, validity_df.filter(is_skewed), "card_num", "left")
    )
    skewed_df = lookup_join(
        skewed_df,
        lookup_df,
        ["card_num", "city"],
        "left",
        salt_by="trans_id",
        hot=hot_keys,
    )
    return regular_df.unionByName(
        with_previous(skewed_df, "card_num", TIME_ORDER, _LAG_COLUMNS, _RECENT_COUNT)
    )


def _city() -> Column:
    """Return the terminal's city as a non-null join key. All unknown cities map to the empty string."""
    return coalesce("terminal_city", lit(""))


def _to_double_or_zero(value: Column) -> Column:
    return coalesce(value.cast("double"), lit(0.0))
