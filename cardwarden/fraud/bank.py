"""Card owner and terminal location joins shared by all fraud rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from cardwarden.functions.banking import TIME_ORDER, full_name
from cardwarden.functions.columns import first_matching_label
from cardwarden.functions.times import to_date
from cardwarden.operators.as_of import join_as_of
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.skew import (
    HotKeys,
    fits_broadcast,
    fits_in_memory,
    hash_sample,
    should_avoid_shuffle,
)
from cardwarden.operators.timelines import Timelines
from cardwarden.operators.versions import current_rows, latest_current_rows
from cardwarden.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
    TableSource,
)
from cardwarden.scratch import materialize


@dataclass(frozen=True)
class BankData:
    """Input DataFrames for the five fraud rules. ``terminals`` holds the full version history."""

    transactions: DataFrame
    owners: DataFrame
    terminals: DataFrame
    blacklist: DataFrame

    @classmethod
    def of(cls, tables: TableSource) -> BankData:
        return cls(
            tables.read(TRANSACTIONS),
            materialize_card_owners(tables),
            tables.read(TERMINALS),
            tables.read(BLACKLIST),
        )


@dataclass(frozen=True)
class HotSpots:
    """Hot keys (days, cards, terminals and passports) that cause skew, detected from one transaction sample."""

    days: HotKeys
    cards: HotKeys
    terminals: HotKeys | None = None
    passports: HotKeys | None = None

    @classmethod
    def of(cls, transactions: DataFrame, owners: DataFrame | None = None) -> HotSpots:
        """Detect hot keys. Terminals and passports are checked only if ``owners`` is provided."""
        sample = hash_sample(transactions, "trans_id").withColumn(
            "day", to_date("trans_date")
        )
        if owners is None:
            return cls(*HotKeys.of_each(sample, ["day", "card_num"]))
        sample = lookup_join(
            sample, owners.select("card_num", "passport_num"), "card_num", "left"
        )
        return cls(
            *HotKeys.of_each(sample, ["day", "card_num", "terminal", "passport_num"])
        )


def build_timelines(
    transactions: DataFrame, hot_keys: HotKeys, days: HotKeys
) -> Timelines:
    """Build per-key timelines of timestamped transactions, with time buckets sized for the busiest day."""
    return Timelines.of(
        transactions, hot_keys, TIME_ORDER, max(days.pieces.values(), default=1)
    )


def materialize_card_owners(tables: TableSource) -> DataFrame:
    """Materialize ``owner_links``, since Spark cannot estimate a join's size and would never broadcast it."""
    return materialize(owner_links(tables))


def owner_links(tables: TableSource, blacklist: DataFrame | None = None) -> DataFrame:
    """Return one row per current card that joins to a current account and a current client.

    Joining the dimensions first means that the transactions are shuffled once, not three times. Filters on
    the result are pushed down to clients or accounts before any join. Passing ``blacklist`` adds ``entry_dt``.
    """
    clients = current_rows(tables.read(CLIENTS)).select(
        "client_id",
        full_name().alias("fio"),
        "passport_num",
        "passport_valid_to",
        "phone",
    )
    if blacklist is not None:
        clients = add_blacklist_date(clients, blacklist)
    accounts = current_rows(tables.read(ACCOUNTS)).select(
        "account_num",
        col("valid_to").alias("account_valid_to"),
        col("client").alias("client_id"),
    )
    cards = current_rows(tables.read(CARDS)).select("card_num", "account_num")
    return lookup_join(
        cards, lookup_join(accounts, clients, "client_id"), "account_num"
    )


def join_owners(
    transactions: DataFrame,
    owners: DataFrame,
    how: str = "inner",
    where: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join transactions to all card owners or a subset of them. Pooled cards are hot keys in this join."""
    return lookup_join(
        transactions, owners, "card_num", how, where, salt_by="trans_id", hot=hot
    )


def add_blacklist_date(owners: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``entry_dt``, which is null unless the owner's passport is blacklisted."""
    return lookup_join(owners, blacklist, "passport_num", "left")


def get_current_terminal_locations(history: DataFrame) -> DataFrame:
    """Return the type and city of each currently active ``terminal``."""
    current = latest_current_rows(history, "terminal_id")
    return current.select(
        col("terminal_id").alias("terminal"), "terminal_type", "terminal_city"
    )


def join_current_location(
    transactions: DataFrame,
    history: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the terminal's current type and city."""
    return _join_locations(
        transactions, get_current_terminal_locations(history), how, hot
    )


def join_location_changes(
    transactions: DataFrame,
    old_history: DataFrame,
    new_history: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return transactions at terminals active in either history, with ``terminal_city`` from the new one.

    Where the histories differ, ``place_change`` is "added", "removed" or "moved", and ``former_city`` is the old
    city. Otherwise both are null. To keep rows narrow, cities are encoded as surrogate IDs, valid only for comparison.
    """
    cities = (
        old_history.select("terminal_city")
        .union(new_history.select("terminal_city"))
        .distinct()
    )
    city_ids = materialize(cities.withColumn("city", monotonically_increasing_id()))
    old_locations, new_locations = (
        lookup_join(
            get_current_terminal_locations(history), city_ids, "terminal_city", "left"
        )
        .withColumn(name, struct("city"))
        .select("terminal", name)
        for name, history in (("old", old_history), ("new", new_history))
    )
    change_type = first_matching_label(
        {
            "added": isnull("old"),
            "removed": isnull("new"),
            "moved": col("old") != col("new"),
        }
    )
    locations = old_locations.join(new_locations, "terminal", "full").select(
        "terminal",
        col("new.city").alias("terminal_city"),
        change_type.alias("place_change"),
        when(change_type.isNotNull(), col("old.city")).alias("former_city"),
    )
    return _join_locations(transactions, locations, "inner", hot)


def join_location_as_of(
    transactions: DataFrame, history: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the terminal version valid at ``trans_date``; its columns are null if no version matches."""
    versions = history.withColumnRenamed("terminal_id", "terminal")
    return join_as_of(
        transactions, versions, "terminal", "trans_date", salt_by="trans_id", hot=hot
    )


def _join_locations(
    transactions: DataFrame, locations: DataFrame, how: str, hot: HotKeys | None
) -> DataFrame:
    """Join transactions to terminal locations, forcing a broadcast for large inputs if the locations fit in memory.

    Spark's broadcast threshold is too conservative when the alternative is to shuffle every transaction.
    """
    if should_avoid_shuffle(transactions) and not fits_broadcast(locations):
        locations = materialize(locations)
        if fits_in_memory(locations):
            return lookup_join(transactions, broadcast(locations), "terminal", how)
    return lookup_join(
        transactions, locations, "terminal", how, salt_by="trans_id", hot=hot
    )
