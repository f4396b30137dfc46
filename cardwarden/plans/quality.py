"""Data-quality reports on the feeds and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwarden.analytics import feed_health
from cardwarden.feeds import blacklist, terminals, transactions
from cardwarden.fraud import spellings, travel
from cardwarden.fraud.bank import materialize_card_owners
from cardwarden.functions.columns import prepend_constants, union_all
from cardwarden.operators.constraints import (
    count_invalid_values,
    find_key_violations,
    find_missing_foreign_keys,
)
from cardwarden.operators.joins import prune_stored_ids
from cardwarden.operators.versions import current_rows
from cardwarden.schemas import (
    ACCOUNTS,
    BLACKLIST,
    BLACKLIST_FEED,
    CARDS,
    CLIENTS,
    TERMINAL_FEED,
    TERMINALS,
    TRANSACTION_FEED,
    TRANSACTION_FIELDS,
    TRANSACTIONS,
)
from cardwarden.sources.extracts import Extracts, get_extract_name

_COLUMN_RULES = {
    TRANSACTION_FEED: transactions.RULES,
    TERMINAL_FEED: terminals.RULES,
    BLACKLIST_FEED: blacklist.RULES,
}
# Each feed's key column and the SQL expression that defines its uniqueness scope.
_KEYS = {
    TRANSACTION_FEED: ("transaction_id", "'all'"),
    TERMINAL_FEED: ("terminal_id", "string(feed_date)"),
    BLACKLIST_FEED: ("passport_num", "file_name"),
}
# (child table, foreign key, parent table, parent key)
_FOREIGN_KEYS = (
    (ACCOUNTS, "client", CLIENTS, "client_id"),
    (CARDS, "account_num", ACCOUNTS, "account_num"),
    (TRANSACTIONS, "card_num", CARDS, "card_num"),
    (TRANSACTIONS, "terminal", TERMINALS, "terminal_id"),
    (TRANSACTION_FEED, "card_num", CARDS, "card_num"),
    (TRANSACTION_FEED, "terminal", TERMINALS, "terminal_id"),
)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed values outside the allowed operation types, operation results and terminal types."""
    extracts = Extracts(spark, data_dir)
    return union_all(
        prepend_constants(
            count_invalid_values(
                extracts.read(feed), rules.domain_faults(), "file_name"
            ),
            table_name=feed.name,
        )
        for feed, rules in _COLUMN_RULES.items()
        if rules.domains
    )


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed values that violate the data type or length limit of their warehouse column."""
    extracts = Extracts(spark, data_dir)
    return union_all(
        prepend_constants(
            count_invalid_values(extracts.read(feed), rules.type_faults(), "file_name"),
            table_name=feed.name,
        )
        for feed, rules in _COLUMN_RULES.items()
    )


def check_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate feed keys and already loaded transaction IDs, using exact string comparison."""
    extracts = Extracts(spark, data_dir)
    stored_ids = prune_stored_ids(
        extracts.read(TRANSACTIONS),
        transactions.parse_lines(extracts.read(TRANSACTION_FEED)),
        "trans_id",
    )
    stored_keys = {
        TRANSACTION_FEED: stored_ids.selectExpr("string(trans_id) as key_value")
    }
    reports = []
    for feed, (key, scope) in _KEYS.items():
        keys = extracts.read(feed).selectExpr(
            f"{scope} as scope", f"{key} as key_value"
        )
        reports.append(
            prepend_constants(
                find_key_violations(
                    keys, ["key_value"], ["scope"], stored_keys.get(feed)
                ),
                table_name=feed.name,
            )
        )
    return union_all(reports)


def check_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys that reference a missing client, account, card or terminal."""
    extracts = Extracts(spark, data_dir)
    return union_all(
        prepend_constants(
            find_missing_foreign_keys(
                extracts.read(child), foreign_key, extracts.read(parent), parent_key
            ),
            table_name=get_extract_name(child),
            column_name=foreign_key,
        )
        for child, foreign_key, parent, parent_key in _FOREIGN_KEYS
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw transaction column per feed date: row, null and distinct counts and value lengths."""
    return feed_health.profile_columns(
        Extracts(spark, data_dir).read(TRANSACTION_FEED), TRANSACTION_FIELDS
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of transaction arrival delays, in days, for each business date."""
    return feed_health.compute_arrival_delays(
        Extracts(spark, data_dir).read(TRANSACTIONS)
    )


def blacklist_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blacklist corrections that the insert-only merge ignores."""
    extracts = Extracts(spark, data_dir)
    return blacklist.find_ignored_corrections(
        extracts.read(BLACKLIST_FEED), extracts.read(BLACKLIST)
    )


def blacklist_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored or incoming blacklist entries that match no client because the passport number is malformed."""
    extracts = Extracts(spark, data_dir)
    blacklist_entries = union_all(
        extracts.read(table) for table in (BLACKLIST, BLACKLIST_FEED)
    )
    return spellings.find_malformed_passports(
        blacklist_entries, current_rows(extracts.read(CLIENTS))
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spelling variants of terminal cities and the false-positive city hops they cause."""
    extracts = Extracts(spark, data_dir)
    history = extracts.read(TERMINALS)
    hops = travel.find_quick_hops(
        travel.build_visits(
            extracts.read(TRANSACTIONS), materialize_card_owners(extracts), history
        )
    )
    return spellings.find_city_variants(history, hops)
