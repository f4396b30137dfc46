"""Streaming jobs that replay the extracts in batches, restarting the query between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.fraud.bank import materialize_card_owners
from cardwarden.plans.setting import (
    LOAD_RUN_TS,
    format_history,
    create_scratch_warehouse,
)
from cardwarden.schemas import (
    BLACKLIST,
    BLACKLIST_FEED,
    CARDS,
    LANDING_FILES,
    LEDGER,
    TERMINAL_FEED,
    TERMINALS,
    TRANSACTION_FEED,
    TRANSACTIONS,
)
from cardwarden.sources.extracts import Extracts
from cardwarden.streaming import bursts, document_alerts, loads, sequence_alerts
from cardwarden.streaming.replay import replay_files, replay_tables


def stream_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transaction files as they arrive in a watched folder and return the appended transactions."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts, TRANSACTIONS, CARDS, LEDGER)
    replay_files(
        partial(loads.watch_transaction_files, store, clock=lambda: LOAD_RUN_TS),
        extracts.read(LANDING_FILES),
    )
    return store.read_loaded(TRANSACTIONS)


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream by transaction ID and return each ID's first record and delivery count."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts)
    replay_tables(
        partial(loads.keep_first_deliveries, store), extracts.read(TRANSACTION_FEED)
    )
    return loads.first_deliveries(store)


def stream_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of full snapshots into the terminal SCD2 table and return the complete history."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts, TERMINALS)
    replay_tables(
        partial(loads.follow_terminal_snapshots, store, clock=lambda: LOAD_RUN_TS),
        extracts.read(TERMINAL_FEED),
    )
    return format_history(store.read(TERMINALS))


def stream_document_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for blacklisted passports, expired passports and expired accounts as transactions arrive."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts)
    job = partial(
        document_alerts.alert_on_documents,
        store,
        owners=materialize_card_owners(extracts),
        listed=extracts.read(BLACKLIST),
    )
    replay_tables(job, extracts.read(TRANSACTIONS))
    return store.read(document_alerts.DOCUMENT_ALERTS)


def stream_blacklist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches between the transaction and blacklist streams, regardless of arrival order."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts, BLACKLIST)
    job = partial(
        document_alerts.alert_on_blacklist,
        store,
        owners=materialize_card_owners(extracts),
    )
    replay_tables(job, extracts.read(TRANSACTIONS), extracts.read(BLACKLIST_FEED))
    return store.read(document_alerts.BLACKLIST_ALERTS)


def stream_city_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for city changes within an hour, corrected for late-arriving rows."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts)
    job = partial(
        sequence_alerts.alert_on_city_hops,
        store,
        owners=materialize_card_owners(extracts),
        history=extracts.read(TERMINALS),
    )
    replay_tables(job, extracts.read(TRANSACTIONS))
    return sequence_alerts.HOP_ALERTS.read(store)


def stream_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active amount-probing alerts, including those whose attempts span batches or arrive late."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts)
    job = partial(
        sequence_alerts.alert_on_amount_probing,
        store,
        owners=materialize_card_owners(extracts),
    )
    replay_tables(job, extracts.read(TRANSACTIONS))
    return sequence_alerts.PROBING_ALERTS.read(store)


def stream_terminal_reject_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows with at least three rejects per terminal, ignoring rows over three days late."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts)
    replay_tables(
        partial(bursts.track_reject_windows, store), extracts.read(TRANSACTIONS)
    )
    return store.read(bursts.REJECT_WINDOWS).drop("day")


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize transactions by card and return each session with its reject count and total spend."""
    extracts = Extracts(spark, data_dir)
    store = create_scratch_warehouse(extracts)
    replay_tables(
        partial(bursts.track_card_sessions, store), extracts.read(TRANSACTIONS)
    )
    return bursts.CARD_SESSIONS.read(store)
