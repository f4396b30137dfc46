"""Aggregate metrics on fraud rule hits, and their sensitivity to changes in data or thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.feeds import blacklist, terminals
from cardwarden.feeds.delivery import Delivery
from cardwarden.fraud import insights, rules, travel
from cardwarden.fraud.bank import BankData, materialize_card_owners
from cardwarden.schemas import (
    BLACKLIST_FEED,
    FRAUD_LABELS,
    TERMINAL_FEED,
    TERMINALS,
    TRANSACTIONS,
)
from cardwarden.sources.extracts import Extracts

_RANKED_CLIENTS = 100
_SWEPT_MINUTES = (5, 15, 30, 60, 120, 360, 1440)


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit counts, client counts and amounts per day and rule."""
    return insights.summarize_daily_hits(_compute_hits(Extracts(spark, data_dir)))


def fraud_client_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 clients by investigation priority."""
    return insights.rank_clients(
        _compute_hits(Extracts(spark, data_dir)), _RANKED_CLIENTS
    )


def first_hit_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest hit time across all rules for each client in the fraud report."""
    return (
        _compute_hits(Extracts(spark, data_dir))
        .groupBy("passport", "fio", "phone")
        .agg(F.min("event_dt").alias("event_dt"))
    )


def fraud_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlap in flagged transactions and clients for each pair of rules."""
    return insights.compute_rule_overlap(_compute_hits(Extracts(spark, data_dir)))


def fraud_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up flagged transaction counts and amounts against total volume, by city and terminal type."""
    extracts = Extracts(spark, data_dir)
    return insights.compute_exposure_rollup(
        _compute_hits(extracts), extracts.read(TRANSACTIONS), extracts.read(TERMINALS)
    )


def fraud_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's precision and recall against the investigators' fraud labels."""
    extracts = Extracts(spark, data_dir)
    return insights.rule_precision(
        _compute_hits(extracts),
        extracts.read(TRANSACTIONS),
        extracts.read(FRAUD_LABELS),
    )


def rule_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transactions that the rules silently skip, by feed date and reason."""
    return insights.summarize_coverage_gaps(Extracts(spark, data_dir))


def backdated_blacklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored transactions that are flagged retroactively by new, backdated blacklist entries."""
    extracts = Extracts(spark, data_dir)
    new_entries = blacklist.admit(
        Delivery.of_rows(extracts.read(BLACKLIST_FEED)), extracts
    ).rows
    matches = rules.find_blacklist_matches(
        extracts.read(TRANSACTIONS),
        materialize_card_owners(extracts),
        new_entries.withColumnRenamed("feed_date", "listed_on"),
    )
    return matches.select(
        "trans_id",
        "trans_date",
        "amt",
        "client_id",
        "passport_num",
        "entry_dt",
        "listed_on",
    )


def terminal_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-hop hits that are added, removed or shifted in time by applying the terminal snapshots."""
    extracts = Extracts(spark, data_dir)
    owners = materialize_card_owners(extracts)
    updated_history = terminals.admit(
        Delivery.of_rows(extracts.read(TERMINAL_FEED)), extracts
    ).rows
    hits_before, hits_after = (
        rules.city_hop_hits(extracts.read(TRANSACTIONS), owners, history, details=False)
        for history in (extracts.read(TERMINALS), updated_history)
    )
    return insights.diff_hits(hits_before, hits_after)


def city_hop_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the city-hop rule would raise at time thresholds from five minutes to one day."""
    extracts = Extracts(spark, data_dir)
    visits = travel.build_visits(
        extracts.read(TRANSACTIONS),
        materialize_card_owners(extracts),
        extracts.read(TERMINALS),
    )
    return travel.sweep_time_limits(visits, _SWEPT_MINUTES)


def _compute_hits(extracts: Extracts) -> DataFrame:
    return rules.all_hits(BankData.of(extracts))
