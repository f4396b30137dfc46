"""Exact and approximate transaction metrics per card, account and city."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cardwarden.analytics import activity, sketches
from cardwarden.fraud.bank import materialize_card_owners
from cardwarden.plans.setting import REPORT_RUN_TS
from cardwarden.schemas import TERMINALS, TRANSACTIONS
from cardwarden.sources.extracts import Extracts


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's card velocity features over the trailing hour and 24 hours."""
    features = activity.add_velocity_features(
        Extracts(spark, data_dir).read(TRANSACTIONS)
    )
    return features.select(
        "trans_id", "count_1h", "rejects_1h", "count_24h", "spent_24h"
    )


def account_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily inflow and outflow, with a running net total."""
    extracts = Extracts(spark, data_dir)
    return activity.compute_daily_turnover(
        extracts.read(TRANSACTIONS), materialize_card_owners(extracts)
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate card charges and the amount to refund."""
    return activity.find_duplicate_charges(Extracts(spark, data_dir).read(TRANSACTIONS))


def expiring_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passports and account agreements that expire within 30 days, before they trigger fraud rules."""
    return activity.find_expiring_documents(
        Extracts(spark, data_dir), REPORT_RUN_TS.date(), timedelta(days=30)
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct card count per city, daily and over the trailing week."""
    extracts = Extracts(spark, data_dir)
    return sketches.estimate_active_cards(
        extracts.read(TRANSACTIONS), extracts.read(TERMINALS)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the amount per operation type and result."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    return sketches.estimate_amount_quantiles(
        Extracts(spark, data_dir).read(TRANSACTIONS), quantiles
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards and terminals that account for more than 0.2% of all transactions."""
    keys = {"card": "card_num", "terminal": "terminal"}
    return sketches.find_heavy_hitters(
        Extracts(spark, data_dir).read(TRANSACTIONS), keys, min_share=0.002
    )
