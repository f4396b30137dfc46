"""Training and scoring of the machine learning models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardwarden.fraud.bank import BankData, materialize_card_owners
from cardwarden.fraud.rules import all_hits
from cardwarden.models import anomalies, fraud_score, rule_mining, segments
from cardwarden.models.features import build_transaction_features
from cardwarden.schemas import FRAUD_LABELS, TERMINALS, TRANSACTIONS
from cardwarden.scratch import create_temp_folder
from cardwarden.sources.extracts import Extracts

TRAINING_ENDS = datetime(2024, 2, 8)


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labels before 8 February 2024 and return the fraud probability of every later transaction."""
    extracts = Extracts(spark, data_dir)
    features = build_transaction_features(BankData.of(extracts))
    return fraud_score.train_and_score(
        features,
        extracts.read(FRAUD_LABELS),
        TRAINING_ENDS,
        create_temp_folder(spark, "model"),
    )


def fraud_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall on held-out labels at each fraud score threshold."""
    return fraud_score.compute_threshold_metrics(
        fraud_score_model(spark, data_dir), Extracts(spark, data_dir).read(FRAUD_LABELS)
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised anomaly scores for each transaction, relative to its card and to the whole bank."""
    extracts = Extracts(spark, data_dir)
    return anomalies.score_anomalies(
        extracts.read(TRANSACTIONS), extracts.read(TERMINALS)
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's card usage features and assign the client to one of four segments."""
    extracts = Extracts(spark, data_dir)
    return segments.assign_segments(
        segments.build_client_features(
            extracts.read(TRANSACTIONS), materialize_card_owners(extracts)
        )
    )


def discover_fraud_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine short rules for confirmed fraud that the five existing rules miss, with precision on held-out labels."""
    extracts = Extracts(spark, data_dir)
    bank = BankData.of(extracts)
    return rule_mining.discover_rules(
        build_transaction_features(bank),
        all_hits(bank, details=False),
        extracts.read(FRAUD_LABELS),
        TRAINING_ENDS,
    )
