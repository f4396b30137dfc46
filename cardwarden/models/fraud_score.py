"""Predict fraud probability with a random forest trained on investigators' labels."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, sequence, try_divide

from cardwarden.folders import Folder
from cardwarden.fraud.insights import verdicts
from cardwarden.functions.columns import total
from cardwarden.functions.times import moment
from cardwarden.models.features import FEATURES, repartition_deterministically
from cardwarden.scratch import materialize

log = logging.getLogger(__name__)

_FALLBACK_SCORE = 0.5


@dataclass(frozen=True)
class EvaluationMetrics:
    """Label counts and ROC AUC for a set of scores. The AUC is ``None`` unless both classes are present."""

    verdicts: int
    frauds: int
    area_under_roc: float | None


def train(features: DataFrame, labels: DataFrame, model_dir: str) -> None:
    """Fit on the labelled rows and save the model to ``model_dir``, which must not already contain one.

    Each regression tree averages 0/1 labels, giving a fraud rate. No forest is saved if either class is missing.
    """
    labelled_df = materialize(features.join(verdicts(labels), "trans_id"))
    label_count, fraud_count = _count_classes(labelled_df)
    has_forest = 0 < fraud_count < label_count
    if has_forest:
        forest = RandomForestRegressor(
            labelCol="is_fraud", numTrees=50, maxDepth=7, minInstancesPerNode=5, seed=1
        )
        forest.fit(
            _assemble_features(
                repartition_deterministically(labelled_df, "trans_id", label_count),
                FEATURES,
            )
        ).save(f"{model_dir}/forest")
    metadata = {
        "features": FEATURES,
        "verdicts": label_count,
        "frauds": fraud_count,
        "has_forest": has_forest,
    }
    Folder(features.sparkSession, model_dir).publish_text(
        "model.json", json.dumps(metadata, indent=1)
    )


def score(features: DataFrame, model_dir: str) -> DataFrame:
    """Return ``trans_id`` and a ``score`` in [0, 1], using the model saved in ``model_dir``."""
    metadata = json.loads(
        Folder(features.sparkSession, model_dir).read_text("model.json")
    )
    if not metadata["has_forest"]:
        return features.select("trans_id", lit(_FALLBACK_SCORE).alias("score"))
    forest = RandomForestRegressionModel.load(f"{model_dir}/forest")
    return forest.transform(
        _assemble_features(features, metadata["features"])
    ).selectExpr("trans_id", "prediction as score")


def evaluate(scores: DataFrame, labels: DataFrame) -> EvaluationMetrics:
    """Compute evaluation metrics over the scored transactions that have a label."""
    labelled_df = materialize(scores.join(verdicts(labels), "trans_id"))
    label_count, fraud_count = _count_classes(labelled_df)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="is_fraud", numBins=0
    )
    return EvaluationMetrics(
        label_count,
        fraud_count,
        evaluator.evaluate(labelled_df) if 0 < fraud_count < label_count else None,
    )


def compute_threshold_metrics(
    scores: DataFrame, labels: DataFrame, steps: int = 20
) -> DataFrame:
    """Compute the alert count, precision and recall at each threshold up to the highest score."""
    aggregates = {
        "alerts": count("*"),
        "verdicts": count("is_fraud"),
        "frauds": total("is_fraud"),
    }
    bands_df = materialize(
        scores.join(verdicts(labels), "trans_id", "left")
        .groupBy(floor(col("score") * steps).alias("band"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return (
        bands_df.withColumn("step", explode(sequence(lit(0), "band")))
        .groupBy((col("step") / steps).alias("threshold"))
        .agg(*(F.sum(name).alias(name) for name in aggregates))
        .withColumn("alert_precision", try_divide("frauds", "verdicts"))
        .withColumn(
            "alert_recall", try_divide("frauds", bands_df.agg(F.sum("frauds")).scalar())
        )
    )


def train_and_score(
    features: DataFrame, labels: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on rows before ``cutoff`` and score the rest. Holdout metrics are saved alongside the model."""
    features = materialize(features)
    in_training = col("trans_date") < moment(cutoff)
    train(features.filter(in_training), labels, model_dir)
    scores = score(features.filter(~in_training), model_dir)
    metrics = evaluate(scores, labels)
    Folder(features.sparkSession, model_dir).publish_text(
        "quality.json", json.dumps(asdict(metrics), indent=1)
    )
    log.info("Model %s on held-out verdicts: %s", model_dir, metrics)
    return scores


def _count_classes(labelled_df: DataFrame) -> tuple[int, int]:
    return tuple(labelled_df.agg(count("*"), total("is_fraud")).first())


def _assemble_features(
    features: DataFrame, input_cols: list[str] | tuple[str, ...]
) -> DataFrame:
    return VectorAssembler(inputCols=list(input_cols), outputCol="features").transform(
        features
    )
