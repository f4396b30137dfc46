"""Rank documents by quality with a Bradley-Terry model and apply a cutoff at a corpus quantile.

A document's *strength* is linear in a basis expansion of its features, and one document is preferred to another with
probability ``sigmoid(difference of strengths)``. Strengths are only relative, so the cutoff is a quantile.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    row_number,
    sequence,
    try_mod,
    when,
    xxhash64,
)

from cardwarden.llm.batches import counts_to_offsets, map_text_chunks
from cardwarden.llm.frames import sample_balanced_labels
from cardwarden.llm.text_features import FEATURES, extract_features
from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize, scope

THRESHOLD = 0.3
# Piecewise-linear basis functions per feature, so the model can penalize both high and low values.
_RAMPS = 10
# Strengths are rounded to a bounded grid, so that their exact histogram is small for any corpus.
_GRID_STEP, _GRID_LIMIT = 1 / 256, 64


@dataclass(frozen=True)
class Ranker:
    weights: np.ndarray

    def strengths(self, texts: pa.Array) -> pa.Array:
        raw_strengths = (_expand_basis(extract_features(texts)) * self.weights).sum(
            axis=1
        )
        return pa.array(
            np.round(np.clip(raw_strengths, -_GRID_LIMIT, _GRID_LIMIT) / _GRID_STEP)
            * _GRID_STEP
        )


def build_preference_pairs(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 5_000,
    pairs_per_doc: int = 4,
) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs from ``labels`` (1 good, 0 poor).

    Up to ``max_per_class`` documents per class are sampled and shuffled, and each is paired with ``pairs_per_doc``
    consecutive documents of the other class.
    """
    sampled = sample_balanced_labels(documents, labels, max_per_class)
    num_poor, num_good = sampled.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    is_good = col("label") == 1
    shuffle_window = Window.partitionBy("label").orderBy(xxhash64("doc_id"))
    indexed = sampled.withColumn("seat", row_number().over(shuffle_window) - 1)
    pair_index = explode(
        sequence(col("seat") * pairs_per_doc, (col("seat") + 1) * pairs_per_doc - 1)
    )
    other_class_size = when(is_good, num_poor).otherwise(num_good)
    pair_keys = indexed.withColumn("seat", pair_index).withColumn(
        "seat", try_mod("seat", other_class_size)
    )
    pairs = pair_keys.join(
        indexed.selectExpr("doc_id as rival", "1 - label as label", "seat"),
        ["label", "seat"],
    )
    winner, loser = (
        when(condition, col("doc_id")).otherwise(col("rival"))
        for condition in (is_good, ~is_good)
    )
    return pairs.select(winner.alias("winner_id"), loser.alias("loser_id")).distinct()


def train_ranker(
    documents: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 40_000,
    weight_decay: float = 0.5,
) -> Ranker:
    """Fit a ranker on the full texts of up to ``max_pairs`` (``winner_id``, ``loser_id``) pairs, sampled by hash.

    Pairs with a null or unknown id are ignored, duplicate pairs count each time, and contradictory pairs offset each
    other. Without pairs, every text has strength 0.
    """
    with scope():
        pairs = pairs.select("winner_id", "loser_id").dropna()
        pairs = materialize(
            pairs.orderBy(xxhash64("winner_id", "loser_id")).limit(max_pairs)
        )
        ids = pairs.select(explode(array("winner_id", "loser_id")).alias("doc_id"))
        paired_docs = documents.select("doc_id", "text").join(
            broadcast(ids), "doc_id", "left_semi"
        )
        features = map_text_chunks(
            lambda texts: pa.array(list(extract_features(texts))),
            pa.list_(pa.float64()),
        )
        features_df = (
            paired_docs.withColumn("features", features)
            .groupBy("doc_id")
            .agg(F.min("features").alias("features"))
        )
        table, pair_columns = (
            features_df.toArrow().sort_by("doc_id"),
            pairs.toArrow().columns,
        )

    ids, pair_columns = table["doc_id"].to_numpy(), np.stack(
        [column.to_numpy() for column in pair_columns]
    )
    pair_columns = np.searchsorted(
        ids, pair_columns[:, np.isin(pair_columns, ids).all(axis=0)]
    )
    basis = _expand_basis(
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return Ranker(
        _fit_bradley_terry(
            basis, *pair_columns[:, np.lexsort(pair_columns)], weight_decay
        )
    )


def strength(ranker: Ranker) -> Column:
    """Compute the strength of each row's ``text``. Null is treated as empty; identical texts always tie."""
    return map_text_chunks(ranker.strengths, pa.float64())


def find_best_drop_fraction(df: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all rows in ``df`` (``doc_id``, ``strength``) to drop to minimize misclassifications.

    Ties go to the cutoff in the widest gap between strengths. Without labels, nothing is dropped.
    """
    strengths, cdf = _compute_empirical_cdf(df)
    labelled = lookup_join(
        df.select("doc_id", "strength"),
        labels.select("doc_id", "label").distinct(),
        "doc_id",
    )
    net_good = count_if(col("label") == 1) - count_if(col("label") == 0)
    drop_costs = dict(labelled.groupBy("strength").agg(net_good).collect())
    errors = counts_to_offsets(
        np.array([drop_costs.get(value, 0) for value in strengths], np.int64)
    )
    if errors.min() == 0:
        return 0.0
    gaps = np.diff(strengths, prepend=strengths[0], append=strengths[-1])
    return float(cdf[np.lexsort((-gaps, errors))[0]])


def add_quality_scores(
    df: DataFrame, drop_share: float, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted`` (1 good, 0 poor) based on the ``strength`` column.

    The score increases with strength and crosses ``threshold`` at the exact ``drop_share`` quantile of all rows.
    Rows tied across the quantile are all predicted good. A null strength produces nulls. ``df`` is read twice.
    """
    if not (0 <= drop_share <= 1 and 0 < threshold < 1):
        raise ValueError(
            "drop_share must be from 0 to 1, and threshold between 0 and 1"
        )
    strengths, cdf = _compute_empirical_cdf(df)
    edges = (
        np.concatenate([strengths[:1] - 1, strengths, strengths[-1:] + 1])
        if len(strengths)
        else np.zeros(2)
    )
    cutoff_index = np.searchsorted(cdf, drop_share, "right") - 1
    cutoff = float(edges[cutoff_index : cutoff_index + 2].mean())
    score = 1 / (1 + exp(cutoff - col("strength") - log(threshold / (1 - threshold))))
    return df.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def _compute_empirical_cdf(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct strengths in ascending order, and the fraction of rows below each one and below infinity."""
    counts = sorted(
        df.filter(col("strength").isNotNull()).groupBy("strength").count().collect()
    )
    cumulative_counts = counts_to_offsets(
        np.array([count for _, count in counts], np.int64)
    )
    return np.array([value for value, _ in counts], float), cumulative_counts / max(
        cumulative_counts[-1], 1
    )


def _expand_basis(features: np.ndarray) -> np.ndarray:
    ramps = np.clip(features[:, :, None] * _RAMPS - np.arange(_RAMPS), 0, 1)
    return ramps.reshape(len(features), len(FEATURES) * _RAMPS)


def _fit_bradley_terry(
    basis: np.ndarray, winners: np.ndarray, losers: np.ndarray, weight_decay: float
) -> np.ndarray:
    """Minimize the L2-regularized logistic loss on winner-minus-loser basis vectors using Newton's method."""
    weights = np.zeros(basis.shape[1])
    # Pairs that share documents are not independent samples, so scale up the regularization.
    l2_penalty = weight_decay * max(1, 2 * len(winners) / max(len(basis), 1))
    for _ in range(50):
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        for start in range(0, len(winners), 4096):
            differences = (
                basis[winners[start : start + 4096]]
                - basis[losers[start : start + 4096]]
            )
            error_probs = np.exp(-np.logaddexp(0, differences @ weights))
            gradient -= error_probs @ differences
            hessian += (differences.T * (error_probs * (1 - error_probs))) @ differences
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights
