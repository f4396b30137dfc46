"""Test the ML models for holdout accuracy on the sample dataset and robustness to edge cases."""

import json
from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cardwarden.fraud.bank import BankData
from cardwarden.functions.times import moment
from cardwarden.models import fraud_score, rule_mining, segments
from cardwarden.models.features import build_transaction_features
from cardwarden.plans import scoring
from cardwarden.plans.scoring import TRAINING_ENDS
from cardwarden.plans.shared_sql import TRANSACTIONS_WITH_OWNER
from cardwarden.schemas import FRAUD_LABELS
from cardwarden.scratch import materialize
from cardwarden.sources.extracts import Extracts
from tests.support.results import assert_same_rows, parametrize_plans, run_sql
from tests.support.tables import create_df


def area_under_roc(scores, is_fraud):
    is_labelled = is_fraud.notna()
    ranks = scores[is_labelled].astype(float).rank(na_option="top")
    is_positive = is_fraud[is_labelled] == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def join_ground_truth(scores, data_dir, predicate):
    """Join scores to the transactions matching ``predicate``, asserting exactly one finite score per transaction."""
    ground_truth = pd.DataFrame(
        run_sql(
            data_dir,
            f"select * from card_transactions left join fraud_labels using (trans_id) where {predicate}",
        )
    )
    scores = scores.to_pandas()
    assert sorted(scores.trans_id) == sorted(ground_truth.trans_id)
    assert np.isfinite(scores.score).all()
    return ground_truth.merge(scores)


@pytest.fixture(scope="module")
def awkward_bank(spark, awkward_dir):
    return BankData.of(Extracts(spark, awkward_dir))


@pytest.fixture(scope="module")
def awkward_features(awkward_bank):
    return materialize(build_transaction_features(awkward_bank))


@parametrize_plans("fraud_score_model", on=["sample_dir"])
def test_fraud_score_holdout_auc_exceeds_amount_baseline(data_dir, result):
    scored = join_ground_truth(result, data_dir, f"trans_date >= '{TRAINING_ENDS}'")
    assert scored.score.between(0, 1).all()
    assert area_under_roc(scored.score, scored.is_fraud) > max(
        0.9, area_under_roc(scored.amt, scored.is_fraud)
    )


def test_threshold_metrics_count_scores_at_or_above_threshold(spark):
    scores_df = create_df(
        spark, "trans_id bigint, score double", enumerate([0.0, 0.2, 0.5, 0.5, 0.8])
    )
    labels_df = create_df(
        spark, FRAUD_LABELS, [(0, 0), (1, 1), (2, 0), (3, 1), (4, 7), (99, 1)]
    )
    expected = [
        (0, 5, 4, 2, 0.5, 1),
        (0.25, 3, 2, 1, 0.5, 0.5),
        (0.5, 3, 2, 1, 0.5, 0.5),
        (0.75, 1, 0, 0, None, 0),
    ]
    assert_same_rows(
        fraud_score.compute_threshold_metrics(scores_df, labels_df, steps=4), expected
    )


@parametrize_plans("fraud_score_thresholds", on=["sample_dir"])
def test_precision_and_recall_are_high_at_midpoint_threshold(result):
    metrics = result.to_pandas().set_index("threshold").loc[0.5]
    assert min(metrics.alert_precision, metrics.alert_recall) > 0.75


def test_features_do_not_leak_future_data(awkward_bank, awkward_features):
    before_cutoff = col("trans_date") < moment(datetime(2024, 1, 20))
    bank_at_cutoff = replace(
        awkward_bank, transactions=awkward_bank.transactions.where(before_cutoff)
    )
    assert_same_rows(
        build_transaction_features(bank_at_cutoff),
        awkward_features.where(before_cutoff),
    )


def test_scores_are_independent_of_partitioning_and_holdout_labels(
    spark, awkward_dir, awkward_features, tmp_path
):
    labels_df = Extracts(spark, awkward_dir).read(FRAUD_LABELS)
    flipped_labels_df = labels_df.join(awkward_features, "trans_id").selectExpr(
        "trans_id",
        f"if(trans_date < '{TRAINING_ENDS}', is_fraud, 1 - is_fraud) as is_fraud",
    )
    first_df = fraud_score.train_and_score(
        awkward_features, labels_df, TRAINING_ENDS, str(tmp_path / "a")
    )
    second_df = fraud_score.train_and_score(
        awkward_features.repartition(7),
        flipped_labels_df,
        TRAINING_ENDS,
        str(tmp_path / "b"),
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())
    aucs = [
        json.loads((tmp_path / name / "quality.json").read_text())["area_under_roc"]
        for name in "ab"
    ]
    assert sum(aucs) == pytest.approx(1)


def test_single_class_labels_produce_constant_scores(awkward_features, tmp_path):
    labels_df = awkward_features.selectExpr("trans_id", "0 as is_fraud")
    scores_df = fraud_score.train_and_score(
        awkward_features, labels_df, TRAINING_ENDS, str(tmp_path)
    )
    assert scores_df.select("score").distinct().count() == 1


@parametrize_plans("transaction_anomaly_scores", on=["sample_dir"])
def test_anomaly_scores_find_fraud_without_labels(data_dir, result):
    scored = join_ground_truth(
        result, data_dir, "card_num is not null and trans_date is not null"
    )
    assert area_under_roc(scored.score, scored.is_fraud) > 0.85


def test_anomaly_scores_cover_edge_cases_and_are_deterministic(spark, awkward_dir):
    first_df, second_df = (
        scoring.transaction_anomaly_scores(spark, awkward_dir) for _ in range(2)
    )
    join_ground_truth(
        first_df.toArrow(),
        awkward_dir,
        "card_num is not null and trans_date is not null",
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


@parametrize_plans("client_segments")
def test_segment_features_match_sql_and_clusters_are_compact(data_dir, result):
    reference_sql = f"""with {TRANSACTIONS_WITH_OWNER}
        select client_id, ln(count(*)), coalesce(avg(ln(1 + abs(amt::double))), 0),
            count(*) filter (oper_type = 'WITHDRAW') / count(*), count(*) filter (hour(trans_date) < 6) / count(*)
        from owned group by client_id order by client_id"""
    expected = pd.DataFrame(run_sql(data_dir, reference_sql)).set_index("client_id")
    clients = result.to_pandas().set_index("client_id").sort_index()
    features = clients[list(segments.CLIENT_FEATURES)]
    assert list(features.index) == list(expected.index)
    np.testing.assert_allclose(features, expected, rtol=1e-12)

    scaled_features = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(clients.segment).transform(
        "mean"
    )
    assert set(clients.segment) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.65 * (
        scaled_features**2
    ).to_numpy().sum()


def test_identical_clients_share_a_segment(spark):
    features_df = spark.range(9).selectExpr(
        "string(id) as client_id",
        *(f"0.1d as {name}" for name in segments.CLIENT_FEATURES),
    )
    assert {row.segment for row in segments.assign_segments(features_df).collect()} == {
        0
    }


def test_rule_mining_finds_injected_rule_and_skips_known_rule(spark):
    rows = [(n, datetime(2024, 1 + n % 5, 1), n % 2, n % 3, n % 7) for n in range(2100)]
    features_df = create_df(
        spark, "trans_id bigint, trans_date timestamp_ntz, a int, b int, c int", rows
    )
    labels_df = features_df.selectExpr(
        "trans_id", "int(a = 0 and b = 0 or c = 0) as is_fraud"
    )
    rules_df = rule_mining.discover_rules(
        features_df,
        features_df.where("c = 0"),
        labels_df,
        datetime(2024, 4, 1),
        ["a = 0", "b = 0", "c = 0", "c < 6"],
    )
    assert_same_rows(
        rules_df, [(1, "a = 0 and b = 0", 300, 180, 180, 120, 120, 1, 1, 1)]
    )


def test_rule_mining_returns_all_qualifying_rules(spark):
    flag_exprs = (f"double(id % 20 = {n}) as flag_{n}" for n in range(7))
    features_df = spark.range(2000).selectExpr(
        "id as trans_id", "timestamp_ntz '2024-01-01' as trans_date", *flag_exprs
    )
    labels_df = features_df.selectExpr("trans_id", "int(trans_id % 20 < 7) as is_fraud")
    rules_df = rule_mining.discover_rules(
        features_df, features_df.limit(0), labels_df, TRAINING_ENDS
    )
    assert_same_rows(
        rules_df.select("rule", "train_frauds"),
        [(f"flag_{n} = 1", 100) for n in range(7)],
    )


@pytest.mark.parametrize("unit", [1, 100])
def test_rule_thresholds_derive_from_training_data_and_scale_with_amounts(spark, unit):
    rows = [
        (n, datetime(2024, 1 if n <= 1000 else 3, 1), float(n * unit))
        for n in range(1, 1501)
    ]
    features_df = create_df(
        spark, "trans_id bigint, trans_date timestamp_ntz, amount double", rows
    )
    labels_df = features_df.selectExpr("trans_id", "int(trans_id > 900) as is_fraud")
    rules_df = rule_mining.discover_rules(
        features_df, features_df.limit(0), labels_df, TRAINING_ENDS
    )
    assert [row.rule for row in rules_df.collect()] == [f"amount >= {910 * unit}"]


@parametrize_plans("discover_fraud_rules", on=["sample_dir"])
def test_discovered_rules_generalize_to_holdout_set(result):
    rules = result.to_pandas()
    assert rules.holdout_frauds.sum() / rules.holdout_verdicts.sum() > 0.7
    assert rules.holdout_recall.sum() > 0.6
