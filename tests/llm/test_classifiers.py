"""Tests for the toxicity and quality classifiers. All texts, insults and noise defined here are synthetic."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardwarden.llm import plans, quality, toxicity
from cardwarden.llm.frames import sample_balanced_labels
from cardwarden.llm.text_features import FEATURES, extract_features
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support.results import assert_same_rows
from tests.support.tables import create_df

LABELS_SCHEMA = "doc_id bigint, label int"
PAIRS_SCHEMA = "winner_id bigint, loser_id bigint"
INSULTS = ("dunderhead", "nincompoop", "blockhead")
VOCABULARY = random_words(random.Random(0), 300)


def generate_text(rng, *extra_words):
    words = [*rng.choices(VOCABULARY, k=60), *extra_words]
    rng.shuffle(words)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, *rng.choices(INSULTS, k=3 * (n % 4 == 0))))
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(300)),
        (901, 0),
        (908, 0),
        (None, 1),
        (902, None),
        (5000, 1),
    ]
    return toxicity.train_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS, clashing=True),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_unseen_misspellings_score_as_toxic(spark, model):
    rng = random.Random(2)
    rows = [
        (
            1,
            generate_text(
                rng, "DUNDERHEAAD!!", "n1ncompoop", "blockheads", "dundderhead"
            ),
        ),
        (2, generate_text(rng)),
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, rows).selectExpr("*", "'old' as score"), model
    )
    assert_same_rows(scored_df.select("doc_id", "predicted"), [(1, 1), (2, 0)])


def test_score_is_softmax_of_averaged_embeddings(model):
    texts = pa.array([generate_text(random.Random(3), "blockhead"), "", "nincompoop"])
    for bag, probability in zip(
        model.vocabulary.bags(texts).to_pylist(),
        model.chances(texts).to_pylist(),
        strict=True,
    ):
        logits = (
            np.array(bag["shares"]) @ model.embeddings[bag["rows"]] @ model.output
            + model.bias
        )
        assert probability == pytest.approx(
            np.exp(logits[1]) / np.exp(logits).sum(), abs=1e-5
        )


def test_drops_long_text_with_toxic_suffix_and_keeps_edge_case_rows(spark, model):
    toxic_row = (
        1,
        " ".join([generate_text(random.Random(4))] * 2000 + list(INSULTS) * 2000),
    )
    assert_same_rows(
        toxicity.drop_toxic(
            documents(spark, [toxic_row, *EDGE_CASE_ROWS], True), model
        ),
        add_conflicting_columns(EDGE_CASE_ROWS),
    )


def test_detects_single_toxic_paragraph_in_long_clean_text(model):
    rng = random.Random(7)
    clean = [generate_text(rng) for _ in range(500)]
    toxic = generate_text(rng, *INSULTS * 3)
    texts = [" ".join([*clean[:pos], toxic, *clean[pos:]]) for pos in (0, 123, 500)] + [
        " ".join(clean)
    ]
    assert (
        model.chances(pa.array(texts)).to_numpy() >= toxicity.THRESHOLD
    ).tolist() == [True, True, True, False]


def test_text_score_is_max_passage_score_regardless_of_batching(model):
    rng = random.Random(8)
    model = replace(model, passage_words=6)
    texts = [
        rng.choices([*VOCABULARY[:20], *INSULTS], k=length)
        for length in (0, 40, 1, 5, 0, 6, 7, 90, 0)
    ]
    batch_scores = model.chances(pa.array(map(" ".join, texts))).to_pylist()
    for words, score in zip(texts, batch_scores, strict=True):
        passages = [
            " ".join(words[start : start + 6])
            for start in range(max(1, len(words) - 5))
        ]
        assert score == pytest.approx(
            max(model.chances(pa.array(passages)).to_pylist()), abs=1e-3
        )
        assert model.chances(pa.array([" ".join(words)])).to_pylist() == [score]


def test_near_duplicate_spam_does_not_displace_insults_from_vocabulary(spark):
    rng = random.Random(6)
    spam = " ".join(str(rng.randrange(10**6)) for _ in range(200))
    rows = [
        (n, generate_text(rng, *rng.choices(INSULTS, k=3 * (n < 50))))
        for n in range(200)
    ]
    rows += [(n, f"{spam} {n}") for n in range(200, 300)]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(not 50 <= n < 200)) for n in range(300)]
    )
    model = toxicity.train_toxicity(documents(spark, rows), labels_df, max_subwords=200)
    assert (
        model.chances(pa.array([generate_text(rng, *INSULTS)]))[0].as_py()
        >= toxicity.THRESHOLD
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(906, 1), (908, 1)])],
)
def test_rejects_nothing_when_a_label_class_is_missing(spark, rows, labels):
    corpus_df = documents(spark, rows, clashing=True)
    labels = create_df(spark, LABELS_SCHEMA, labels)
    toxicity_df = toxicity.score_toxicity(
        corpus_df, toxicity.train_toxicity(corpus_df, labels)
    )
    assert_same_rows(toxicity_df.select("score", "predicted"), [(0.5, 0)] * len(rows))

    ranker = quality.train_ranker(
        corpus_df, quality.build_preference_pairs(corpus_df, labels)
    )
    strength_df = corpus_df.withColumn("strength", quality.strength(ranker))
    quality_df = quality.add_quality_scores(
        strength_df, quality.find_best_drop_fraction(strength_df, labels)
    )
    assert_same_rows(
        quality_df.drop("strength", "score"),
        [(*row, 1) for row in add_conflicting_columns(rows)],
    )


def test_training_sample_is_bounded_and_skips_conflicting_or_invalid_labels(spark):
    labels = [
        *((n, 0) for n in range(50)),
        (50, 1),
        (50, 1),
        (51, 1),
        (51, 0),
        (52, 7),
        (99, 1),
    ]
    sampled = sample_balanced_labels(
        documents(spark, [(n, "") for n in range(60)]),
        create_df(spark, LABELS_SCHEMA, labels),
        10,
    ).collect()
    assert len(sampled) == 11 and [
        row.doc_id for row in sampled if row.label or row.doc_id >= 50
    ] == [50]


def test_extracts_expected_features_from_known_text():
    empty_features, text_features = (
        dict(zip(FEATURES, row, strict=True))
        for row in extract_features(pa.array(["", "Go on.\nGo on.\n\n#1 go"]))
    )
    assert set(empty_features.values()) == {0}
    expected = {
        "capitals": 2 / 20,
        "digits": 1 / 20,
        "symbols": 1 / 20,
        "repeated_words": 2 / 6,
    }
    expected |= {
        "repeated_word_pairs": 1 / 6,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert {name: text_features[name] for name in expected} == pytest.approx(expected)


def test_ranker_recovers_ranking_from_noisy_preferences(spark):
    rng = random.Random(5)
    noise_counts = [rng.randrange(100) for _ in range(200)]
    corpus_df = documents(
        spark,
        [
            *(
                (n, generate_text(rng, *["###"] * count))
                for n, count in enumerate(noise_counts)
            ),
            *EDGE_CASE_ROWS,
        ],
    )
    pairs = [
        sorted(
            rng.sample(range(100), 2), key=lambda n: noise_counts[n] + rng.gauss(0, 10)
        )
        for _ in range(500)
    ]
    ranker = quality.train_ranker(
        corpus_df,
        create_df(
            spark, PAIRS_SCHEMA, [*pairs, (1, None), (1, 5000), (908, 901), (2, 2)]
        ),
    )
    held_out = (
        corpus_df.filter("doc_id between 100 and 199")
        .select("doc_id", quality.strength(ranker))
        .collect()
    )
    assert (
        np.corrcoef(
            [noise_counts[n] for n, _ in held_out],
            [strength for _, strength in held_out],
        )[0, 1]
        < -0.9
    )


@pytest.mark.parametrize(
    ("share", "dropped"), [(0, 0), (0.2, 2), (0.3, 2), (0.5, 5), (0.75, 7), (1, 10)]
)
def test_cutoff_is_exact_quantile_and_never_splits_ties(spark, share, dropped):
    strength_df = create_df(
        spark, "strength double", zip([-64, 0, 1, 1, 1, 1 + 1 / 256, 2, 3, 4, 64])
    )
    rows = sorted(quality.add_quality_scores(strength_df, share).collect())
    assert [row.predicted for row in rows] == [0] * dropped + [1] * (10 - dropped)
    assert [row.score for row in rows] == sorted(
        row.score for row in rows if 0 <= row.score <= 1
    )


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder", "threshold", "least_accuracy"),
    [
        (plans.toxicity_scores, "toxic", 3, 1, 0.7, 0.8),
        (plans.quality_scores, "quality", 5, 0, 0.3, 0.8),
    ],
)
def test_predicts_held_out_labels_without_label_leakage(
    spark,
    sample_dir,
    tmp_path,
    query,
    label,
    modulus,
    remainder,
    threshold,
    least_accuracy,
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % modulus == remainder

    scores = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    docs = read_sample_rows(sample_dir, "documents")
    labels = read_sample_rows(sample_dir, "labels")
    assert sorted(scores) == sorted(row["doc_id"] for row in docs)
    assert all(
        (row.held_out, row.predicted) == (is_held_out(n), row.score >= threshold)
        for n, row in scores.items()
    )
    eval_pairs = [
        (row[label], scores[row["doc_id"]].predicted)
        for row in labels
        if is_held_out(row["doc_id"])
    ]
    per_class_recall = [
        np.mean(
            [predicted == truth for truth, predicted in eval_pairs if truth == value]
        )
        for value in (0, 1)
    ]
    assert np.mean(per_class_recall) >= least_accuracy

    flipped_labels = [
        row | {label: 1 - row[label]} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(docs[::-1]).select(["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(query(spark, str(tmp_path)), scores.values())
