"""Score documents for toxicity with a subword classifier trained on labelled documents.

Spark samples the training data, selects the vocabulary and encodes the texts as bags of subwords. Only those bags,
bounded in number and size, are collected for fitting. Scoring reads each text in full and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode_outer,
    lit,
    log,
    when,
)

from cardwarden.llm.batches import iter_chunks, map_text_chunks, sanitize_text
from cardwarden.llm.frames import sample_balanced_labels, anti_join
from cardwarden.llm.minhash import SKETCH_TYPE, MinHash
from cardwarden.llm.subwords import (
    BAG_TYPE,
    BUCKET_BITS,
    SubwordClassifier,
    Subwords,
    Vocabulary,
)
from cardwarden.scratch import materialize, scope

THRESHOLD = 0.7
# G-test critical value: a subword that is independent of the label exceeds it with probability 1e-5.
_G_STATISTIC_THRESHOLD = 19.5
# Subwords are computed once per distinct word in a chunk, so large chunks are more efficient.
_SCORING_CHUNK_BYTES = 1 << 21


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 5_000,
    max_subwords: int = 2_000,
    passage_words: int = 200,
) -> SubwordClassifier:
    """Train on up to ``max_per_class`` full documents for each ``label`` (1 toxic, 0 clean) in ``labels``.

    Embeddings are learned for the ``max_subwords`` subwords whose presence best predicts the label. Null labels,
    conflicting labels and labels of unknown documents are ignored. Duplicate ids and near-duplicate texts count
    once. If either class has no examples, the model scores every text 0.5.

    A text's score is that of its most toxic window of ``passage_words`` words. Labels are document-level, so a
    model fitted on full texts selects those windows and a second one is fitted on them (Andrews et al., 2002).
    """
    with scope():
        sampled_labels = broadcast(
            sample_balanced_labels(documents, labels, max_per_class)
        )
        labelled_df = documents.select("doc_id", sanitize_text().alias("text")).join(
            sampled_labels, "doc_id"
        )
        sample_df = materialize(
            labelled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        sample_df = _deduplicate_sample(sample_df)
        vocabulary = _select_informative_subwords(sample_df, max_subwords)

        def fit_classifier(
            encode_bags: Callable[[pa.Array], pa.Array],
        ) -> SubwordClassifier:
            bags = (
                sample_df.select(
                    "doc_id",
                    "label",
                    map_text_chunks(encode_bags, BAG_TYPE).alias("bag"),
                )
                .toArrow()
                .sort_by("doc_id")
            )
            examples = bags["bag"].combine_chunks(), bags["label"].to_numpy()
            return SubwordClassifier.fit(vocabulary, *examples, passage_words)

        return fit_classifier(fit_classifier(vocabulary.bags).passage_bags)


def toxicity(model: SubwordClassifier) -> Column:
    """Return the toxicity score of ``text``, in [0, 1]. Null and empty texts score the same as neutral words."""
    return map_text_chunks(model.chances, pa.float64(), _SCORING_CHUNK_BYTES)


def score_toxicity(
    documents: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``) to every row, based only on its text."""
    scored_df = documents.withColumn("score", toxicity(model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(toxicity(model) < threshold)


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicate texts within each label.

    Otherwise every subword of a heavily duplicated text would look predictive and displace the informative ones.
    """
    bands = map_text_chunks(MinHash(hashes=64, band_rows=3).sketch, SKETCH_TYPE)[
        "bands"
    ]
    bands_df = sample_df.withColumn("bands", bands).select(
        "doc_id", "label", explode_outer("bands").alias("band")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("label", "band"))
    duplicates_df = (
        bands_df.withColumn("first", min_doc_id)
        .filter("first < doc_id")
        .select("doc_id")
    )
    return anti_join(sample_df, col("doc_id"), duplicates_df)


def _select_informative_subwords(sample_df: DataFrame, max_subwords: int) -> Vocabulary:
    """Select the top subwords by the G statistic of their presence-by-label contingency table."""
    num_clean, num_toxic = sample_df.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    partial_counts = sample_df.mapInArrow(
        _count_document_frequencies, "bucket bigint, clean bigint, toxic bigint"
    )
    doc_frequencies = partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )

    def log_likelihood(clean: Column, toxic: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (clean + toxic))).otherwise(0.0)
            for count in (clean, toxic)
        )

    g_statistic = 2 * (
        log_likelihood(col("clean"), col("toxic"))
        + log_likelihood(num_clean - col("clean"), num_toxic - col("toxic"))
        - log_likelihood(lit(num_clean), lit(num_toxic))
    )
    top_subwords = (
        doc_frequencies.filter(g_statistic >= _G_STATISTIC_THRESHOLD)
        .orderBy(g_statistic.desc(), "bucket")
        .limit(max_subwords)
    )
    return Vocabulary(
        np.array([row.bucket for row in top_subwords.collect()], np.int64)
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the texts in this partition that contain each subword, by label."""
    doc_frequencies = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for label, counts in enumerate(doc_frequencies):
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                subwords = Subwords.of(texts)
                np.add.at(counts, subwords.counts(subwords.buckets)[1], np.int32(1))
    seen_buckets = np.flatnonzero(doc_frequencies.any(axis=0))
    yield pa.record_batch(
        [seen_buckets, *doc_frequencies[:, seen_buckets].astype(np.int64, order="C")],
        ["bucket", "clean", "toxic"],
    )
