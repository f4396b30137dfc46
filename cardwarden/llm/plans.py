"""The corpus operators with production settings, each as a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``. The functions
that also take ``documents`` are the stages of the corpus pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    get,
    lit,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from cardwarden.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality,
    records,
    search,
    secret_scan,
    sharding,
    toxicity,
)
from cardwarden.operators.joins import null_safe_join
from cardwarden.operators.skew import get_shuffle_partitions
from cardwarden.scratch import materialize, create_temp_folder

SHARDS = 40
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET, MIX_MAX_EPOCHS = 1.5, 2.0
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 0
QUERY_EVERY, NEIGHBOURS = 50, 5
# A document is held out from training when crc32(doc_id) % modulus == remainder.
TOXICITY_HOLDOUT = {"modulus": 3, "remainder": 1}
QUALITY_HOLDOUT = {"modulus": 5, "remainder": 0}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text and list the matches as ``item_id:start:end`` spans."""
    documents = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    doc_spans = _collect_spans_per_document(
        documents, leaks, struct("start", col("item_id").alias("kind"), "end")
    )
    spans = col("spans")
    return doc_spans.select(
        "doc_id",
        (size(spans) > 0).alias("contaminated"),
        _format_spans(spans).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, with a checksum of each text after sharding."""
    return shard_documents(
        spark, read_table(spark, data_dir, "documents"), data_dir
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), _train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out(**TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of non-tentative matches, plus all spans, including live tentative ones.

    A span covers the whole match. Each document is treated as a repository, with its source as the owner.
    """
    documents = read_table(spark, data_dir, "documents")
    kinds = [detector.kind for detector in secret_scan.DETECTORS]
    base_kinds = [
        detector.kind for detector in secret_scan.DETECTORS if not detector.tentative
    ]
    span = struct(
        "start", array_position(lit(kinds), col("kind")).alias("order"), "kind", "end"
    )
    doc_spans = _collect_spans_per_document(
        documents, secret_scan.find_secrets(documents, whole_matches=True), span
    )

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*selected_kinds))

    return doc_spans.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(**QUALITY_HOLDOUT)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality as label")
    )
    ranker = quality.train_ranker(
        documents, quality.build_preference_pairs(documents, labels)
    )
    strengths_df = materialize(
        documents.select("doc_id", quality.strength(ranker).alias("strength"))
    )
    scored = quality.add_quality_scores(
        strengths_df, quality.find_best_drop_fraction(strengths_df, labels)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records, read them back and return each one's position, length and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    folder = create_temp_folder(spark, "records")
    index = records.write_records(
        read_table(spark, data_dir, "documents"), folder, tokenizer_file, END_ID
    )
    records_df = records.read_records(
        records.partition_index_by_file(index, get_shuffle_partitions(index)),
        folder,
        packed=True,
    )
    return records_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth vector."""
    vectors = materialize(search.quantize(read_table(spark, data_dir, "embeddings")))
    return search.top_k(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(
        documents, _build_source_weights(documents), MIX_BUDGET, MIX_MAX_EPOCHS
    )
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies as taken"
    )


def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Stage: drop toxic ``documents``. They need no labels, as the model is trained on the tables in ``data_dir``."""
    return toxicity.drop_toxic(documents, _train_toxicity_model(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: keep the document with the smallest id in each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(documents)


def remove_benchmark_leaks(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        documents, read_table(spark, data_dir, "benchmark")
    )


def mix_documents(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: downsample or upsample documents to match the target source weights."""
    return mixing.mix_sources(
        documents, _build_source_weights(documents), MIX_BUDGET, MIX_MAX_EPOCHS
    )


def shard_documents(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: add the ``size``, ``shard`` and ``slot`` columns."""
    return sharding.assign_shards(documents, SHARDS)


def _train_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.SubwordClassifier:
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(**TOXICITY_HOLDOUT)
    )
    return toxicity.train_toxicity(
        documents, labels.selectExpr("doc_id", "toxic as label")
    )


def _is_held_out(modulus: int, remainder: int) -> Column:
    return crc32(col("doc_id").cast("string")) % modulus == remainder


def _build_source_weights(documents: DataFrame) -> DataFrame:
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit(list(SOURCE_WEIGHTS)), source_index % len(SOURCE_WEIGHTS))
    return documents.select("source").distinct().withColumn("weight", weight)


def _collect_spans_per_document(
    documents: DataFrame, findings: DataFrame, span: Column
) -> DataFrame:
    """Return every document id with its sorted ``spans``, or an empty array if it has no findings."""
    grouped_spans = findings.groupBy("doc_id").agg(
        sort_array(collect_set(span)).alias("spans")
    )
    doc_spans = null_safe_join(
        documents.select("doc_id"), grouped_spans, ["doc_id"], "left"
    )
    return doc_spans.withColumn("spans", coalesce("spans", array()))


def _format_spans(spans: Column) -> Column:
    span_strings = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(span_strings, ",")
