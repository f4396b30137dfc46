"""Exact top-k search by integer inner product, with a KD-tree per shard.

Each query first searches one shard. Its k-th result becomes the threshold for all other shards, so they can prune
bounding boxes immediately and return only better results. Shards and query blocks are hash-partitioned by id, so
task memory is bounded regardless of the vector distribution. Pruning works well on low-dimensional or clustered
data; on uniform high-dimensional data the search is still exact, but scans most leaves.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from cardwarden.llm.kd_tree import NO_ID, NO_SCORE, KDTree
from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of ``embedding`` to ``floor(scale * x)`` and return ``vec_id`` and ``vector``.

    Rows are dropped if the id, the vector or a component is null, or if a component is non-finite or large enough
    for a score to overflow 64 bits. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    df = vectors.select(
        col("vec_id").cast("bigint"),
        scaled.alias("scaled"),
        size("embedding").alias("length"),
    )
    # Spark orders NaN above infinity, so this bound rejects both.
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & forall("scaled", lambda x: x * x * col("length") < 2.0**62)
    )
    return valid_df.groupBy("vec_id").agg(
        F.min(transform("scaled", lambda x: floor(x))).alias("vector")
    )


def top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 8_192,
    block_rows: int = 16_384,
    leaf_size: int = 256,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs come from ``quantize``. A candidate with the query's own id is skipped, and ties go to the smaller
    id. Shorter vectors are zero-padded. The last three arguments tune task size and do not affect the results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates, queries = (
        materialize(df.select("vec_id", "vector")) for df in (candidates, queries)
    )
    num_shards = max(1, ceil(candidates.count() / shard_rows))
    num_queries = queries.count()
    candidates = candidates.withColumn("shard", _hash_partition_id(num_shards, seed=0))
    queries = queries.withColumn("home", _hash_partition_id(num_shards, seed=1))

    def search_tile(query_block: pa.Table, candidate_shard: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidate_shard, k, leaf_size)

    def search_shards(
        sharded_queries: DataFrame, queries_per_shard: float
    ) -> DataFrame:
        num_blocks = max(1, ceil(queries_per_shard / block_rows))
        left = sharded_queries.withColumn(
            "block", _hash_partition_id(num_blocks, seed=2)
        ).groupBy("shard", "block")
        right = candidates.withColumn(
            "block", _explode_partition_ids(num_blocks)
        ).groupBy("shard", "block")
        return left.cogroup(right).applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score bigint"
        )

    defaults = {"bar_score": NO_SCORE, "bar_id": NO_ID}
    initial_queries = queries.withColumnRenamed("home", "shard").withColumns(
        {name: lit(defaults[name]) for name in defaults}
    )
    initial_results = materialize(
        search_shards(initial_queries, num_queries / num_shards)
    )
    thresholds = (
        _rank_top_k(initial_results, k)
        .filter(col("rank") == k)
        .selectExpr("query_id", "score", "vec_id")
        .toDF("vec_id", *defaults)
    )
    with_thresholds = lookup_join(queries, thresholds, "vec_id", "left")
    with_thresholds = with_thresholds.withColumns(
        {name: coalesce(name, lit(defaults[name])) for name in defaults}
    )
    fanout_queries = with_thresholds.withColumn(
        "shard", _explode_partition_ids(num_shards)
    ).filter("shard != home")
    return _rank_top_k(
        initial_results.union(search_shards(fanout_queries, num_queries)), k
    )


def _hash_partition_id(num_partitions: int, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "vec_id"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _rank_top_k(results: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, leaf_size: int
) -> pa.Table:
    """For each query, return up to ``k`` candidates from one shard that rank above its threshold."""
    query_ids, threshold_scores, threshold_ids = (
        queries[name].to_numpy() for name in ("vec_id", "bar_score", "bar_id")
    )
    scores, ids = (
        np.repeat(threshold[:, None], k, axis=1)
        for threshold in (threshold_scores, threshold_ids)
    )
    if len(queries) and len(candidates):
        query_matrix, candidate_matrix = _to_padded_matrices(
            queries["vector"].combine_chunks(), candidates["vector"].combine_chunks()
        )
        KDTree(candidates["vec_id"].to_numpy(), candidate_matrix, leaf_size).search(
            query_ids, query_matrix, scores, ids
        )
    is_hit = (scores != threshold_scores[:, None]) | (ids != threshold_ids[:, None])
    return pa.table(
        {
            "query_id": np.repeat(query_ids, is_hit.sum(axis=1)),
            "vec_id": ids[is_hit],
            "score": scores[is_hit],
        }
    )


def _to_padded_matrices(*vector_lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list of vectors to a matrix, zero-padding all of them to the same width."""
    all_lengths = [vectors.value_lengths().to_numpy() for vectors in vector_lists]
    columns = np.arange(max(1, *(lengths.max() for lengths in all_lengths)))
    matrices = [
        np.zeros((len(vectors), len(columns)), np.int64) for vectors in vector_lists
    ]
    for matrix, vectors, lengths in zip(
        matrices, vector_lists, all_lengths, strict=True
    ):
        matrix[columns < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrices
