import random
from math import floor, inf, nan

import numpy as np
import pytest

from cardwarden.llm import plans
from cardwarden.llm.kd_tree import NO_ID, NO_SCORE, KDTree
from cardwarden.llm.plans_sql import NEAREST_VECTORS
from cardwarden.llm.search import quantize, top_k
from tests.support.results import assert_same_rows, run_sql

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        query = vectors[query_id]
        scores = (
            (sum(a * b for a, b in zip(query, candidate)), n)
            for n, candidate in vectors.items()
            if n != query_id
        )
        for rank, (score, vec_id) in enumerate(
            sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k], 1
        ):
            yield query_id, rank, vec_id, score


@pytest.mark.parametrize(
    ("k", "shard_rows", "block_rows", "spread"),
    [(5, 8192, 99, 1), (3, 40, 7, 1e6), (400, 90, 99, 0.01)],
)
def test_top_k_matches_brute_force_with_ties_duplicates_and_mixed_dimensions(
    spark, k, shard_rows, block_rows, spread
):
    rng = random.Random(k)
    lengths = [4, 4, 4, 2, 0]
    rows = {
        n: [rng.uniform(-spread, spread) for _ in range(rng.choice(lengths))]
        for n in range(-20, 200)
    }
    rows |= dict.fromkeys(range(200, 310), [spread / 2] * 4)
    vectors_df = quantize(
        spark.createDataFrame(rows.items(), EMBEDDINGS_SCHEMA).selectExpr(
            "*", "0 as scaled", "0 as shard"
        )
    )
    neighbors_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        k,
        shard_rows,
        block_rows,
        leaf_size=4,
    )
    quantized = {n: [floor(256 * x) for x in vector] for n, vector in rows.items()}
    assert_same_rows(neighbors_df, brute_force_top_k(quantized, range(-20, 310, 10), k))


def test_excludes_invalid_vectors_and_deduplicates_ids(spark):
    rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [nan]),
        (4, [-inf]),
        (5, [1e30]),
        (None, [1.0]),
    ]
    rows += [(6, [-0.001, 0.5]), (6, [-0.001, 0.5]), (7, [])]
    vectors_df = quantize(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    assert dict(vectors_df.collect()) == {6: [-1, 128], 7: []}
    assert top_k(vectors_df.filter("vec_id = 6"), vectors_df, 5).collect() == [
        (7, 1, 6, 0)
    ]
    assert (
        top_k(vectors_df.limit(0), vectors_df, 5).collect()
        == top_k(vectors_df, vectors_df.limit(0), 5).collect()
        == []
    )


def test_bounding_boxes_prune_leaves_and_initial_lower_bound_prunes_more():
    rng = np.random.default_rng(1)
    points = rng.integers(-999, 999, (8192, 3))
    queries = rng.integers(-999, 999, (50, 3))
    exact_scores = -np.sort(-queries @ points.T)[:, :5]
    leaves_scanned = []
    for lower_bound in (np.full(50, NO_SCORE), exact_scores[:, 0]):
        tree = KDTree(np.arange(8192), points, leaf_size=16)
        scores = np.repeat(lower_bound[:, None], 5, axis=1)
        tree.search(np.full(50, -1), queries, scores, np.full((50, 5), NO_ID))
        assert (scores == np.maximum(exact_scores, lower_bound[:, None])).all()
        leaves_scanned.append(tree.leaves_scanned)
    assert leaves_scanned[1] < leaves_scanned[0] < 0.02 * 50 * 512


def test_sample_results_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        plans.nearest_vectors(spark, sample_dir), run_sql(sample_dir, NEAREST_VECTORS)
    )
