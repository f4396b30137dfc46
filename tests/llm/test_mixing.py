import random
from collections import Counter, defaultdict
from itertools import cycle
from math import ceil, floor

import pytest

from cardwarden.llm import plans
from cardwarden.llm.mixing import mix_sources, plan_mix, compute_source_targets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support.results import assert_same_rows
from tests.support.tables import create_df

WEIGHTS_SCHEMA = "source string, weight double"


def reference_allocation(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping sources and redistributing the remainder until none exceeds its limit."""
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    while True:
        remaining = budget * sum(sizes.values()) - sum(
            targets[source] for source in sizes.keys() - uncapped
        )
        targets |= {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_limit := {
                source
                for source in uncapped
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        targets |= {source: max_epochs * sizes[source] for source in over_limit}
        uncapped -= over_limit


@pytest.mark.parametrize("budget", [0, 0.3, 1.5, 5])
def test_targets_match_iterative_reference_allocation(spark, budget):
    rng = random.Random(1)
    sizes = {str(n): rng.choice([0, 10, 10, 10 ** rng.randrange(6)]) for n in range(30)}
    weights = {source: rng.choice([0, 1, 2, 5]) for source in sizes}
    rows = zip(sizes, sizes.values(), weights.values())
    sources_df = create_df(
        spark, "source string, source_size bigint, weight double", rows
    )
    targets = dict(
        compute_source_targets(sources_df, budget, 2)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(reference_allocation(sizes, weights, budget, 2))


def test_copy_counts_track_cumulative_target_regardless_of_partitioning(
    spark, configure
):
    rng = random.Random(2)
    sources = ["hot"] * 4 + ["", None]
    rows = [
        (n, "w " * rng.choice([7, rng.randrange(300)]), rng.choice(sources))
        for n in range(3000)
    ]
    corpus_df = documents(spark, rows)
    weights_df = create_df(spark, WEIGHTS_SCHEMA, [("hot", 1), ("", 1), (None, 5)])
    plan_rows = plan_mix(corpus_df, weights_df, 0.8).collect()
    for source in ("hot", "", None):
        source_rows = [row for row in plan_rows if row.source == source]
        expected_copies = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} == {
            floor(expected_copies),
            ceil(expected_copies),
        }
        for size in range(300):
            copy_counts = [row.copies for row in source_rows if row.size <= size]
            assert abs(sum(copy_counts) - expected_copies * len(copy_counts)) < 1

    assert set(plan_mix(corpus_df, weights_df, 0.8, seed=1).collect()) != set(plan_rows)
    configure({"spark.sql.shuffle.partitions": 13})
    assert_same_rows(plan_mix(corpus_df.repartition(5), weights_df, 0.8), plan_rows)


def test_repeats_edge_case_rows_unchanged_and_excludes_unweighted_sources(spark):
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1), ("a", 1), ("b", 1), (None, 1), ("😀", None), ("absent", 9)],
    )
    mixed_df = mix_sources(
        documents(spark, [*EDGE_CASE_ROWS, (1, "no weight", "c")], clashing=True),
        weights_df,
        budget=3,
    )
    assert_same_rows(
        mixed_df,
        add_conflicting_columns(row for row in EDGE_CASE_ROWS if row[2] in ("a", "b"))
        * 2,
    )
    assert mix_sources(documents(spark, []), weights_df).collect() == []


def test_every_sample_source_is_within_one_document_of_its_target(spark, sample_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_sample_rows(sample_dir, "documents")
    }
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in plans.source_mix(spark, sample_dir).collect():
        document = docs_by_id.pop(row.doc_id)
        assert row.size == len(split_words(document["text"])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[document["source"]] += row.size
        rows_by_source[document["source"]].append(row)
    assert not docs_by_id
    for source, target in reference_allocation(
        sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))), 1.5, 2
    ).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
