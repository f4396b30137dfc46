"""Tests for near-duplicate detection against a brute-force reference, using synthetic texts and mutated copies."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cardwarden.llm import plans
from cardwarden.llm.components import find_connected_components
from cardwarden.llm.minhash import MinHash
from cardwarden.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support.results import assert_same_rows
from tests.support.tables import create_df


def shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(nodes, edges):
    members = {node: {node} for node in nodes}
    for a, b in edges:
        merged = members[a] | members[b]
        members.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in members.items()}


def brute_force_near_duplicates(rows):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text, *_ in rows if doc_id is not None
    }

    def is_near_duplicate(a, b):
        overlap = (
            len(a & b) if 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) else 0
        )
        return overlap > 0 and 100 * overlap >= 75 * (len(a) + len(b) - overlap)

    component_ids = reference_connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_near_duplicate(*map(shingle_sets.get, pair))
        ),
    )
    return [
        (n, len(shingles(text)), component_ids.get(n), component_ids.get(n) == n)
        for n, text, *_ in rows
    ]


def mutate_words(rng, words, num_changes):
    words = list(words)
    for pos in rng.sample(range(len(words)), num_changes):
        words[pos] = random_words(rng, 1)[0]
    return words


def generate_near_duplicate_corpus(rng):
    """Generate a cluster near the Jaccard threshold, a long chain, texts sharing boilerplate, and boundary pairs."""
    base, chain_words, boilerplate = (
        random_words(rng, count) for count in (120, 500, 60)
    )
    parents = [mutate_words(rng, base, rng.randint(0, 4)) for _ in range(40)]
    texts = [
        mutate_words(rng, rng.choice(parents), rng.randint(0, 4)) for _ in range(220)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 400, 10)]
    texts += [boilerplate + random_words(rng, rng.randint(5, 30)) for _ in range(60)]
    for extra in (10, 10, 10, 11, 11):
        boundary_words = random_words(rng, 34 + extra)
        texts += [boundary_words[:34], boundary_words]
    texts += [base] * 150
    return list(
        zip(rng.sample(range(-400, 400), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize("block_rows", [512, 4])
def test_components_match_brute_force(spark, block_rows):
    short_rows = enumerate(
        [
            "Only Four Words Here",
            "only\tfour  words\nhere ",
            "É",
            "é",
            "a\u00a0b",
            "a b",
        ],
        801,
    )
    rows = [
        *generate_near_duplicate_corpus(random.Random(block_rows)),
        *short_rows,
        *EDGE_CASE_ROWS,
    ]
    groups_df = group_near_duplicates(
        documents(spark, rows, clashing=True), block_rows=block_rows
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(rows))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    expected = [row for row in EDGE_CASE_ROWS[:-1] if row[0] != 907]
    assert_same_rows(
        drop_near_duplicates(documents(spark, EDGE_CASE_ROWS, clashing=True)),
        add_conflicting_columns(expected),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 50, 150])
def test_corrected_estimates_are_unbiased(bits, shared):
    rng = random.Random(shared)
    minhash = MinHash(shingle_words=1, bits=bits)
    estimates = []
    for _ in range(40):
        words = [f"{rng.random()}" for _ in range(200)]
        pair = pa.array(
            [" ".join(words[: 100 + shared // 2]), " ".join(words[100 - shared // 2 :])]
        )
        signatures = minhash.unpack(minhash.sketch(pair).field("signature").to_pylist())
        assert signatures[0].nbytes == 256 * bits // 8
        estimates.append(minhash.estimate(signatures[0], signatures[1:]))
    assert np.mean(estimates) == pytest.approx(shared / 200, abs=0.03)


def test_smallest_sets_at_threshold_share_lsh_band_and_pass_estimate_filter():
    minhash = MinHash()
    texts = pa.array(
        " ".join(f"{n}-{k}" for k in range(length))
        for n in range(4_000)
        for length in (7, 8)
    )
    sketches = minhash.sketch(texts)
    bands = sketches.field("bands").flatten().to_numpy().reshape(len(texts), -1)
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    signatures = minhash.unpack(sketches.field("signature").to_pylist())
    estimates = [
        minhash.estimate(a, b[None])
        for a, b in zip(signatures[::2], signatures[1::2], strict=True)
    ]
    assert np.min(estimates) >= minhash.least_estimate() > 0.5


def test_finds_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(40), 40)
    random_edges = [rng.sample(range(100, 160), 2) for _ in range(50)]
    edges = [*zip(path, path[1:]), *((99, n) for n in range(50, 70)), *random_edges]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_connected_components(
        create_df(
            spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
        )
    )
    assert_same_rows(
        components_df,
        [
            (node, min_node)
            for node, min_node in component_ids.items()
            if node != min_node
        ],
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        plans.near_duplicate_groups(spark, sample_dir),
        brute_force_near_duplicates(rows),
    )
