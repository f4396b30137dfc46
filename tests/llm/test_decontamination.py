"""Tests for benchmark leak detection, using synthetic items and deliberately corrupted copies of them."""

import random

import pyarrow as pa
import pytest

from cardwarden.llm import plans, qgrams
from cardwarden.llm.decontamination import drop_contaminated, find_leaks
from cardwarden.llm.qgrams import Matching, PassageIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support.results import assert_same_rows
from tests.support.tables import create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def letters(text):
    return "".join(
        character.casefold()[0] for character in text or "" if character.isalnum()
    )


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from `passage` to any substring of `text`, using unbanded dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != passage_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits, alphabet):
    characters = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(characters))
        characters[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return "".join(characters)


@pytest.mark.parametrize(
    ("alphabet", "hits_at_once"),
    [("ab", 400_000), ("abcd", 50), ("abcdefghij", 400_000)],
)
def test_qgram_filter_with_banded_alignment_matches_full_alignment(
    monkeypatch, alphabet, hits_at_once
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(alphabet)
    matching = Matching(window=24, stride=7, error_percent=17, q=3, min_length=9)

    def generate_noise(max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    items = [
        (n, "".join(rng.choices(alphabet, k=length)))
        for n, length in enumerate((5, 13, 24, 45))
    ]
    texts = [
        generate_noise(20)
        + apply_random_edits(
            rng,
            rng.choice(items[1:])[1][rng.randrange(4) :],
            rng.randrange(9),
            alphabet,
        )
        for _ in range(80)
    ]
    expected = {}
    for item_id, item in items:
        for start, end in matching.passages(0, len(item)):
            for n, text in enumerate(texts):
                if (
                    edits := min_substring_edit_distance(item[start:end], text)
                ) <= matching.edit_budget(end - start):
                    expected[n, item_id] = min(edits, expected.get((n, item_id), edits))

    actual = {}
    for n, leaks in enumerate(
        PassageIndex(items, matching).leaks(pa.array(texts)).to_pylist()
    ):
        for leak in leaks:
            item, span = (
                items[leak["item_id"]][1],
                texts[n][leak["start"] : leak["end"]],
            )
            assert (
                min(
                    min_substring_edit_distance(item[a:b], span)
                    for a, b in matching.passages(0, len(item))
                )
                == leak["edits"]
            )
            actual[n, leak["item_id"]] = min(
                leak["edits"], actual.get((n, leak["item_id"]), leak["edits"])
            )
    assert actual == expected
    assert 0 < len(expected) < 3 * len(texts)


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    items = [(n, " ".join(random_words(rng, 50))) for n in range(3)]
    filler = " ".join(random_words(rng, 40))
    contaminated_rows = [
        (1, f"😀 {items[0][1]} {filler}"),
        (2, items[1][1].upper().replace(" ", "!! |\n")),
        (3, f"{filler} {items[2][1][60:200]} {filler}"),
        (4, apply_random_edits(rng, items[0][1], 14, "xyz")),
        (5, f"{filler} " * 3000 + items[1][1]),
        (None, items[2][1]),
    ]
    clean_rows = [
        (10, filler),
        (11, f"{filler} {items[0][1][:45]} {filler}"),
        (12, "too short"),
        (1, "a reused id"),
    ]
    return (
        [*items, items[0], (7, None), (8, ""), (9, "too short")],
        contaminated_rows,
        [*clean_rows, *EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize("block_chars", [2_000_000, 300])
def test_drops_reformatted_excerpted_and_edited_copies_and_keeps_clean_rows(
    spark, planted, block_chars
):
    items, contaminated_rows, clean_rows = planted
    corpus_df = documents(spark, contaminated_rows + clean_rows, clashing=True)
    benchmark_df = create_df(spark, ITEMS_SCHEMA, items)
    assert_same_rows(
        drop_contaminated(corpus_df, benchmark_df, block_chars=block_chars),
        add_conflicting_columns(clean_rows),
    )
    leaks = find_leaks(corpus_df, benchmark_df, block_chars=block_chars).collect()
    assert {leak[:2] for leak in leaks} == {
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 0),
        (5, 1),
        (None, 2),
    }
    assert [leak[2:] for leak in leaks if leak.doc_id == 1] == [
        (2, 2 + len(items[0][1]), 0)
    ]


def test_finds_item_with_null_id_in_highly_repetitive_text():
    (leaks,) = (
        PassageIndex([(None, "a" * 100)], Matching())
        .leaks(pa.array(["a" * 10_000]))
        .to_pylist()
    )
    assert leaks == [{"item_id": None, "start": 0, "end": 10_000, "edits": 0}]


def test_handles_empty_tables(spark, planted):
    assert_same_rows(
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS), create_df(spark, ITEMS_SCHEMA, [])
        ),
        EDGE_CASE_ROWS,
    )
    assert find_leaks(
        documents(spark, []), create_df(spark, ITEMS_SCHEMA, planted[0])
    ).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        letters(item["text"]) for item in read_sample_rows(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: letters(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(flag for _, flag in expected)
    assert_same_rows(
        plans.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )
