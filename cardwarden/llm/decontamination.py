"""Remove evaluation data from a training corpus, including reformatted, excerpted or lightly edited copies.

A benchmark index is sent to the executors to avoid shuffling the corpus. A benchmark larger than ``block_chars`` is
indexed in blocks, with one corpus scan per block, so an index exceeds that size by at most one item.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, md5, size

from cardwarden.functions.columns import union_all
from cardwarden.llm.batches import map_text_chunks, sanitize_text
from cardwarden.llm.frames import anti_join
from cardwarden.llm.qgrams import LEAKS, Matching, PassageIndex
from cardwarden.scratch import materialize

BLOCK_CHARS = 2_000_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document span that matches an item of ``benchmark`` (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, ``start`` and ``end`` (code points, end exclusive) and ``edits``, the edit
    distance of the span's best-matching passage. Null and empty texts on either side never match. Null ids are
    passed through. Duplicate documents are each reported, while benchmark items are deduplicated.
    """
    leak_columns = _iter_leak_columns(benchmark, matching, block_chars)
    return union_all(
        materialize(documents.select("doc_id", inline(leaks))) for leaks in leak_columns
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop documents in which ``find_leaks`` finds a match. Only the text is used, so ids may be null or duplicated."""
    leak_columns = _iter_leak_columns(benchmark, matching, block_chars)
    clean, leaks = documents, next(leak_columns)
    for next_leaks in leak_columns:
        clean = anti_join(
            clean, md5("text"), documents.filter(size(leaks) > 0).select(md5("text"))
        )
        leaks = next_leaks
    return clean.filter(size(leaks) == 0)


def _iter_leak_columns(
    benchmark: DataFrame, matching: Matching, block_chars: int
) -> Iterator[Column]:
    """Yield one column per benchmark block that lists each text's leaks. Always yields at least one column."""
    items = benchmark.select(col("item_id").cast("bigint"), sanitize_text()).distinct()
    block, n_chars = [], 0
    for item_id, text in materialize(items).toLocalIterator():
        if n_chars >= block_chars:
            yield map_text_chunks(PassageIndex(block, matching).leaks, LEAKS)
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text) + 1
    yield map_text_chunks(PassageIndex(block, matching).leaks, LEAKS)
