"""Vectorized text processing within a task, using flat NumPy arrays with one offset per text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

# Small enough for the arrays derived from one chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 19


class TokenizedTexts(NamedTuple):
    """Texts tokenized into words or lines: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, tokens: pa.ListArray) -> TokenizedTexts:
        """Dictionary-encode lists of tokens, dropping empty strings."""
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        return cls(
            ids[nonempty],
            counts_to_offsets(nonempty)[
                counts_to_offsets(tokens.value_lengths().to_numpy())
            ],
            encoded.dictionary,
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
    return TokenizedTexts.of(pc.ascii_split_whitespace(texts))


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column in an Arrow UDF. Null is treated as empty, invalid UTF-8 as U+FFFD."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(func, iter_chunks(texts, chunk_bytes)), return_type
        ).combine_chunks()

    return arrow_udf(apply, from_arrow_type(return_type))(sanitize_text())


def sanitize_text(column: str = "text") -> Column:
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    for start, end in iter_weighted_ranges(
        pc.binary_length(texts).to_numpy() + 64, chunk_bytes
    ):
        yield texts[start:end]


def iter_weighted_ranges(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Partition ``weights`` into index ranges, each summing to at most ``limit`` plus its last element."""
    _, starts = np.unique(counts_to_offsets(weights)[:-1] // limit, return_index=True)
    return pairwise([*starts.tolist(), len(weights)])


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as one flat array, along with the text offsets."""
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    return code_points, counts_to_offsets(pc.utf8_length(texts).to_numpy())


def map_characters(
    code_points: np.ndarray, convert: Callable[[str], int]
) -> np.ndarray:
    """Apply ``convert`` to every character, calling it once per distinct character."""
    indices = code_points.astype(np.intp)
    counts = np.bincount(indices)
    lookup_table = np.zeros(len(counts), np.uint32)
    lookup_table[counts > 0] = [
        convert(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return lookup_table[indices]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute 64-bit hashes that are stable across processes."""
    return pd.util.hash_array(
        strings.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of record batches as tuples, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), 1024):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 1024).columns),
                strict=True,
            )


def to_record_batches(
    rows: Iterable[tuple],
    schema: pa.Schema,
    size_of: Callable[[tuple], int] = lambda row: 0,
) -> Iterator[pa.RecordBatch]:
    """Pack tuples into record batches of bounded size. If rows can be large, pass ``size_of`` to estimate their bytes."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 64 + size_of(row)
        if buffer_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
