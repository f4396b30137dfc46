"""Split a corpus into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Each pass computes exact byte totals between candidate key boundaries on a narrow table of keys and sizes, then
splits the ranges that are still too coarse. The documents themselves are shuffled only once, at the end.
Everything runs in the JVM, and the histogram size depends only on the number of shards and partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from cardwarden.llm.frames import working_name
from cardwarden.operators.skew import get_shuffle_partitions
from cardwarden.scratch import materialize, scope

RECORD_OVERHEAD = 16
_ID_BITS = 22
_PROBES_PER_RANGE = 16
_RANGES_PER_TASK = 8


class KeyRange(NamedTuple):
    """Min and max key, row count and byte sizes of the rows between two adjacent boundaries."""

    low: int
    high: int
    rows: int
    size: int
    largest_row: int


def record_size() -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus the per-record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and ``slot``, the zero-based row number within the shard.

    Shards and slots are ordered by the integer ``key``, nulls first. The default key is a seeded hash that keeps
    identical texts adjacent and splits them only if their total size exceeds the largest document. Each shard
    boundary is within ``tolerance`` times the shard size of its ideal offset, or else at the nearest key change.

    Rows with the same key, such as duplicates, share a shard and get consecutive slots ordered by ``doc_id`` and
    text. Null ids and texts are handled like any other value. Small inputs may leave some shards empty.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive and tolerance must not be negative")
    group_bits = _ID_BITS if key is None else 0
    key = (
        _shuffle_key(seed)
        if key is None
        else coalesce(key.cast("bigint"), lit(-(2**63)))
    )
    with scope():
        sizes_df = materialize(
            documents.select(key.alias("key"), record_size().alias("size"))
        )
        ranges = _refine_key_ranges(sizes_df, num_shards, tolerance, group_bits)

    total_bytes = sum(key_range.size for key_range in ranges)
    rows_per_shard = Counter()
    shard_ids, start_slots = [], []
    for key_range, offset in zip(ranges, _compute_byte_offsets(ranges)):
        shard = (2 * offset + key_range.size) * num_shards // (2 * total_bytes)
        shard_ids.append(shard)
        start_slots.append(rows_per_shard[shard])
        rows_per_shard[shard] += key_range.rows

    # Partition by key range rather than by shard: the histogram already gives each range's starting slot.
    key_col = working_name("key")
    range_col = working_name("piece")
    range_index = _rank(col(key_col), [key_range.low for key_range in ranges[1:]])
    range_window = Window.partitionBy(range_col).orderBy(key_col, "doc_id", "text")
    shard_columns = {
        "size": record_size(),
        "shard": get(_long_array_literal(shard_ids), range_col).cast("int"),
        "slot": get(_long_array_literal(start_slots), range_col)
        + row_number().over(range_window)
        - 1,
    }
    keyed_df = documents.withColumn(key_col, key).withColumn(range_col, range_index)
    return keyed_df.withColumns(shard_columns).drop(key_col, range_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard with each file sorted by slot, without a shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _shuffle_key(seed: int) -> Column:
    """Build a key with the text hash in the high bits and the id hash in the low bits, so large groups can be split."""
    id_mask = (1 << _ID_BITS) - 1
    text_hash, id_hash = (xxhash64(lit(seed), column) for column in ("text", "doc_id"))
    return text_hash.bitwiseAND(~id_mask).bitwiseOR(id_hash.bitwiseAND(id_mask))


def _refine_key_ranges(
    sizes_df: DataFrame, num_shards: int, tolerance: float, group_bits: int
) -> list[KeyRange]:
    """Split key ranges until every ideal shard boundary is near a range boundary and each range fits one task."""
    ranges = _compute_histogram(sizes_df, [])
    if not ranges:
        return []
    shard_size = ranges[0].size / num_shards
    target_range_size = ranges[0].size / (
        _RANGES_PER_TASK * max(num_shards, get_shuffle_partitions(sizes_df))
    )
    max_row_size = ranges[0].largest_row

    def needs_split(key_range: KeyRange, offset: int) -> bool:
        is_small_group = (
            key_range.low >> group_bits == key_range.high >> group_bits
            and key_range.size <= max_row_size
        )
        if key_range.low == key_range.high or is_small_group:
            return False
        next_boundary = floor(offset / shard_size + tolerance) + 1
        return (
            next_boundary < (offset + key_range.size) / shard_size - tolerance
            or key_range.size > 4 * target_range_size + max_row_size
        )

    while coarse_ranges := [
        key_range
        for key_range, offset in zip(ranges, _compute_byte_offsets(ranges))
        if needs_split(key_range, offset)
    ]:
        probes = {key_range.low for key_range in ranges}
        for key_range in coarse_ranges:
            num_splits = max(
                _PROBES_PER_RANGE, ceil(key_range.size / target_range_size)
            )
            probes.update(
                key_range.high - (key_range.high - key_range.low) * i // num_splits
                for i in range(num_splits)
            )
        ranges = _compute_histogram(sizes_df, sorted(probes))
    return ranges


def _compute_histogram(sizes_df: DataFrame, probes: Sequence[int]) -> list[KeyRange]:
    aggregates = F.min("key"), F.max("key"), count("*"), F.sum("size"), F.max("size")
    histogram_df = (
        sizes_df.groupBy(_rank(col("key"), probes).alias("piece"))
        .agg(*aggregates)
        .drop("piece")
    )
    return sorted(KeyRange(*row) for row in histogram_df.collect())


def _compute_byte_offsets(ranges: Sequence[KeyRange]) -> list[int]:
    return list(accumulate((key_range.size for key_range in ranges), initial=0))


def _rank(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries that are less than or equal to ``key``, using binary search."""
    boundary_array = _long_array_literal(boundaries)
    steps = array(
        *(lit(1 << bit) for bit in reversed(range(len(boundaries).bit_length() or 1)))
    )
    return aggregate(
        steps,
        lit(0),
        lambda rank, step: when(
            get(boundary_array, rank + step - 1) <= key, rank + step
        ).otherwise(rank),
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant bigint array without making one JVM call per element."""
    return from_json(lit(str(list(values))), "array<bigint>")
