"""Hot key detection for skew handling. It only affects how work is partitioned, never the result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    when,
)

from cardwarden.functions.predicates import isin_strings

_SAMPLE_MODULUS = 64
# A hot key is split into salt buckets, each about a quarter the size of an average shuffle partition.
_SPLITS_PER_PARTITION = 4
# Per-row overhead and size limits for a broadcast hash table.
_BYTES_PER_ENTRY = 72
_HEAP_SHARE = 1 / 8
_MAX_HASH_TABLE_BYTES = 256 << 20


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(df)
    )


def should_avoid_shuffle(df: DataFrame) -> bool:
    """Return whether to broadcast the other side to avoid shuffling ``df``: it is large and broadcasts are enabled."""
    return _get_broadcast_threshold(df) >= 0 and not fits_broadcast(df)


def fits_in_memory(df: DataFrame) -> bool:
    """Return whether a hash table of ``df`` fits in a small fraction of the cluster's smallest heap."""
    sc = df.sparkSession.sparkContext
    heap_bytes = min(
        sc._jvm.Runtime.getRuntime().maxMemory(), sc._jsc.sc().executorMemory() << 20
    )
    row_bytes = octet_length(concat_ws("", *df.columns)) + _BYTES_PER_ENTRY
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= min(
        heap_bytes * _HEAP_SHARE, _MAX_HASH_TABLE_BYTES
    )


def in_hash_sample(row_id: str) -> Column:
    return pmod(F.hash(row_id), _SAMPLE_MODULUS) == 0


def hash_sample(df: DataFrame, row_id: str) -> DataFrame:
    """Sample rows by the hash of ``row_id``. Unlike ``sample()``, this filter is pushed down below upstream joins."""
    return df.filter(in_hash_sample(row_id))


@dataclass(frozen=True)
class HotKeys:
    """The values of a string column that would skew a partition; ``pieces`` holds each one's salt bucket count."""

    column: str
    pieces: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame, column: str, row_id: str) -> HotKeys:
        return cls.of_each(hash_sample(df, row_id), [column])[0]

    @classmethod
    def of_each(cls, sample_df: DataFrame, columns: Sequence[str]) -> list[HotKeys]:
        """Estimate hot keys for several columns in one pass. The partition count bounds the number of hot keys."""
        total_buckets = _SPLITS_PER_PARTITION * get_shuffle_partitions(sample_df)
        values = array(lit(""), *(col(column).cast("string") for column in columns))
        value_counts = (
            sample_df.select(posexplode(values))
            .filter(isnotnull("col"))
            .groupBy("pos", "col")
            .count()
        )
        # Every row has the same constant at position 0, so the highest count is the sample size.
        top_counts = value_counts.orderBy(desc("count")).take(
            total_buckets * len(columns) + 1
        )
        bucket_estimates = [
            (pos, key, count * total_buckets / top_counts[0]["count"])
            for pos, key, count in top_counts
        ]
        return [
            cls(
                column,
                {
                    key: 2 ** ceil(log2(buckets))
                    for pos, key, buckets in bucket_estimates
                    if pos == column_pos and buckets > 1
                },
            )
            for column_pos, column in enumerate(columns, 1)
        ]

    def is_hot(self) -> Column:
        return isin_strings(self.column, self.pieces)

    def piece_count(self) -> Column:
        """Return the key's salt bucket count, or 1 if it is not hot. Powers of two limit the number of branches."""
        cases = [
            when(
                isin_strings(
                    self.column,
                    (key for key, buckets in self.pieces.items() if buckets == count),
                ),
                count,
            )
            for count in sorted(set(self.pieces.values()))
        ]
        return coalesce(*cases, lit(1))

    def each_piece(self) -> Column:
        """Explode a dimension row into one row per salt bucket of its key."""
        return explode(sequence(lit(0), self.piece_count().cast("bigint") - 1))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
