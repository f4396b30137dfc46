"""Skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cardwarden.functions.columns import all_of
from cardwarden.functions.predicates import all_not_null
from cardwarden.operators.skew import HotKeys, fits_broadcast, should_avoid_shuffle

# A block is a range of 2^bits consecutive ids. At 48 bits there are only 65,536 blocks, so one size always fits.
_BLOCK_BITS = (8, 16, 24, 32, 48)
_MAX_BLOCKS = 500_000
# The Bloom filter has at most 2^19 64-bit words, giving about 2% false positives at three million keys.
_BLOOM_WORD_BITS = 19


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    salt_by: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join on same-named key columns, with ``where`` as an extra join condition. Null keys never match.

    No join hints are used: Spark broadcasts a side that it measures to be small, and otherwise splits skewed
    partitions across tasks. It skips that skew-join optimisation when the dimension comes directly from an
    aggregation on the key, or when a later step could reuse the join's partitioning. Joining with ``<=>``
    hashes on an expression that no other step shares, which avoids both cases.

    If the first join key is known to be skewed, pass the row id column as ``salt_by``. Unless the dimension
    can be broadcast, hot keys are then detected up front and salted: their rows are spread across several
    partitions, and only their dimension rows are replicated. Pass ``hot`` to reuse already detected hot keys.
    """
    keys = [on] if isinstance(on, str) else on
    dimension = dimension.filter(all_not_null(*keys))
    if salt_by is None or fits_broadcast(dimension):
        return null_safe_join(rows, dimension, keys, how, where)

    hot = hot or HotKeys.of(rows, keys[0], salt_by)
    row_hash = xxhash64(salt_by)
    salted = rows.withColumn(
        "_salt",
        when(all_not_null(*keys), pmod(row_hash, hot.piece_count())).otherwise(
            row_hash
        ),
    )
    replicated = dimension.withColumn("_salt", hot.each_piece())
    return null_safe_join(salted, replicated, [*keys, "_salt"], how, where).drop(
        "_salt"
    )


def null_safe_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality. Key columns appear once in the result."""
    aliases = {key: f"_other_{key}" for key in keys}
    keys_match = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    joined = rows.join(
        other.withColumnsRenamed(aliases),
        keys_match if where is None else keys_match & where,
        how,
    )
    return joined.drop(*aliases.values())


def with_exists_flag(
    rows: DataFrame,
    unique_keys: DataFrame,
    key: str,
    flag_column: str,
    salt_by: str | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's key exists in ``unique_keys``."""
    joined = lookup_join(
        rows,
        unique_keys.select(key, lit(True).alias(flag_column)),
        key,
        "left",
        salt_by=salt_by,
    )
    return joined.withColumn(flag_column, col(flag_column).isNotNull())


def prune_stored_ids(existing: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the existing integer ids that could occur in ``rows``, without shuffling the existing table.

    Ids increase over time, so a min/max filter lets Parquet statistics skip most of the history. A few outliers
    can widen that range to the whole table, so large results are further limited to the id blocks in ``rows``.
    """
    min_id, max_id = rows.agg(F.min(key), F.max(key)).first()
    in_range = existing.select(key).filter(col(key).between(lit(min_id), lit(max_id)))
    if fits_broadcast(in_range):
        return in_range
    block_exprs = [shiftright(key, bits) for bits in _BLOCK_BITS]
    block_counts = rows.agg(
        *(hll_sketch_estimate(hll_sketch_agg(expr)) for expr in block_exprs)
    ).first()
    block_id = next(
        expr
        for expr, count in zip(block_exprs, block_counts, strict=True)
        if count <= _MAX_BLOCKS
    )
    incoming_blocks = broadcast(rows.select(block_id.alias("_block")).distinct())
    return (
        in_range.withColumn("_block", block_id)
        .join(incoming_blocks, "_block", "left_semi")
        .drop("_block")
    )


def sifted(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prefilter a large DataFrame before a shuffle, using a Bloom filter of the keys in ``wanted``.

    All matching rows are kept, plus some false positives; rows with the same key are kept or dropped together.
    The filter's size is bounded, so it can always be broadcast; more keys only raise the false positive rate.
    """
    if not should_avoid_shuffle(rows):
        return rows
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    word_index = shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS)
    # shiftleft uses only the low six bits of the shift amount.
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, F.hash(key_hash, lit(n))) for n in range(3)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def filter_new_keys(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is non-null and not in ``existing``."""
    return lookup_join(
        rows.filter(all_not_null(key)), existing.select(key), key, "left_anti"
    )


def filter_new_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows not in ``existing``. New duplicates are all kept; one existing match removes every copy."""
    return null_safe_join(
        rows, existing.select(*rows.columns), rows.columns, "left_anti"
    )
