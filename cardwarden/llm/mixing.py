"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each source's documents are sorted by size, and their expected copy counts are accumulated starting from one random
offset. A document is emitted once for each integer the cumulative sum crosses at that document. As a result, every
document gets its expected count rounded up or down, sampling is not biased by length, and each source deviates
from its target by less than the size of its largest document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cardwarden.llm.frames import working_name
from cardwarden.operators.joins import null_safe_join
from cardwarden.operators.skew import get_shuffle_partitions
from cardwarden.scratch import materialize

_ADDED_COLUMNS = ("size", "source_size", "target", "copies")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), the source's ``source_size`` and ``target``, and the row's ``copies`` in the mix.

    ``budget`` times the total word count is allocated to sources in proportion to ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to
    the other sources by weight.

    A null source is treated as a regular source, and null text has zero words. Sources with no words or no positive
    weight get no copies. Multiple weights for a source are summed, and duplicate rows are sampled separately.
    Results are deterministic regardless of partitioning.
    """
    sampling_col = working_name("draw")
    planned = _add_sampling_columns(
        documents, sampling_col, weights, budget, max_epochs, seed
    )
    return planned.withColumns(
        {field: col(sampling_col)[field] for field in _ADDED_COLUMNS}
    ).drop(sampling_col)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row repeated unchanged ``copies`` times as computed by ``plan_mix``."""
    sampling_col = working_name("draw")
    copy_col = working_name("copy")
    planned = _add_sampling_columns(
        documents, sampling_col, weights, budget, max_epochs, seed
    )
    return planned.withColumn(
        copy_col, explode(array_repeat(lit(0), col(sampling_col)["copies"]))
    ).drop(sampling_col, copy_col)


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count, given one row per source with ``source_size`` and a non-negative ``weight``.

    Uses water-filling: sources reach their caps in order of size-to-weight ratio. Each source's level is the number
    of words per unit weight if all preceding sources are capped. The maximum level is the final allocation rate
    once all excess has been redistributed.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    cap_order = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    full_window = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * float(
        budget
    ) - _exclusive_cumsum(cap, cap_order)
    remaining_weight = greatest(
        F.sum(weight).over(full_window) - _exclusive_cumsum(weight, cap_order), weight
    )
    levels = sources.withColumn(
        "level", when(weight > 0, remaining_words / remaining_weight)
    )
    max_level = coalesce(F.max("level").over(full_window), lit(0.0))
    return levels.withColumn("target", least(cap, weight * max_level)).drop("level")


def _add_sampling_columns(
    documents: DataFrame,
    output_col: str,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Add the sampling fields as a struct column named ``output_col``.

    Rows are grouped into cells by source, size and hash range. A row's rank within its source is its cell's offset
    plus its row number within the cell.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    hash_col, cell_col, stats_col = map(working_name, ("lot", "cell", "start"))
    # Split documents of the same size by hash range to avoid skewed cells.
    hash_range = shiftright(
        hash_col, 64 - get_shuffle_partitions(documents).bit_length()
    )
    # Match the nullable fields of the materialized struct, so the join needs no cast and the window reuses its shuffle.
    cell_key = struct("source", word_count(), hash_range).cast(
        "struct<source: string, size: bigint, lots: bigint>"
    )
    keyed = documents.withColumn(
        hash_col, xxhash64(lit(seed), "doc_id", "text")
    ).withColumn(cell_col, cell_key)
    counts = materialize(
        keyed.groupBy(col(cell_col).alias("cell")).agg(count("*").alias("rows"))
    )
    cell_stats = _compute_cell_offsets(
        counts.select("cell", "cell.*", "rows"), weights, budget, max_epochs
    ).toDF(cell_col, stats_col)

    source_size, target, cell_offset = (
        col(stats_col)[field] for field in ("source_size", "target", "before")
    )
    rank = cell_offset + row_number().over(
        Window.partitionBy(cell_col).orderBy(hash_col, "doc_id")
    )
    random_offset = (
        shiftrightunsigned(xxhash64(lit(seed), col(cell_col)["source"]), 32) / 2.0**32
    )
    expected_copies = least(
        coalesce(try_divide(target, source_size), lit(0.0)), lit(float(max_epochs))
    )
    # Sample only the fractional part, so rounding error can never add a copy beyond the cap.
    base_copies = floor(expected_copies)
    fraction = expected_copies % 1
    copies = (
        base_copies
        + floor(random_offset + fraction * rank)
        - floor(random_offset + fraction * (rank - 1))
    )
    fields = zip(
        (col(cell_col)["size"], source_size, target, copies.cast("int")),
        _ADDED_COLUMNS,
        strict=True,
    )
    sampling_struct = struct(*(value.alias(field) for value, field in fields))
    return (
        keyed.join(cell_stats, cell_col)
        .withColumn(output_col, sampling_struct)
        .drop(hash_col, cell_col, stats_col)
    )


def _compute_cell_offsets(
    cells: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Return each ``cell`` with its source's size and target, and its row offset within the source."""
    size_counts = cells.groupBy("source", "size").agg(F.sum("rows").alias("rows"))
    sources = size_counts.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    weighted_sources = null_safe_join(
        sources, source_weights, ["source"], "left"
    ).withColumn("weight", weight)

    size_offset = _exclusive_cumsum(
        col("rows"), Window.partitionBy("source").orderBy("size")
    )
    offsets = size_counts.select("source", "size", size_offset.alias("shorter"))
    offsets = null_safe_join(
        offsets,
        compute_source_targets(weighted_sources, budget, max_epochs),
        ["source"],
        "inner",
    )
    cell_offset = col("shorter") + _exclusive_cumsum(
        col("rows"), Window.partitionBy("source", "size").orderBy("lots")
    )
    joined = null_safe_join(cells, offsets, ["source", "size"], "inner")
    return joined.select(
        "cell", struct("source_size", "target", cell_offset.alias("before"))
    )


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
