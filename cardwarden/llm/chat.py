"""Format conversations for training, with a loss flag per segment, and parse them back.

Conversations are partitioned by turn number range, and each range gets a header row with the state machine's initial
state. Arbitrarily long conversations are therefore formatted in parallel and need not fit in one task or output row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardwarden.functions.columns import union_all
from cardwarden.llm.batches import to_record_batches, rows_of, sanitize_text
from cardwarden.llm.chat_templates import INSTRUCT, Template

_PART_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("first_turn", pa.int64()),
        ("is_last", pa.bool_()),
        (
            "segments",
            pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])),
        ),
        (
            "faults",
            pa.list_(pa.struct([("position", pa.int64()), ("reason", pa.string())])),
        ),
    ]
)
_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("first_fault", pa.string()),
    ]
)


def format_conversations(
    turns: DataFrame,
    template: Template = INSTRUCT,
    part_turns: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per conversation part.

    A part has ``conv_id``, ``first_turn`` (a zero-based position), ``is_last``, ``segments`` (``text``, ``loss``) and
    ``faults`` (``position``, ``reason``). It covers a range of ``part_turns`` turn numbers and ends early once it reaches
    ``part_chars`` characters. The fault reasons are ``bad_start``, ``out_of_order``, ``unknown_role`` and
    ``unfinished``; invalid conversations are still formatted.

    Null texts and roles are treated as empty. Null turn numbers sort last, and ties are broken by role, then text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn_number = coalesce(col("turn").cast("bigint"), lit(2**63 - 1))
    turns = turns.select(
        col("conv_id").cast("bigint"),
        turn_number.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    ).withColumn("range", expr(f"turn div {part_turns}"))

    last_role = F.max(struct("turn", "role"))["role"]
    ranges = turns.groupBy("conv_id", "range").agg(
        count("*").alias("turns"), last_role.alias("last_role")
    )
    window = Window.partitionBy("conv_id").orderBy("range")
    headers = ranges.select(
        "conv_id",
        "range",
        lag("last_role").over(window).alias("role"),
        (F.sum("turns").over(window) - col("turns")).alias("before"),
        lead("turns").over(window).isNull().alias("is_last"),
    )
    # A header row has a null turn number, so it sorts first within its range.
    partitioned = union_all([turns, headers]).repartition("conv_id", "range")
    partitioned = partitioned.sortWithinPartitions(
        "conv_id", "range", "turn", "role", "text"
    )
    format_partition = partial(
        _format_batches, template=template, part_chars=part_chars
    )
    projected = partitioned.select(
        "conv_id", "range", "role", "text", "before", "is_last"
    )
    return projected.mapInArrow(format_partition, from_arrow_schema(_PART_SCHEMA))


def formatted_text() -> Column:
    """Concatenate a part's segments into the model's input text."""
    return array_join(col("segments.text"), "")


def digest_conversations(parts: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Compute checksums per conversation to verify that formatting is lossless and the loss mask is correct.

    ``n_turns`` and ``turns_sha256`` (of role, newline, text, newline per turn) come from parsing the concatenated text;
    ``loss_chars`` and ``loss_sha256`` from the unescaped text flagged for loss. Also returns ``formatted_chars`` and
    ``first_fault``. Hashing is sequential, so all parts of a long conversation stream through one task.
    """
    is_single_part = (col("first_turn") == 0) & col("is_last")
    multipart = (
        parts.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    digest_partition = partial(_digest_batches, template=template)
    return union_all(
        df.select("conv_id", "segments", "faults").mapInArrow(
            digest_partition, from_arrow_schema(_DIGEST_SCHEMA)
        )
        for df in (parts.where(is_single_part), multipart)
    )


def _format_batches(
    batches: Iterable[pa.RecordBatch], template: Template, part_chars: int
) -> Iterator[pa.RecordBatch]:
    ranges = groupby(rows_of(batches), key=lambda row: row[:2])
    parts = chain.from_iterable(
        _format_range(rows, template, part_chars) for _, rows in ranges
    )
    return to_record_batches(
        parts, _PART_SCHEMA, size_of=lambda part: sum(len(text) for text, _ in part[3])
    )


def _format_range(
    rows: Iterator[tuple], template: Template, part_chars: int
) -> Iterator[tuple]:
    """Format one range of turns, initializing the state machine from the range's header row."""
    conv_id, _, state, _, first_turn, is_last_range = next(rows)
    segments, faults, n_chars = [], [], 0
    for position, ((_, _, role, text, _, _), next_row) in enumerate(
        pairwise(chain(rows, [None])), first_turn
    ):
        if reason := template.fault(state, role):
            faults.append((position, reason))
        state = role
        is_last = is_last_range and next_row is None
        if is_last and not template.accepts(state):
            faults.append((position, "unfinished"))
        turn_segments = template.segments(role, text)
        segments += turn_segments
        n_chars += sum(len(segment) for segment, _ in turn_segments)
        if next_row is None or n_chars >= part_chars:
            yield conv_id, first_turn, is_last, segments, faults
            segments = []
            faults = []
            n_chars = 0
            first_turn = position + 1


def _digest_batches(
    batches: Iterable[pa.RecordBatch], template: Template
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(rows_of(batches), key=lambda row: row[0])
    return to_record_batches(
        (
            (conv_id, *_digest_parts(parts, template))
            for conv_id, parts in conversations
        ),
        _DIGEST_SCHEMA,
    )


def _digest_parts(parts: Iterable[tuple], template: Template) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    first_fault = None
    for _, segments, faults in parts:
        formatted = "".join(segment["text"] for segment in segments)
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = template.unescape(
            "".join(segment["text"] for segment in segments if segment["loss"])
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        if faults and first_fault is None:
            first_fault = faults[0]["reason"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        first_fault,
    )
