"""Executor-side comparison of near-duplicate candidates, one tile at a time. Input must be sorted by ``tile``.

Candidate pairs are compared within the task and never materialized. Each tile emits either a spanning forest of
its links or the blocks that each of its documents must probe.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardwarden.llm.batches import to_record_batches, iter_chunks, rows_of
from cardwarden.llm.minhash import MinHash

LINK_SCHEMA = pa.schema([("high", pa.int64()), ("low", pa.int64())])
PROBE_SCHEMA = pa.schema([("node", pa.int64()), ("block", pa.int64())])


class _TextSketch(NamedTuple):
    tile: int
    visiting: bool
    group: int
    shingles: np.ndarray
    signature: np.ndarray


class _Block:
    """The build side of a tile: a bounded set of in-memory sketches and their current group assignments."""

    def __init__(
        self, sketches: list[_TextSketch], scheme: MinHash, min_estimate: float
    ):
        self.residents = sketches
        self.scheme = scheme
        self.least_estimate = min_estimate
        self.groups = np.array([sketch.group for sketch in sketches])
        self.sizes = np.array([len(sketch.shingles) for sketch in sketches])
        self.signatures = np.stack([sketch.signature for sketch in sketches])

    def links_of(
        self, sketch: _TextSketch, limit: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Merge the sketch's group with each group it matches in the first ``limit`` rows, yielding the links."""
        group = sketch.group
        estimates = self.scheme.estimate(sketch.signature, self.signatures[:limit])
        eligible = (estimates >= self.least_estimate) & self.scheme.sizes_allow(
            len(sketch.shingles), self.sizes[:limit]
        )
        candidates = np.flatnonzero(eligible & (self.groups[:limit] != group))
        candidates = candidates[np.argsort(-estimates[candidates], kind="stable")]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if self.scheme.linked(sketch.shingles, self.residents[candidate].shingles):
                group, old_group = sorted((group, int(self.groups[candidate])))
                self.groups[self.groups == old_group] = group
                candidates = candidates[self.groups[candidates] != group]
                yield old_group, group


def confirm_links(
    batches: Iterable[pa.RecordBatch], scheme: MinHash, among_residents: bool
) -> Iterator[pa.RecordBatch]:
    """Yield links between groups, verified by exact Jaccard similarity on the full shingle sets.

    Input rows have ``tile``, ``visiting``, ``group`` and ``text``. Within a tile, build-side rows come first and are
    buffered; probe rows (``visiting``) are then streamed against them. With ``among_residents``, build-side rows
    are also compared with each other.
    """
    min_estimate = scheme.least_estimate()

    def iter_links() -> Iterator[tuple[int, int]]:
        block = None
        for (_, is_probe), sketches in groupby(
            _iter_sketches(batches, scheme), key=lambda sketch: sketch[:2]
        ):
            if is_probe:
                for sketch in sketches:
                    yield from block.links_of(sketch)
                continue
            block = _Block(list(sketches), scheme, min_estimate)
            for i in range(1, len(block.residents) if among_residents else 0):
                yield from block.links_of(block.residents[i], i)

    return to_record_batches(iter_links(), LINK_SCHEMA)


def propose_visits(
    batches: Iterable[pa.RecordBatch], scheme: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield the other blocks each document should probe, where signatures suggest a match in another group.

    Input rows have ``tile``, ``node``, ``block``, ``rank``, ``n_shingles``, ``seeks``, ``sought`` and ``signature``.
    For each pair of groups, only the one with the higher ``rank`` probes the other.
    """
    min_estimate = scheme.least_estimate()

    def iter_probes() -> Iterator[tuple[int, int]]:
        for _, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            _, *columns, packed_signatures = zip(*rows, strict=True)
            nodes, blocks, ranks, sizes, is_probe, is_build = map(np.array, columns)
            signatures = scheme.unpack(packed_signatures)
            for i in np.flatnonzero(is_probe & (ranks > ranks.min())):
                candidates = (
                    (ranks < ranks[i])
                    & (blocks != blocks[i])
                    & scheme.sizes_allow(sizes[i], sizes)
                )
                candidates = np.flatnonzero(candidates & is_build)
                likely_matches = candidates[
                    scheme.estimate(signatures[i], signatures[candidates])
                    >= min_estimate
                ]
                yield from (
                    (int(nodes[i]), block)
                    for block in set(blocks[likely_matches].tolist())
                )

    return to_record_batches(iter_probes(), PROBE_SCHEMA)


def _iter_sketches(
    batches: Iterable[pa.RecordBatch], scheme: MinHash
) -> Iterator[_TextSketch]:
    for batch in batches:
        keys = rows_of([batch.select(["tile", "visiting", "group"])])
        for texts in iter_chunks(batch["text"]):
            sets = scheme.shingle_sets(texts)
            for shingles, signature in zip(
                sets, scheme.signatures(scheme.minima(sets)), strict=True
            ):
                yield _TextSketch(*next(keys), shingles, signature)
