"""Approximate search for benchmark passages in a chunk of texts, using a lossless filter and exact verification.

The q-gram lemma: a passage of n characters that occurs with at most k edits shares at least
n + 1 - q(k + 1) of its q-grams with the text, all on k + 1 neighbouring diagonals (Rasmussen, Stoye and Myers,
"Efficient q-gram filters for finding all epsilon-matches over a given length", 2006).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cardwarden.llm.batches import (
    to_code_points,
    map_characters,
    offsets_to_segment_ids,
    concat_ranges,
    iter_weighted_ranges,
)

LEAKS = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("edits", pa.int32()),
        ]
    )
)
_HITS_AT_ONCE = 400_000
_ALIGNMENTS_AT_ONCE = 8_192
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Matching:
    """Matching parameters for leak detection. Lengths count letters and digits only, and case is ignored.

    An item is split into passages of ``window`` characters, one every ``stride`` and one at its end; a shorter
    item is a single passage. A text leaks the item if it matches any passage within the edit budget, so any copied
    substring of ``window + stride`` characters is detected. Items shorter than ``min_length`` are too short to
    indicate a leak and never match.
    """

    window: int = 72
    stride: int = 12
    error_percent: int = 10
    q: int = 8
    min_length: int = 24

    def __post_init__(self):
        if not (
            0 < 2 * self.q <= self.min_length <= self.window
            and 0 < self.stride
            and 0 <= self.error_percent
        ):
            raise ValueError(
                "Matching needs 0 < 2q <= min_length <= window, stride > 0 and error_percent >= 0"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return ``error_percent`` of the length, capped so the filter still requires more than q shared q-grams."""
        return np.minimum(length * self.error_percent // 100, length // self.q - 2)

    def passages(self, start: int, end: int) -> list[tuple[int, int]]:
        if end - start < self.min_length:
            return []
        last_start = max(start, end - self.window)
        return [
            (pos, min(pos + self.window, end))
            for pos in [*range(start, last_start, self.stride), last_start]
        ]


class PassageIndex:
    """An inverted q-gram index over the passages of a set of benchmark items."""

    def __init__(self, items: Sequence[tuple[int | None, str]], matching: Matching):
        self.q = matching.q
        self.item_ids = [item_id for item_id, _ in items]
        self.letters, offsets, _ = _normalize_texts(
            pa.array([text for _, text in items], pa.string())
        )
        self.item_at = offsets_to_segment_ids(offsets).astype(np.int32)

        bounds = [
            span
            for item in zip(offsets.tolist(), offsets[1:].tolist())
            for span in matching.passages(*item)
        ]
        self.starts, self.ends = np.array(bounds, np.int64).reshape(-1, 2).T.copy()
        self.budgets = matching.edit_budget(self.ends - self.starts)
        self.needed = self.ends - self.starts + 1 - self.q * (self.budgets + 1)
        # Bands are two diagonal strips wide and start at every strip, so every match fits entirely within a band.
        self.strip = int(matching.edit_budget(matching.window)) + 1

        self.bits = min(24, len(self.letters).bit_length() + 4)
        buckets = self._slots(self.letters)
        self.postings = np.argsort(buckets, kind="stable").astype(np.int32)
        self.first_posting = np.searchsorted(
            buckets[self.postings], np.arange((1 << self.bits) + 1)
        ).astype(np.int32)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return each text's matched spans in code points. Overlapping matches of the same item are merged."""
        chars, offsets, original_positions = _normalize_texts(texts)
        leaks_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, item_idx, start, end, edits in sorted(
            set(self._matches(chars, offsets))
        ):
            leaks = leaks_by_text[text_idx]
            item_id = self.item_ids[item_idx]
            start = int(original_positions[start])
            end = int(original_positions[end - 1]) + 1
            if (
                leaks
                and leaks[-1][0] == item_id
                and leaks[-1][1] <= start <= leaks[-1][2]
            ):
                _, start, prev_end, prev_edits = leaks.pop()
                end = max(end, prev_end)
                edits = min(edits, prev_edits)
            leaks.append((item_id, start, end, edits))
        return pa.array(leaks_by_text, LEAKS)

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Return the hash bucket of the q-gram at each position. Collisions only add candidates."""
        count = max(0, len(chars) - self.q + 1)
        hashes = np.zeros(count, np.uint32)
        for shift in range(self.q):
            hashes += chars[shift : shift + count]
            hashes *= _MULTIPLIER
        return (hashes >> np.uint32(32 - self.bits)).astype(np.intp)

    def _matches(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        for text_pos, item_pos in self._shared_qgrams(chars):
            regions = self._dense_regions(
                *self._in_busy_bands(text_pos, item_pos), offsets
            )
            for batch_start in range(0, regions.shape[1], _ALIGNMENTS_AT_ONCE):
                texts, passages, origins = regions[
                    :, batch_start : batch_start + _ALIGNMENTS_AT_ONCE
                ]
                starts, ends, edits = self._align(
                    chars, passages, origins, offsets[texts], offsets[texts + 1]
                )
                matches = np.stack(
                    [texts, self.item_at[self.starts[passages]], starts, ends, edits],
                    axis=1,
                )
                yield from map(tuple, matches[edits <= self.budgets[passages]].tolist())

    def _shared_qgrams(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of q-gram hits, in bounded batches that overlap by one match length."""
        buckets = self._slots(chars)
        posting_starts = self.first_posting[buckets]
        counts = self.first_posting[1:][buckets] - posting_starts
        hit_pos = np.flatnonzero(counts > 0)
        posting_starts = posting_starts[hit_pos]
        counts = counts[hit_pos]
        overlap = (self.ends - self.starts).max(initial=0) + self.strip
        for start, end in iter_weighted_ranges(counts, _HITS_AT_ONCE):
            batch = slice(start, np.searchsorted(hit_pos, hit_pos[end - 1] + overlap))
            yield np.repeat(hit_pos[batch], counts[batch]), self.postings[
                concat_ranges(posting_starts[batch], counts[batch])
            ]

    def _strips(self, text_pos: np.ndarray, item_pos: np.ndarray) -> np.ndarray:
        return (text_pos - item_pos + len(self.letters)) // self.strip

    def _in_busy_bands(
        self, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Discard most spurious hits without sorting. Bands share counters, which can overcount but not undercount."""
        num_buckets = 2 << len(text_pos).bit_length()
        buckets = (
            self._strips(text_pos, item_pos)
            + self.item_at[item_pos] * np.int64(_MULTIPLIER)
        ) & (num_buckets - 1)
        counts = np.bincount(buckets, minlength=num_buckets).astype(np.int32)
        has_enough_hits = (
            counts + np.maximum(np.roll(counts, 1), np.roll(counts, -1)) > self.q
        )
        candidate_indices = np.flatnonzero(has_enough_hits[buckets])
        return text_pos[candidate_indices], item_pos[candidate_indices]

    def _dense_regions(
        self, text_pos: np.ndarray, item_pos: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the text, passage and starting text position of each band that meets the q-gram lemma threshold."""
        first_passages = np.searchsorted(self.ends, item_pos + self.q)
        counts = np.maximum(
            np.searchsorted(self.starts, item_pos, "right") - first_passages, 0
        )
        texts = np.repeat(np.searchsorted(offsets, text_pos, "right") - 1, counts)
        strips = np.repeat(self._strips(text_pos, item_pos), counts)
        shape = (len(offsets), len(self.starts) + 1, strips.max(initial=0) + 2)
        # Band b covers strips b - 1 and b.
        cells = np.ravel_multi_index(
            (texts, concat_ranges(first_passages, counts), strips), shape
        )
        regions, hit_counts = np.unique(
            np.concatenate([cells, cells + 1]), return_counts=True
        )
        texts, passages, bands = np.unravel_index(regions, shape)
        origins = self.starts[passages] + (bands - 1) * self.strip - len(self.letters)
        return np.stack([texts, passages, origins])[
            :, hit_counts >= self.needed[passages]
        ]

    def _align(
        self,
        chars: np.ndarray,
        passages: np.ndarray,
        origins: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and edit distance of each passage's best alignment within its band and text."""
        width = 2 * self.strip
        lengths = (self.ends - self.starts)[passages]
        steps = np.arange(lengths.max() + width)[:, None]
        text_pos = origins + steps
        text_chars = np.where(
            (text_pos >= text_starts) & (text_pos < text_ends),
            chars.take(text_pos, mode="clip"),
            0,
        )
        passage_chars = self.letters.take(self.starts[passages] + steps, mode="clip")

        # Each dynamic programming cell encodes edits * width + the starting diagonal of its path.
        edit_cost = np.int32(width)
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        cells = np.repeat(diagonals, len(passages), axis=1)
        insert_costs = diagonals * edit_cost
        for step in range(lengths.max()):
            next_cells = cells + edit_cost * (
                text_chars[step : step + width] != passage_chars[step]
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            cells = np.where(
                step < lengths,
                np.minimum.accumulate(next_cells - insert_costs) + insert_costs,
                cells,
            )
        edits, start_diagonals = np.divmod(cells.min(axis=0), edit_cost)
        return (
            np.maximum(origins + start_diagonals, text_starts),
            np.minimum(origins + lengths + cells.argmin(axis=0), text_ends),
            edits,
        )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the case-folded alphanumeric characters, per-text offsets and each character's position in its text."""
    code_points, offsets = to_code_points(texts)
    casefolded = map_characters(
        code_points, lambda char: ord(char.casefold()[0]) if char.isalnum() else 0
    )
    alnum_indices = np.flatnonzero(casefolded > 0)
    alnum_offsets = np.searchsorted(alnum_indices, offsets)
    return (
        casefolded[alnum_indices],
        alnum_offsets,
        alnum_indices - np.repeat(offsets[:-1], np.diff(alnum_offsets)),
    )
