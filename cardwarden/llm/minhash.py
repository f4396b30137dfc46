"""b-bit MinHash (Li and König, 2010): shingle sets, band keys, packed signatures and their comparison."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwarden.llm.batches import (
    hash_strings,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
    split_words,
)

SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("fingerprint", pa.binary()),
        ("signature", pa.binary()),
        ("bands", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme linking texts whose shingle sets have Jaccard similarity of at least ``threshold_percent``.

    Shingles are n-grams of ``shingle_words`` words, ASCII-lowercased and hashed to 64 bits. A shorter text produces
    a single shingle; a text with no words produces none and is never linked.

    Signatures keep ``bits`` bits of each of the ``hashes`` MinHash values. Candidate pairs share a band of
    ``band_rows`` values. With the defaults, a pair exactly at the threshold is missed by banding with probability
    1e-6 and by the similarity estimate with probability below ``miss_chance``. At a similarity of 0.8, the false
    negative probability is 2e-9.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    hashes: int = 256
    bits: int = 2
    band_rows: int = 5
    miss_chance: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if self.hashes % 64 or not 0 < self.band_rows <= self.hashes <= 1024:
            raise ValueError("hashes must be a multiple of 64, from band_rows to 1024")
        if not (
            self.shingle_words > 0
            and 0 < self.threshold_percent <= 100
            and 0 < self.bits <= 32
        ):
            raise ValueError(
                "shingle_words, threshold_percent (to 100) and bits (to 32) must be positive"
            )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle set fingerprint, signature and band keys."""
        sets = self.shingle_sets(texts)
        minima = self.minima(sets)
        n_bands = self.hashes // self.band_rows
        keys = (
            minima[:, : n_bands * self.band_rows]
            .reshape(len(sets), n_bands, self.band_rows)
            .sum(axis=2)
        )
        fields = [
            pa.array([len(shingles) for shingles in sets], pa.int64()),
            pa.array(
                [blake2b(shingles, digest_size=16).digest() for shingles in sets],
                pa.binary(),
            ),
            pa.array(
                [signature.tobytes() for signature in self.signatures(minima)],
                pa.binary(),
            ),
            pa.ListArray.from_arrays(
                np.arange(len(sets) + 1, dtype=np.int32) * n_bands,
                keys.view(np.int64).ravel(),
            ),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(SKETCH_TYPE))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes as a sorted array."""
        words = split_words(pc.ascii_lower(texts))
        pad = self.shingle_words - 1
        # Zero-pad each text so that a short one still produces one full shingle.
        padded = np.zeros(len(words.ids) + pad * (len(texts) + 1), np.uint64)
        padded[
            np.arange(len(words.ids)) + pad * offsets_to_segment_ids(words.offsets)
        ] = hash_strings(words.vocabulary)[words.ids]
        window_hashes = np.zeros(len(padded) - pad, np.uint64)
        for shift, factor in enumerate(self._odd_numbers(self.shingle_words)):
            window_hashes += padded[shift : shift + len(window_hashes)] * factor

        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - pad, lengths > 0)
        shingles = mix64(
            window_hashes[
                concat_ranges(words.offsets[:-1] + pad * np.arange(len(texts)), counts)
            ]
        )
        return [
            _sorted_distinct(text_shingles)
            for text_shingles in np.split(shingles, counts_to_offsets(counts)[1:-1])
        ]

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of MinHash values per set, rehashed because the low bits of a product are poorly mixed."""
        sizes = np.array([len(shingles) for shingles in sets])
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        elements = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
        factors = self._odd_numbers(self.hashes)
        permuted = np.empty_like(elements)
        nonempty_minima = np.empty((self.hashes, len(starts)), np.uint32)
        for row, factor in zip(nonempty_minima, factors.astype(np.uint32), strict=True):
            np.minimum.reduceat(
                np.multiply(elements, factor, out=permuted), starts, out=row
            )
        minima = np.zeros((len(sets), self.hashes), np.uint64)
        minima[sizes > 0] = nonempty_minima.T
        return mix64(minima + factors)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words, one plane per bit."""
        planes = np.stack(
            [minima & np.uint64(1 << bit) > 0 for bit in range(self.bits)], axis=1
        )
        return np.packbits(planes, axis=2).view(np.uint64)

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), np.uint64).reshape(
            -1, self.bits, self.hashes // 64
        )

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities from signature popcounts, correcting for b-bit collisions."""
        mismatches = other_signatures[:, 0] ^ signature[0]
        for plane in range(1, self.bits):
            mismatches |= other_signatures[:, plane] ^ signature[plane]
        return self._corrected(
            self.hashes - np.bitwise_count(mismatches).sum(axis=1, dtype=np.int64)
        )

    def least_estimate(self) -> float:
        """Return the estimate cutoff whose false negative rate at the threshold is at most ``miss_chance``."""
        p_diff = (1 - self.threshold_percent / 100) * (1 - 0.5**self.bits)
        pmf = (
            comb(self.hashes, n) * (1 - p_diff) ** n * p_diff ** (self.hashes - n)
            for n in range(self.hashes)
        )
        return self._corrected(sum(cdf <= self.miss_chance for cdf in accumulate(pmf)))

    def sizes_allow(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return 100 * np.minimum(
            size, other_sizes
        ) >= self.threshold_percent * np.maximum(size, other_sizes)

    def linked(self, shingles: np.ndarray, other_shingles: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity meets the threshold. Both sets must be non-empty."""
        overlap = np.count_nonzero(
            other_shingles.take(other_shingles.searchsorted(shingles), mode="clip")
            == shingles
        )
        return 100 * overlap >= self.threshold_percent * (
            len(shingles) + len(other_shingles) - overlap
        )

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        p_collision = 0.5**self.bits
        return (n_matches / self.hashes - p_collision) / (1 - p_collision)

    def _odd_numbers(self, count: int) -> np.ndarray:
        return mix64(
            np.arange(1, count + 1, dtype=np.uint64) + np.uint64(self.seed << 32)
        ) | np.uint64(1)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
