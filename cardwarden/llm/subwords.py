"""A bag-of-subwords text classifier (Joulin et al., 2017; Bojanowski et al., 2017), in NumPy.

Each word is represented by the word itself and its character n-grams. Their embeddings are averaged over the text
and fed to a linear softmax layer. An unseen misspelling still shares most n-grams with the original word.

Averaging over a long text would dilute a single positive paragraph. The average can therefore be computed over a
sliding window of words, and the window that scores highest for label 1 determines the score of the text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwarden.llm.batches import (
    TokenizedTexts,
    to_code_points,
    hash_strings,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
)

BAG_TYPE = pa.struct(
    [("rows", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]
)
BUCKET_BITS = 22
_SHORTEST, _LONGEST = 3, 6
# Smooth each text's average with this many extra neutral subwords, so one word cannot dominate a short text.
_PADDING = 1000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Subwords:
    """Tokenized texts and their subword hash ``buckets``. ``word_of`` maps each subword to its distinct word."""

    words: TokenizedTexts
    word_of: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Subwords:
        """Extract subwords after lowercasing each word and stripping leading and trailing punctuation."""
        words = split_words(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary),
            "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’„…¡¿",
        )
        code_points, offsets = to_code_points(
            pc.binary_join_element_wise("<", normalized.cast(pa.string()), ">", "")
        )
        char_word_ids = offsets_to_segment_ids(offsets)
        remaining_chars = offsets[1:][char_word_ids] - np.arange(len(code_points))
        word_ids = [np.arange(len(normalized))]
        hashes = [hash_strings(normalized)]
        rolling_hashes = np.zeros(len(code_points), np.uint64)
        for length in range(1, _LONGEST + 1):
            next_chars = code_points[length - 1 :]
            rolling_hashes = (
                rolling_hashes[: len(next_chars)] + next_chars
            ) * _HASH_MULTIPLIER
            if length >= _SHORTEST:
                starts = np.flatnonzero(remaining_chars >= length)
                word_ids.append(char_word_ids[starts])
                hashes.append(rolling_hashes[starts])
        buckets = (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        return cls(words, np.concatenate(word_ids), buckets)

    def sums(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``values`` (aligned with ``buckets``) over each text's subwords, or count the subwords if omitted."""
        return np.bincount(
            offsets_to_segment_ids(self.words.offsets),
            self._per_word(values),
            len(self.words.offsets) - 1,
        )

    def strongest_passages(self, values: np.ndarray, window_size: int) -> Subwords:
        """Select each text's window of ``window_size`` words with the highest average of ``values``.

        Ties go to the first window. Shorter texts are returned in full.
        """
        ids, offsets, vocabulary = self.words
        sizes = np.minimum(np.diff(offsets), window_size)
        num_windows = np.diff(offsets) - sizes + 1
        starts = concat_ranges(offsets[:-1], num_windows)
        ends = starts + np.repeat(sizes, num_windows)
        # Integer prefix sums are exact, so other texts in the chunk cannot affect which window is selected.
        prefix_sums, prefix_counts = (
            counts_to_offsets(np.rint(self._per_word(weights)).astype(np.int64))
            for weights in (values, None)
        )
        averages = (prefix_sums[ends] - prefix_sums[starts]) / (
            prefix_counts[ends] - prefix_counts[starts] + _PADDING
        )
        window_offsets = counts_to_offsets(num_windows)[:-1]
        max_indices = np.flatnonzero(
            averages
            == np.repeat(np.maximum.reduceat(averages, window_offsets), num_windows)
        )
        best_starts = starts[max_indices[np.searchsorted(max_indices, window_offsets)]]
        return replace(
            self,
            words=TokenizedTexts(
                ids[concat_ranges(best_starts, sizes)],
                counts_to_offsets(sizes),
                vocabulary,
            ),
        )

    def counts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, key, count) arrays. ``keys`` is aligned with ``buckets``; keys of -1 are skipped."""
        valid_indices = np.flatnonzero(keys >= 0)
        keys = keys[
            valid_indices[np.argsort(self.word_of[valid_indices], kind="stable")]
        ]
        keys_per_word = np.bincount(
            self.word_of[valid_indices], minlength=len(self.words.vocabulary)
        )
        keys_per_token = keys_per_word[self.words.ids]
        token_keys = keys[
            concat_ranges(
                counts_to_offsets(keys_per_word)[self.words.ids], keys_per_token
            )
        ]
        pairs, counts = np.unique(
            np.repeat(offsets_to_segment_ids(self.words.offsets), keys_per_token) << 32
            | token_keys,
            return_counts=True,
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def _per_word(self, values: np.ndarray | None) -> np.ndarray:
        return np.bincount(self.word_of, values, minlength=len(self.words.vocabulary))[
            self.words.ids
        ]


@dataclass(frozen=True)
class Vocabulary:
    """The buckets that have an embedding. All others map to the zero vector but still count in the average."""

    buckets: np.ndarray

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return each bucket's row index in the embedding table, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(pa.array(buckets), pa.array(self.buckets, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )

    def bags(self, texts: pa.Array) -> pa.Array:
        """Encode each text as its embedding row indices and their weights in the average."""
        return self.bags_of(Subwords.of(texts))

    def bags_of(self, subwords: Subwords) -> pa.Array:
        text_ids, rows, counts = subwords.counts(self.rows_of(subwords.buckets))
        padded_sizes = subwords.sums() + _PADDING
        weights = counts / padded_sizes[text_ids]
        offsets = counts_to_offsets(
            np.bincount(text_ids, minlength=len(padded_sizes))
        ).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (rows.astype(np.int32), weights.astype(np.float32))
        ]
        return pa.StructArray.from_arrays(list_arrays, fields=list(BAG_TYPE))


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary classifier that computes ``softmax(average(embeddings) @ output + bias)``.

    A text of more than ``passage_words`` words is represented by its highest-scoring passage of that length.
    """

    vocabulary: Vocabulary
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    passage_words: int

    def chances(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1. Both layers are linear, so embeddings are projected before averaging."""
        passages, subword_scores = self._passages(texts)
        mean_scores = passages.sums(subword_scores) / (passages.sums() + _PADDING)
        return pa.array(_sigmoid(mean_scores + self.bias[1] - self.bias[0]))

    def passage_bags(self, texts: pa.Array) -> pa.Array:
        """Return the bag of subwords for each text's highest-scoring passage."""
        return self.vocabulary.bags_of(self._passages(texts)[0])

    def _passages(self, texts: pa.Array) -> tuple[Subwords, np.ndarray]:
        """Return each text's highest-scoring passage and each subword's score for label 1."""
        subwords = Subwords.of(texts)
        row_scores = np.append(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0]), 0.0
        )
        subword_scores = row_scores[self.vocabulary.rows_of(subwords.buckets)]
        return (
            subwords.strongest_passages(subword_scores, self.passage_words),
            subword_scores,
        )

    @classmethod
    def fit(
        cls,
        vocabulary: Vocabulary,
        bags: pa.StructArray,
        labels: np.ndarray,
        passage_words: int,
        embedding_dim: int = 16,
        steps: int = 300,
        weight_decay: float = 1.0,
        seed: int = 0,
    ) -> SubwordClassifier:
        """Train both layers jointly with Adam on a class-balanced cross-entropy loss."""
        rows = bags.field("rows").flatten().to_numpy().astype(np.intp)
        # The bag weights are tiny, so scale them up and train embeddings that are smaller by the same factor.
        weights = bags.field("shares").flatten().to_numpy() * np.float64(_PADDING)
        text_ids = offsets_to_segment_ids(
            counts_to_offsets(bags.field("rows").value_lengths().to_numpy())
        )
        class_sizes = np.bincount(labels, minlength=2)
        sample_weights = class_sizes.min() / class_sizes[labels]

        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.01, (len(vocabulary.buckets), embedding_dim))
        output = rng.normal(0, 0.1, (embedding_dim, 2))
        bias = np.zeros(2)
        optimizers = [_Adam(param) for param in (embeddings, output, bias)]
        class_signs = np.array([-1.0, 1.0])
        for step in range(steps):
            margins = (
                np.bincount(
                    text_ids,
                    weights * (embeddings @ output @ class_signs)[rows],
                    len(labels),
                )
                + bias @ class_signs
            )
            errors = sample_weights * (_sigmoid(margins) - labels)
            row_gradients = np.outer(
                np.bincount(rows, weights * errors[text_ids], len(embeddings)),
                class_signs,
            )
            gradients = (
                row_gradients @ output.T + weight_decay * embeddings,
                embeddings.T @ row_gradients + weight_decay * output,
                errors.sum() * class_signs,
            )
            for optimizer, gradient in zip(optimizers, gradients, strict=True):
                optimizer.step(gradient, rate=0.05 * (1 - step / steps))
        return cls(vocabulary, embeddings * _PADDING, output, bias, passage_words)


class _Adam:
    """Adam optimizer that updates an array in place (Kingma and Ba, 2015)."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.mean = 0.0
        self.square = 0.0
        self.steps = 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        rms = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8
        self.values -= rate * self.mean / (1 - 0.9**self.steps) / rms


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the sigmoid of a logit difference, which is equivalent to a two-class softmax."""
    return np.exp(-np.logaddexp(0, -margin))
