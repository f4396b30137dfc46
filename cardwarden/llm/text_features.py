"""Language-independent text features: length, character classes, word statistics and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwarden.llm.batches import (
    TokenizedTexts,
    to_code_points,
    map_characters,
    offsets_to_segment_ids,
    split_words,
)

FEATURES = (
    "uncapitalized_letters",
    "capitals",
    "digits",
    "white_space",
    "prose_punctuation",
    "symbols",
    "length",
    "word_length",
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_word_pairs",
    "line_length",
    "finished_lines",
    "repeated_lines",
    "repeated_line_characters",
)
_CHARACTER_CLASSES = 6


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with values in [0, 1]. An empty text yields all zeros."""
    code_points, offsets = to_code_points(texts)
    class_keys = offsets_to_segment_ids(offsets) * _CHARACTER_CLASSES + map_characters(
        code_points, _classify_character
    )
    class_counts = np.bincount(
        class_keys, minlength=len(texts) * _CHARACTER_CLASSES
    ).reshape(len(texts), -1)
    num_chars = np.diff(offsets)
    columns = [
        *(_safe_ratio(count, num_chars) for count in class_counts.T),
        np.log2(1 + num_chars) / 20,
        *_extract_word_features(split_words(texts)),
        *_extract_line_features(TokenizedTexts.of(pc.split_pattern(texts, "\n"))),
    ]
    return np.clip(np.stack(columns, axis=1), 0, 1)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return int(character.isupper())
    class_matches = (
        character.isdigit(),
        character.isspace(),
        character in ".,;:?'\"()-’“”«»。，",
        True,
    )
    return 2 + class_matches.index(True)


def _extract_word_features(words: TokenizedTexts) -> list[np.ndarray]:
    text_ids = offsets_to_segment_ids(words.offsets)
    num_words = np.diff(words.offsets)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    radix = len(words.vocabulary) + 1
    word_keys = text_ids * radix + words.ids
    unique_keys, frequencies = np.unique(word_keys, return_counts=True)
    max_repeats = np.zeros(len(num_words), np.int64)
    np.maximum.at(max_repeats, unique_keys // radix, frequencies - 1)
    bigram_keys, bigram_frequencies = np.unique(
        (word_keys[:-1] * radix + words.ids[1:])[np.diff(text_ids) == 0],
        return_counts=True,
    )
    totals = [
        np.bincount(text_ids, lengths, len(num_words)) / 16,
        np.bincount(text_ids, (lengths > 1) & (lengths <= 3), len(num_words)),
        np.bincount(unique_keys // radix, frequencies - 1, len(num_words)),
        max_repeats,
        np.bincount(bigram_keys // radix**2, bigram_frequencies - 1, len(num_words)),
    ]
    return [_safe_ratio(total, num_words) for total in totals]


def _extract_line_features(lines: TokenizedTexts) -> list[np.ndarray]:
    text_ids = offsets_to_segment_ids(lines.offsets)
    num_lines = np.diff(lines.offsets)
    lengths = pc.utf8_length(lines.vocabulary).to_numpy()
    ends_sentence = pc.match_substring_regex(
        lines.vocabulary, r"""[.!?。]["')”»]?\s*$"""
    ).to_numpy(zero_copy_only=False)
    num_chars = np.bincount(text_ids, lengths[lines.ids], len(num_lines))
    unique_keys, frequencies = np.unique(text_ids << 32 | lines.ids, return_counts=True)
    return [
        np.log2(1 + _safe_ratio(num_chars, num_lines)) / 16,
        _safe_ratio(
            np.bincount(text_ids, ends_sentence[lines.ids], len(num_lines)), num_lines
        ),
        _safe_ratio(
            np.bincount(unique_keys >> 32, frequencies - 1, len(num_lines)), num_lines
        ),
        _safe_ratio(
            np.bincount(
                unique_keys >> 32,
                (frequencies - 1) * lengths[unique_keys & 0xFFFFFFFF],
                len(num_lines),
            ),
            num_chars,
        ),
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
