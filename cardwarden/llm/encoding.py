"""Tokenize texts with the ``tokenizers`` library, caching token ids so each distinct word is encoded only once.

Byte-level BPE never merges across the start of a word, so a text's ids are the concatenated ids of its pieces.
Other tokenizers fall back to encoding whole texts. Both paths produce the same ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from cardwarden.llm.batches import counts_to_offsets, concat_ranges

_MAX_REMEMBERED_BYTES = 16 << 20
_PIECES_PER_SEQUENCE = 256


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_END_SPACE = _build_byte_mask(b"\xc2\x9a\x80\x81")
_IS_LETTER = _build_byte_mask(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


class Encoder:
    """Tokenizer wrapper with a bounded cache. Does not add special tokens, truncate or pad.

    With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain_specials: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_specials
        self._token_bytes = (
            _token_bytes(self.tokenizer)
            if _supports_piecewise_encoding(self.tokenizer)
            else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self._token_bytes is None:
            encodings = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [np.array(encoding.ids, np.uint32) for encoding in encodings]

        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
        is_split = _find_safe_splits(data)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        pieces = pieces.dictionary_encode()
        cache_indices = self._entries_of(pieces.dictionary)[pieces.indices.to_numpy()]
        token_counts = np.diff(self._offsets)[cache_indices]
        ids = self._ids[concat_ranges(self._offsets[cache_indices], token_counts)]
        return np.split(
            ids,
            counts_to_offsets(token_counts)[
                np.searchsorted(splits, text_offsets[1:-1])
            ],
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _entries_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if self._pieces.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        # Build the hash table from the chunk's pieces and probe it with the cached ones to keep the table small.
        piece_indices = (
            pc.index_in(self._pieces, pieces).fill_null(len(pieces)).to_numpy()
        )
        cache_indices = np.full(len(pieces) + 1, -1)
        cache_indices[piece_indices] = np.arange(len(piece_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(pieces.take(misses))
        return cache_indices

    def _learn(self, pieces: pa.Array) -> None:
        new_ids: list[int] = []
        for start in range(0, len(pieces), _PIECES_PER_SEQUENCE):
            sequence = pieces.slice(start, _PIECES_PER_SEQUENCE).to_pylist()
            new_ids += self.tokenizer.encode_batch_fast(
                [sequence], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(new_ids, np.uint32)
        ends = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]),
            np.cumsum(pc.binary_length(pieces).to_numpy()),
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        self._pieces = pa.concat_arrays([self._pieces, pieces])


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level pre-tokenizer regex is guaranteed to split.

    It always splits before a space or line feed not preceded by whitespace, and between a letter and a period or
    comma. The mask has one extra element for the end offset.
    """
    is_split = np.zeros(len(data) + 1, bool)
    before_whitespace = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    last_byte = data[before_whitespace]
    second_last_byte = data[before_whitespace - 1]
    is_split[before_whitespace + 1] = np.where(
        last_byte < 0x80, last_byte > ord(" "), ~_MAY_END_SPACE[second_last_byte]
    )
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_split[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    return is_split


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level BPE whose added tokens are unaffected by safe splits."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or not (token.content.isascii() and set(token.content).isdisjoint(" \n.,"))
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return lengths
