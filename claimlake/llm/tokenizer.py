"""Batch tokenization with a byte-level BPE vocabulary loaded from a tiktoken rank file."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from claimlake.llm.arrays import byte_view, to_binary_array, expand_indices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that the public byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so longer "words" are encoded in slices.
_MAX_WORD_BYTES = 4096
# Texts are split wherever a space follows a visible character, so no word can contain this string.
_SEPARATOR = "! "
_SPACE, _NEWLINE, _DELETE = 0x20, 0x0A, 0x7F


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file, serialized with each task so executors need no local copy."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load ``path``, defaulting to the multilingual vocabulary in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY_FILE)
            ).read_bytes()
        )

    @property
    def end_of_text(self) -> int:
        """The token id that terminates each document, one above the highest vocabulary id."""
        return max(map(int, self.ranks.split()[1::2])) + 1

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.end_of_text)

    def encoding(
        self, special_tokens: dict[str, int] | None = None
    ) -> tiktoken.Encoding:
        """Build a tiktoken encoding for tokenizing individual texts."""
        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens or {},
        )


class BatchTokenizer:
    """Tokenizes Arrow arrays of texts, running BPE merges only on words missing from an LRU cache.

    Texts are split only where the pre-tokenization pattern also splits them, so the tokens match
    those of the whole text. Strings such as ``<|endoftext|>`` are treated as ordinary text. The cache
    keeps the tokens of up to ``cache_bytes`` of distinct words across calls and never affects results.
    """

    def __init__(self, vocabulary: Vocabulary, cache_bytes: int = 2 << 20) -> None:
        self._separator = vocabulary.end_of_text
        self._dtype = vocabulary.dtype
        self._encoding = vocabulary.encoding({_SEPARATOR: self._separator})
        self._remembered_bytes = cache_bytes
        self._words = self._tokens = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens, and each text's start offset plus the final end offset."""
        data, text_offsets = byte_view(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        tokens, word_offsets = byte_view(
            self._tokens_of(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // self._dtype.itemsize
        )
        return tokens.view(self._dtype), offsets

    def _tokens_of(self, words: pa.Array) -> pa.Array:
        """Return the tokens of the distinct ``words`` and move those words to the front of the cache."""
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        unused = np.flatnonzero(word_idx < 0)
        cache_idx[misses] = len(word_idx) + np.arange(len(misses))
        all_tokens = pa.concat_arrays(
            [self._tokens, self._encode_words(words.take(misses))]
        )
        lru_words = pa.concat_arrays([words, self._words.take(unused)])
        retained = np.flatnonzero(byte_view(lru_words)[1][1:] <= self._remembered_bytes)
        self._words, self._tokens = lru_words.take(retained), all_tokens.take(
            np.append(cache_idx, unused)[retained]
        )
        return all_tokens.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        joined = _SEPARATOR.encode().join([*words.to_numpy(zero_copy_only=False), b""])
        tokens = self._encoding.encode_to_numpy(joined.decode(), allowed_special="all")
        separator_idx = np.flatnonzero(tokens == self._separator)
        offsets = np.append(0, separator_idx - np.arange(len(separator_idx)))
        return to_binary_array(
            np.delete(tokens, separator_idx).astype(self._dtype), offsets
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_visible = (data > _SPACE) & (data < _DELETE)
    is_space = data == _SPACE
    is_leading_space = is_space[:-1] & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_visible[:-1] & (is_space[1:] | (data[1:] == _NEWLINE))
    is_boundary[:-2] |= is_leading_space
    boundaries = np.flatnonzero(is_boundary)
    word_idx, slice_idx = expand_indices((np.diff(boundaries) - 1) // _MAX_WORD_BYTES)
    slice_offsets = boundaries[word_idx] + (slice_idx + 1) * _MAX_WORD_BYTES
    while (is_continuation_byte := data[slice_offsets] >> 6 == 0b10).any():
        slice_offsets -= is_continuation_byte
    return np.insert(boundaries, word_idx + 1, slice_offsets)
