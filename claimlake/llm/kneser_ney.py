"""Interpolated Kneser-Ney character models, stored in sorted hash arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimlake.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_bounds,
    to_code_points,
    extend_hash,
    map_characters,
    release_memory,
)

# Sorted 64-bit hashes and their corresponding values.
HashArray = tuple[np.ndarray, np.ndarray]
# The discounted probability of each n-gram and the backoff weight of each context.
CharacterModel = tuple[HashArray, HashArray]

_SYMBOLS_AT_ONCE = 1 << 20
_SEPARATOR = ord(" ")
# Added to the code points of combining marks, which are part of words but are not letters.
_COMBINING_MARK_OFFSET = 1 << 21
# The shortest context backs off to a uniform distribution over roughly all Unicode letters.
_UNSEEN_PROBABILITY = 2.0**-17


@dataclass(frozen=True)
class NGrams:
    """Dictionary-encoded n-grams ending at each symbol in a chunk of texts.

    Attributes:
        distinct: one row of code points per distinct n-gram.
        indices: for each symbol, the index of its n-gram in ``distinct``.
        rows: indices of the texts that have symbols in this chunk.
        starts: start offset of each of those texts in ``indices``.
    """

    distinct: np.ndarray
    indices: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class NGramCounts:
    """Counts for some or all n-grams of one length, with statistics computed over the full set.

    Attributes:
        grams: one row of code points per distinct n-gram.
        counts: positive count of each n-gram.
        totals: for each n-gram, the total count of all n-grams with the same context.
        once: number of n-grams in the full set with a count of 1.
        twice: number of n-grams in the full set with a count of 2.
    """

    grams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    once: int
    twice: int


def extract_ngrams(texts: pa.Array, order: int) -> Iterator[NGrams]:
    """Yield the n-grams of the full texts in bounded-size chunks.

    Texts are lowercased, and each run of characters other than letters and marks is collapsed to
    one separator. Each text is left-padded with separators and ends with one. Texts with no
    letters produce no n-grams.
    """
    for row_start, row_stop in chunk_bounds(
        pc.binary_length(texts).to_numpy() + order, _SYMBOLS_AT_ONCE
    ):
        symbols, offsets = _symbols(texts[row_start:row_stop])
        for start in range(0, len(symbols), _SYMBOLS_AT_ONCE):
            stop = min(start + _SYMBOLS_AT_ONCE, len(symbols))
            columns = [
                _lag_symbols(symbols, offsets, start, stop, lag) for lag in range(order)
            ][::-1]
            hashes = np.zeros(stop - start, np.uint64)
            for column in columns:
                hashes += column
                hashes *= GOLDEN_RATIO_64
            encoded = pa.array(hashes).dictionary_encode()
            indices = encoded.indices.to_numpy().astype(np.intp)
            representative_idx = np.empty(len(encoded.dictionary), np.intp)
            representative_idx[indices] = np.arange(len(indices))
            bounds = offsets.clip(start, stop) - start
            rows = np.flatnonzero(np.diff(bounds))
            distinct = np.stack(
                [column[representative_idx] for column in columns], axis=1
            )
            yield NGrams(distinct, indices, row_start + rows, bounds[rows])
    release_memory()


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Estimate a model from distinct n-grams with positive counts.

    Lower-order n-grams use continuation counts: the number of distinct symbols preceding them.
    """
    counts_by_length = []
    for length in range(ngrams.shape[1], 0, -1):
        _, context_idx = np.unique(
            _suffix_hashes(ngrams[:, :-1])[-1], return_inverse=True
        )
        totals = np.bincount(context_idx, counts)[context_idx]
        counts_by_length.append(
            NGramCounts(
                ngrams, counts, totals, np.sum(counts == 1), np.sum(counts == 2)
            )
        )
        lower_order_hashes = _suffix_hashes(ngrams)[length - 1]
        _, representative_idx, counts = np.unique(
            lower_order_hashes, return_index=True, return_counts=True
        )
        ngrams = ngrams[representative_idx, 1:]
    return assemble_model(counts_by_length)


def assemble_model(lengths: Iterable[NGramCounts]) -> CharacterModel:
    """Build a model from the n-gram counts for each length.

    The probability mass of omitted n-grams goes to shorter contexts. The discount for each length
    is derived from the number of n-grams with counts of 1 and 2, following Ney et al. (1994).
    """
    discounted_probs, backoff_weights = [], []
    for ngram_counts in lengths:
        ngrams = ngram_counts.grams
        n1 = ngram_counts.once
        n2 = ngram_counts.twice
        discount = np.clip(n1 / (n1 + 2 * n2), 0.1, 0.9) if n1 and n2 else 0.75
        probs = (ngram_counts.counts - discount) / ngram_counts.totals
        context_keys, context_idx = np.unique(
            _suffix_hashes(ngrams[:, :-1])[-1], return_inverse=True
        )
        discounted_probs.append((_suffix_hashes(ngrams)[-1], probs))
        backoff_weights.append((context_keys, 1 - np.bincount(context_idx, probs)))
    return _build_hash_array(discounted_probs), _build_hash_array(backoff_weights)


def compute_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last symbol given its context."""
    keys_by_length = [
        (
            np.unique(ngram_hashes, return_inverse=True),
            np.unique(context_hashes, return_inverse=True),
        )
        for ngram_hashes, context_hashes in zip(
            _suffix_hashes(ngrams)[1:], _suffix_hashes(ngrams[:, :-1])
        )
    ]
    for discounted_probs, backoff_weights in models:
        probs = np.full(len(ngrams), _UNSEEN_PROBABILITY)
        for (ngram_keys, ngram_idx), (context_keys, context_idx) in keys_by_length:
            probs *= _lookup(backoff_weights, context_keys, 1.0)[context_idx]
            probs += _lookup(discounted_probs, ngram_keys, 0.0)[ngram_idx]
        yield probs


def compute_cross_entropies(
    models: Sequence[CharacterModel], order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (text, model) matrix of bits per symbol, and the symbol count of each text."""
    total_bits = np.zeros((len(texts), len(models)))
    symbol_counts = np.zeros(len(texts), np.int64)
    for ngrams in extract_ngrams(texts, order):
        symbol_counts[ngrams.rows] += np.diff(ngrams.starts, append=len(ngrams.indices))
        for model_idx, probs in enumerate(
            compute_probabilities(models, ngrams.distinct)
        ):
            symbol_bits = np.log2(1 / probs)[ngrams.indices]
            total_bits[ngrams.rows, model_idx] += np.add.reduceat(
                symbol_bits, ngrams.starts
            )
    return total_bits / np.maximum(symbol_counts, 1)[:, None], symbol_counts


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points of all texts, and the text offsets."""
    code_points, offsets = to_code_points(texts.to_pylist())
    symbols = map_characters(code_points, _encode_character, np.uint32)
    has_letter = np.logical_or.reduceat(
        (symbols != _SEPARATOR) & (symbols < _COMBINING_MARK_OFFSET), offsets[:-1]
    )
    keep_mask = symbols != _SEPARATOR
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask &= np.repeat(has_letter, np.diff(offsets))
    keep_idx = np.flatnonzero(keep_mask)
    return symbols[keep_idx], np.searchsorted(keep_idx, offsets)


def _encode_character(character: str) -> int:
    if character.isalpha():
        return ord(character.lower()[0])
    return (
        _COMBINING_MARK_OFFSET + ord(character)
        if unicodedata.category(character)[0] == "M"
        else _SEPARATOR
    )


def _lag_symbols(
    symbols: np.ndarray, offsets: np.ndarray, start: int, stop: int, lag: int
) -> np.ndarray:
    """Return the symbol ``lag`` positions before each of ``symbols[start:stop]``.

    Positions before the start of a text are filled with the separator.
    """
    shifted = np.full(stop - start, _SEPARATOR, np.uint32)
    source = symbols[max(0, start - lag) : max(0, stop - lag)]
    shifted[len(shifted) - len(source) :] = source
    padding_idx = (offsets[:, None] + np.arange(lag)).ravel() - start
    shifted[padding_idx[(padding_idx >= 0) & (padding_idx < len(shifted))]] = _SEPARATOR
    return shifted


def _suffix_hashes(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the hashes of each row's suffixes, indexed by suffix length starting at 0."""
    hashes = [np.full(len(ngrams), GOLDEN_RATIO_64)]
    for column in ngrams.T[::-1]:
        hashes.append(extend_hash(hashes[-1], column))
    return hashes


def _build_hash_array(parts: list[HashArray]) -> HashArray:
    hashes, values = map(np.concatenate, zip(*parts))
    order = np.argsort(hashes)
    return hashes[order], values[order].astype(np.float32)


def _lookup(table: HashArray, keys: np.ndarray, default: float) -> np.ndarray:
    hashes, values = table
    if not len(hashes):
        return np.full(len(keys), default)
    idx = np.searchsorted(hashes, keys).clip(max=len(hashes) - 1)
    return np.where(hashes[idx] == keys, values[idx], default)
