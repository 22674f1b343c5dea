"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes.

The smoothing is from Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). An n-gram is a row of code points. Text is normalized to lowercase words, each followed by a single
space, so that digits, markup and layout do not affect the models.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from pricetide.llm.batches import position_weights

# Unigrams back off to a uniform distribution over roughly the number of letters in Unicode.
ALPHABET_SIZE = 150_000
DEFAULT_DISCOUNT = 0.75
_GRAMS_AT_ONCE = 1 << 21
_SPACE = ord(" ")
_OTHER, _MARK, _LETTER = range(3)

# Parallel arrays of sorted hashes and their values.
HashArray = tuple[np.ndarray, np.ndarray]
# One entry per order, lowest first: (discounted n-gram probabilities, context backoff weights).
CharacterModel = list[tuple[HashArray, HashArray]]


class NgramBatch(NamedTuple):
    """A dictionary-encoded batch: the distinct n-grams, plus the n-gram index and text index of each position."""

    distinct: np.ndarray
    gram_at: np.ndarray
    text_at: np.ndarray


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for position, weight in enumerate(position_weights(ngrams.shape[1])):
        hashes += ngrams[:, position] * weight
    return hashes


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize the texts and return their concatenated code points and per-text lengths."""
    lowered = [f"{text} " for text in pc.utf8_lower(texts).to_pylist()]
    lengths = np.array([len(text) for text in lowered])
    starts = np.cumsum(lengths) - lengths
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    alphabet = np.flatnonzero(np.bincount(codes))
    category_by_code = np.zeros(alphabet[-1] + 1, np.uint8)
    category_by_code[alphabet] = [
        {"L": _LETTER, "M": _MARK}.get(unicodedata.category(chr(code))[0], _OTHER)
        for code in alphabet
    ]
    categories = category_by_code[codes]
    in_word = (categories != _OTHER) & np.repeat(
        np.maximum.reduceat(categories, starts) == _LETTER, lengths
    )
    keep_mask = in_word | np.roll(in_word, 1)
    return np.where(in_word, codes, _SPACE)[keep_mask], np.add.reduceat(
        keep_mask, starts, dtype=np.int64
    )


def extract_ngrams(texts: pa.Array, order: int) -> Iterator[NgramBatch]:
    """Yield batches of the n-grams ending at each character. Texts with no letters produce no n-grams."""
    codes, lengths = _encode_texts(texts)
    padded = np.insert(
        codes, np.repeat(np.cumsum(lengths) - lengths, order - 1), _SPACE
    )
    all_text_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    for start in range(0, len(codes), _GRAMS_AT_ONCE):
        text_indices = all_text_indices[start : start + _GRAMS_AT_ONCE]
        positions = np.arange(len(text_indices)) + text_indices * (order - 1)
        windows = sliding_window_view(
            padded[start : start + positions[-1] + order], order
        )
        encoded = pa.array(hash_ngrams(windows)[positions]).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        position_by_ngram = np.empty(len(encoded.dictionary), np.intp)
        position_by_ngram[ngram_indices] = positions
        yield NgramBatch(windows[position_by_ngram], ngram_indices, text_indices)


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Estimate one language's model from its distinct n-grams and their counts."""
    levels = []
    while ngrams.shape[1]:
        n1, n2 = (counts == 1).sum(), (counts == 2).sum()
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else DEFAULT_DISCOUNT
        contexts, context_indices = np.unique(
            hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        context_totals = np.bincount(context_indices, counts)
        keys, sort_indices = np.unique(hash_ngrams(ngrams), return_index=True)
        discounted_probs = (counts - discount) / context_totals[context_indices]
        backoff = discount * np.bincount(context_indices) / context_totals
        levels.append(
            (
                (keys, discounted_probs[sort_indices].astype(np.float32)),
                (contexts, backoff.astype(np.float32)),
            )
        )
        # Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
        _, first_indices, counts = np.unique(
            hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return levels[::-1]


def _lookup(table: HashArray, wanted: np.ndarray, default: float) -> np.ndarray:
    keys, values = table
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], default)


def surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the surprisal in bits of every n-gram's last character given its context."""
    probes = [
        [
            np.unique(hash_ngrams(part), return_inverse=True)
            for part in (ngrams[:, -width:], ngrams[:, -width:-1])
        ]
        for width in range(1, ngrams.shape[1] + 1)
    ]
    for model in models:
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for (prob_table, backoff_table), (
            (suffixes, suffix_indices),
            (contexts, context_indices),
        ) in zip(model, probes):
            backoff = _lookup(backoff_table, contexts, 1.0)[context_indices]
            probs = _lookup(prob_table, suffixes, 0.0)[suffix_indices] + backoff * probs
        yield -np.log2(probs)
