"""Character-level interpolated Kneser-Ney models (Chen and Goodman, 1999) in sorted hash arrays.

An n-gram packs four 16-bit symbols into one unsigned integer, with the latest in the lowest bits.
Symbol 0 represents any non-letter: it terminates each word and pads its left context. A word's
score is therefore independent of its neighbors, so each distinct word in a batch is scored once.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.batches import lengths_to_bounds, row_sums, splitmix64
from starmart.llm.words import (
    ASCII_NON_ALPHANUMERICS,
    get_code_points,
    map_characters,
    split_words,
)

ORDER = 4
SYMBOL_BITS = 16

_ASCII_NON_LETTERS = ASCII_NON_ALPHANUMERICS + b"0123456789"


class HashArray:
    """A read-only map from n-grams to floats, using binary search over sorted hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        hashes = splitmix64(keys)
        sort_order = np.argsort(hashes)
        self._hashes = hashes[sort_order]
        self._values = values[sort_order].astype(np.float32)
        self._default = default

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._hashes):
            return np.full(len(keys), self._default, np.float32)
        hashes = splitmix64(keys)
        indices = np.searchsorted(self._hashes, hashes).clip(max=len(self._hashes) - 1)
        return np.where(
            self._hashes[indices] == hashes, self._values[indices], self._default
        )


@dataclass(frozen=True)
class CorpusStatistics:
    """Statistics over all n-grams that are needed to estimate a pruned model."""

    once: int  # number of n-grams seen exactly once
    twice: int  # number of n-grams seen exactly twice
    totals: np.ndarray  # unpruned context count for each retained n-gram
    endings: np.ndarray  # distinct suffixes (n-grams without their first symbol)
    continuations: np.ndarray  # number of distinct n-grams with each suffix


class KneserNey:
    """A model for one language, estimated from the counts of distinct n-grams.

    If `stats` is given, `ngrams` holds only those retained after pruning. The pruned probability
    mass of each context backs off to the lower orders, which are estimated from the unpruned data.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        stats: CorpusStatistics | None = None,
    ) -> None:
        self._orders = []
        for order in range(ORDER, 0, -1):
            contexts, context_indices = np.unique(
                _ngram_context(ngrams), return_inverse=True
            )
            retained_totals = np.bincount(context_indices, counts)
            if stats is None or order < ORDER:
                n_singletons = np.count_nonzero(counts == 1)
                n_doubletons = np.count_nonzero(counts == 2)
                # Lower orders use continuation counts: the number of distinct preceding symbols.
                lower_order = np.unique(
                    _ngram_suffix(ngrams, order - 1), return_counts=True
                )
                stats = CorpusStatistics(
                    n_singletons,
                    n_doubletons,
                    retained_totals[context_indices],
                    *lower_order,
                )
            discount = np.clip(
                (stats.once + 1) / (stats.once + 2 * stats.twice + 2), 0.3, 0.9
            )
            totals = np.zeros(len(contexts))
            totals[context_indices] = stats.totals
            backoff_mass = discount * np.bincount(context_indices) + (
                totals - retained_totals
            )
            discounted_probs = HashArray(
                ngrams, (counts - discount) / stats.totals, default=0
            )
            backoff_weights = HashArray(contexts, backoff_mass / totals, default=1)
            self._orders.insert(0, (order, discounted_probs, backoff_weights))
            ngrams = stats.endings
            counts = stats.continuations

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last symbol given its context."""
        probabilities = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, discounted_probs, backoff_weights in self._orders:
            suffixes = _ngram_suffix(ngrams, order)
            probabilities = (
                discounted_probs[suffixes]
                + backoff_weights[_ngram_context(suffixes)] * probabilities
            )
        return -np.log2(probabilities)


@dataclass(frozen=True)
class TextNgrams:
    """Dictionary-encoded texts: each text indexes words, and each word indexes `distinct` n-grams."""

    distinct: np.ndarray
    spelled: np.ndarray
    spelled_bounds: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray
    has_letter: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Return the sum for each text, given one value per distinct n-gram."""
        word_totals = row_sums(values[self.spelled], self.spelled_bounds)
        return row_sums(word_totals[self.words], self.word_bounds)


def extract_ngrams(texts: pa.Array) -> TextNgrams:
    """Extract an n-gram at every letter, combining mark and word end of the lowercased texts."""
    words = split_words(texts, _ASCII_NON_LETTERS, fold=True)
    code_points, bounds = get_code_points(words)
    letter_counts = row_sums(map_characters(code_points, str.isalpha, bool), bounds)
    has_letter = row_sums(letter_counts[words.codes], words.bounds) > 0

    symbols = map_characters(code_points, _encode_character, np.uint64)
    ngrams = symbols.copy()
    for _ in range(ORDER - 1):
        ngrams[1:] = symbols[1:] | (ngrams[:-1] << np.uint64(SYMBOL_BITS)) * (
            symbols[:-1] != 0
        )
    is_nonempty = ngrams != 0
    encoded = pa.array(ngrams[is_nonempty]).dictionary_encode()
    word_ngrams = encoded.indices.to_numpy(), lengths_to_bounds(
        row_sums(is_nonempty, bounds)
    )
    return TextNgrams(
        encoded.dictionary.to_numpy(),
        *word_ngrams,
        words.codes,
        words.bounds,
        has_letter,
    )


def _encode_character(character: str) -> int:
    """Encode a character in 16 bits, hashing larger code points into the 2,048 surrogate codes."""
    if unicodedata.category(character)[0] not in "LM":
        return 0
    code_point = ord(character.lower()[0])
    return code_point if code_point >> SYMBOL_BITS == 0 else 0xD800 + code_point % 2048


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * length) - 1)


def _ngram_context(ngrams: np.ndarray) -> np.ndarray:
    return ngrams >> np.uint64(SYMBOL_BITS)
