"""An FM-index (Ferragina and Manzini, 2000) over integer sequences, with vectorized queries."""

from __future__ import annotations

import numpy as np

from starmart.llm.batches import lengths_to_bounds, mark_run_starts

SAMPLE_RATE = 8


class BitVector:
    """A packed bit vector with a precomputed rank for each 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones = lengths_to_bounds(np.bitwise_count(self._words).astype(np.int64))
        self.zeros = len(bits) - self._ones[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, partitioning zeros left and ones right.

    Uses the pointer-free layout of Claude and Navarro (2012), which suits large alphabets.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_starts = np.flatnonzero(mark_run_starts(symbols))
        self._leaf_start = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for shift, level in self._levels:
            positions = _descend(level, positions, (symbols >> shift) & 1 == 1)
        return positions - self._leaf_start[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            bits = level.get(positions)
            symbols = 2 * symbols + bits
            positions = _descend(level, positions, bits)
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """The Burrows-Wheeler transform of a positive integer sequence, with a sampled suffix array.

    Neither the text nor the full suffix array is stored. A row is a suffix's index in sorted order.
    """

    def __init__(self, text: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        text = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._first_row = lengths_to_bounds(np.bincount(text))
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each phrase, given as a slice of `symbols`."""
        in_alphabet = np.append(np.diff(self._first_row) > 0, False)
        in_alphabet[0] = False
        unknown_cumsum = lengths_to_bounds(
            ~in_alphabet[symbols.clip(0, len(in_alphabet) - 1)]
        )
        can_match = unknown_cumsum[starts + lengths] == unknown_cumsum[starts]
        rows = np.stack(
            [np.zeros(len(starts), np.int64), can_match * self._first_row[-1]]
        )
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (rows[0, active] < rows[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - n_matched]
            rows[:, active] = self._first_row[symbol] + self._transform.rank(
                symbol, rows[:, active]
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while len(active):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            active = active[~is_sampled]
            positions[active] += 1
            symbols, ranks = self._transform.access(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `text` must end with a unique 0 sentinel.

    Each pass sorts only the suffixes that are still tied, so only repeated spans add work.
    """
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[sort_order]
        is_run_start = mark_run_starts(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _descend(
    level: BitVector, positions: np.ndarray, go_right: np.ndarray
) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(go_right, level.zeros + ones, positions - ones)
