"""Batch tokenization with dictionary encoding, so expensive work runs once per distinct word."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, octet_length, translate, when

from starmart.llm.batches import (
    lengths_to_bounds,
    from_binary_array,
    concat_ranges,
    splitmix64,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, in order. Text `i` has words `bounds[i]` to `bounds[i + 1]`."""

    vocabulary: pa.Array  # the distinct words, as UTF-8 byte strings
    codes: np.ndarray  # each word's index in the vocabulary
    bounds: np.ndarray
    edges: (
        np.ndarray
    )  # each word's start and end byte offsets in the concatenated texts
    text_bounds: np.ndarray  # byte offsets of the text boundaries in the same buffer

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> list[bytes]:
        """Return the vocabulary as a list of byte strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, fold: bool = False
) -> TokenizedTexts:
    """Tokenize texts on runs of the ASCII `separators`. Null texts produce no words.

    If `fold` is set, lowercase A to Z and leave all other letters unchanged.
    """
    data, text_bounds = from_binary_array(texts)
    raw = data.tobytes().lower() if fold else data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )

    # `continues_word[i]` is true if byte i belongs to the same word as the previous byte.
    continues_word = np.zeros(len(raw) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    spans = np.column_stack(
        [starts, np.flatnonzero(is_word_byte > continues_word[1:]) + 1]
    )

    buffers = [None, pa.py_buffer(np.append(spans, len(raw))), pa.py_buffer(raw)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), spans.size, buffers)
    encoded = words_and_gaps.take(np.arange(0, spans.size, 2)).dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, spans, text_bounds
    )


def get_code_points(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and bounds of the vocabulary words, each with a trailing space."""
    text = b" ".join([*words.spellings(), b""]).decode(errors="replace")
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return code_points, np.append(0, np.flatnonzero(code_points == ord(" ")) + 1)


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply `func` to each character, calling it only once per distinct code point."""
    counts = np.bincount(code_points)
    distinct = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct] = [func(chr(code_point)) for code_point in distinct]
    return lookup[code_points]


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. ASCII text uses `lower`, which is equivalent and much faster."""
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def get_sliding_windows(
    bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and per-text bounds of all sliding windows of `width` words.

    A non-empty text with fewer than `width` words produces a single shorter window.
    """
    counts = np.diff(bounds)
    n_windows = np.maximum(counts - width + 1, counts > 0)
    lengths = np.repeat(np.minimum(counts, width), n_windows)
    return concat_ranges(bounds[:-1], n_windows), lengths, lengths_to_bounds(n_windows)


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Combine the unsigned 64-bit hashes of the words in each window."""
    hashes = np.zeros(len(starts), np.uint64)
    rolling_hashes = word_hashes
    for length in range(1, lengths.max(initial=0) + 1):
        window_indices = np.flatnonzero(lengths == length)
        hashes[window_indices] = rolling_hashes[starts[window_indices]]
        rolling_hashes = rolling_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]
    return splitmix64(hashes)
