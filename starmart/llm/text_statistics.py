"""Word, symbol and repetition counts for a batch of texts."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from starmart.llm.batches import bounds_to_row_indices, row_sums, splitmix64
from starmart.llm.words import (
    TokenizedTexts,
    get_code_points,
    map_characters,
    hash_windows,
    get_sliding_windows,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 5


def compute_base_counts(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute the following counts for each text, given its whitespace-delimited `words`:

    - `n_words` and `word_chars`: words and the code points they contain;
    - `n_symbols`: characters in `SYMBOLS`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.
    """
    code_points, bounds = get_code_points(words)
    symbol_counts = row_sums(
        map_characters(code_points, SYMBOLS.__contains__, bool), bounds
    )
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return {
        "n_words": words.counts,
        "word_chars": row_sums((np.diff(bounds) - 1)[words.codes], words.bounds),
        "n_symbols": row_sums(symbol_counts[words.codes], words.bounds),
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, raw_texts), np.int64),
        "n_repeat_words": _count_repeated_words(words),
    }


def detect_dominant_scripts(words: TokenizedTexts) -> pa.Array:
    """Return each text's most common script, such as `LATIN`, or `NONE` if it has no letters.

    Each word counts toward the script of its first letter. Ties are broken alphabetically.
    """
    code_points, bounds = get_code_points(words)
    distinct_chars = map(chr, np.flatnonzero(np.bincount(code_points)))
    script_names = [
        "NONE",
        *sorted({_get_script(char) for char in distinct_chars} - {"NONE"}),
    ]
    char_scripts = map_characters(
        code_points, lambda char: script_names.index(_get_script(char)), np.int64
    )
    letter_indices = np.flatnonzero(char_scripts)
    words_with_letters = np.flatnonzero(row_sums(char_scripts, bounds))
    word_scripts = np.zeros(len(words.vocabulary), np.int64)
    word_scripts[words_with_letters] = char_scripts[
        letter_indices[np.searchsorted(letter_indices, bounds[words_with_letters])]
    ]

    flat_indices = (
        bounds_to_row_indices(words.bounds) * len(script_names)
        + word_scripts[words.codes]
    )
    script_counts = np.bincount(
        flat_indices, minlength=len(words.counts) * len(script_names)
    ).reshape(-1, len(script_names))
    script_counts[:, 0] = 0
    return pa.array(script_names).take(script_counts.argmax(axis=1))


def _get_script(char: str) -> str:
    return unicodedata.name(char, "OTHER").split()[0] if char.isalpha() else "NONE"


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    # Salt each word hash with its row index so that n-grams from different texts do not match.
    salted_hashes = splitmix64(
        (bounds_to_row_indices(words.bounds) + 1 << 32 | words.codes).astype(np.uint64)
    )
    starts, lengths, _ = get_sliding_windows(words.bounds, REPEAT_WIDTH)
    ngram_hashes = hash_windows(salted_hashes, starts, lengths)
    sort_order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[sort_order]) == 0)
    repeat_starts = starts[
        sort_order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WIDTH):
        is_repeated[repeat_starts + offset] = True
    return row_sums(is_repeated, words.bounds)
