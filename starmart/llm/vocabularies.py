"""Encode text with public tokenizer files, once per distinct word rather than per occurrence."""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from starmart.llm.batches import lengths_to_bounds, from_binary_array, to_binary_array
from starmart.llm.words import TokenizedTexts, split_words

CACHE_BYTES = 48 << 20

# Tokenizer call overhead exceeds the cost of encoding one word, so words are batched.
_WORDS_PER_CALL = 256

# The pre-tokenization pattern for byte-level BPE rank files.
_RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin-1 letters, with an optional suffix that starts with punctuation. This matches most words in
# European-language prose.
_PLAIN_WORD = r'^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[.,;:!?)"].*)?$'

Ragged = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file (a few megabytes), so executors do not need the file."""

    kind: str
    content: bytes

    @classmethod
    def load(cls, name: str, tokenizer_dir: str | None = None) -> Vocabulary:
        """Read a `.json`, `.model` or `.tiktoken` file, by default from `$TOKENIZER_DIR`."""
        path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> Encoder:
        """Create an encoder for this tokenizer's file format."""
        encoder_classes = {
            ".json": _JsonEncoder,
            ".model": _SentencePieceEncoder,
            ".tiktoken": _RankEncoder,
        }
        return encoder_classes[self.kind](self.content)

    def broadcast(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the file and return a getter for the per-worker encoder with its word cache."""
        # Broadcast only built-in types, since workers may not have this package installed.
        broadcast_var = spark.sparkContext.broadcast(
            {"file": (self.kind, self.content)}
        )

        def get_worker_encoder() -> Encoder:
            worker_state = broadcast_var.value
            if "encoder" not in worker_state:
                worker_state["encoder"] = Vocabulary(*worker_state["file"]).encoder()
            return worker_state["encoder"]

        return get_worker_encoder


class WordTokenCache:
    """A cache of token IDs by word that is cleared once it exceeds `CACHE_BYTES`."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode
        self._known = self._empty()

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs packed as a byte string. `words` must be distinct."""
        if self._known.nbytes > CACHE_BYTES:
            self._known = self._empty()
        word_indices = pc.index_in(self._known["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        result_indices = np.full(len(words), -1)
        result_indices[hit_indices] = np.arange(len(hit_indices))
        miss_indices = np.flatnonzero(result_indices < 0)
        result_indices[miss_indices] = np.arange(len(hit_indices), len(words))

        uncached_words = words.take(miss_indices)
        ids = [
            *self._known["ids"].filter(word_indices.is_valid()).chunks,
            self._encode(uncached_words),
        ]
        self._known = pa.concat_tables(
            [self._known, pa.table({"word": uncached_words, "ids": ids[-1]})]
        )
        return pa.concat_arrays(ids).take(result_indices)

    @staticmethod
    def _empty() -> pa.Table:
        return pa.schema({"word": pa.large_binary(), "ids": pa.binary()}).empty_table()


class Encoder:
    """Encodes texts as a flat array of uint32 token IDs plus the bounds of each text's IDs."""

    def __init__(self) -> None:
        self._words = WordTokenCache(self._encode_distinct)
        ids, bounds = self._encode(["Two  words,\n\tor 3", "Two", "words,", "or", "3"])
        self._drops_white_space = np.array_equal(ids[: bounds[1]], ids[bounds[1] :])

    def encode_texts(self, texts: pa.Array) -> Ragged:
        """Return the same IDs as tokenizing each text in full. Null texts produce no tokens."""
        if self._drops_white_space:
            return self.encode_words(split_words(texts))
        return self._encode(_decode_utf8(texts))

    def encode_words(self, words: TokenizedTexts) -> Ragged:
        """Return each text's token IDs, encoding every word as if preceded by a single space."""
        encoded = self._words.ids_of(words.vocabulary).cast(pa.large_binary())
        ids, bounds = from_binary_array(encoded.take(words.codes), "<u4")
        return ids, bounds[words.bounds]

    def fallback_ids(self) -> np.ndarray:
        """Return a mask of the byte-fallback IDs, used for characters that have no token."""
        raise NotImplementedError

    def _encode(self, texts: list[str]) -> Ragged:
        raise NotImplementedError

    def _encode_each(self, words: list[str]) -> Ragged:
        return self._encode([f" {word}" for word in words])

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        return _encode_in_batches(self._encode_each, words)


class _JsonEncoder(Encoder):
    _DIVIDER = "\x01"

    def __init__(self, content: bytes) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__()
        self._divider, _ = self._encode([self._DIVIDER])
        self._stems = None
        if getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._try_stems()

    def fallback_ids(self) -> np.ndarray:
        ids = [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        return np.array(["�" in text for text in self._tokenizer.decode_batch(ids)])

    def _encode(self, texts: list[str]) -> Ragged:
        return _to_ragged_array([_encode_text(self._tokenizer, text) for text in texts])

    def _encode_each(self, words: list[str]) -> Ragged:
        """Encode the words in a single call if their IDs can be split on a delimiter token."""
        if self._drops_white_space and len(self._divider) == 1:
            ids, _ = self._encode([f" {self._DIVIDER} ".join([*words, ""])])
            ends = np.flatnonzero(ids == self._divider)
            if len(ends) == len(words):
                return ids[ids != self._divider], np.append(
                    0, ends - np.arange(len(ends))
                )
        return super()._encode_each(words)

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Encode a shared stem, as in `Word` and `word,`, only once when that gives the same IDs."""
        if self._stems is None:
            return super()._encode_distinct(words)
        stems, suffixes = pc.extract_regex(
            words.view(pa.large_string()), _PLAIN_WORD
        ).flatten()
        stems = pc.utf8_lower(stems).fill_null("").cast(words.type).dictionary_encode()
        suffixes = pc.coalesce(suffixes.cast(words.type), words).dictionary_encode()
        return pc.binary_join_element_wise(
            self._stems.ids_of(stems.dictionary).take(stems.indices),
            super()._encode_distinct(suffixes.dictionary).take(suffixes.indices),
            b"",
        )

    def _try_stems(self) -> None:
        """Skip the normalizer and split pattern for lowercase stems if a sample gives the same IDs."""
        model = self._tokenizer.model
        pre_tokenizers = tokenizers.pre_tokenizers
        stem_tokenizer = tokenizers.Tokenizer(model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        stem_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        tokens = map(stem_tokenizer.id_to_token, range(stem_tokenizer.get_vocab_size()))
        is_word_end = np.array(
            [token.endswith(model.end_of_word_suffix) for token in tokens]
        )

        def encode_stems(stems: list[str]) -> Ragged:
            ids = np.array(_encode_text(stem_tokenizer, " ".join(stems)), "<u4")
            bounds = np.append(0, np.flatnonzero(is_word_end[ids]) + 1)
            return ids, bounds[lengths_to_bounds(list(map(bool, stems)))]

        sample = "Plain ÉtÉs, größer?! it's x;y (z) 3.14 no:1 so\"... end)"
        sample = pa.array(sample.split(), pa.large_binary())
        expected = self._encode_distinct(sample)
        self._stems = WordTokenCache(
            functools.partial(_encode_in_batches, encode_stems)
        )
        if self._encode_distinct(sample) != expected:
            self._stems = None


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        super().__init__()

    def fallback_ids(self) -> np.ndarray:
        return np.array(self._model.is_byte(list(range(self._model.get_piece_size()))))

    def _encode(self, texts: list[str]) -> Ragged:
        return _to_ragged_array(self._model.encode(texts, num_threads=1))

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Encode words without a leading space, since SentencePiece adds one itself."""
        return to_binary_array(*self._encode(_decode_utf8(words)))


class _RankEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        rank_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(rank_to_token.get, range(self._encoding.n_vocab)), pa.binary()
        )
        self._token_bytes = np.diff(from_binary_array(self._tokens)[1])
        super().__init__()

    def fallback_ids(self) -> np.ndarray:
        return np.array(["�" in text for text in _decode_utf8(self._tokens)])

    def _encode(self, texts: list[str]) -> Ragged:
        return _to_ragged_array(list(map(self._encoding.encode_ordinary, texts)))

    def _encode_each(self, words: list[str]) -> Ragged:
        """Encode the words in one call, unless non-ASCII whitespace could let a token span words."""
        text = " ".join(["", *words])
        if text.split() != words:
            return super()._encode_each(words)
        ids, _ = self._encode([text])
        word_bounds = lengths_to_bounds([len(word.encode()) + 1 for word in words])
        return ids, np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), word_bounds
        )


def _encode_text(tokenizer: tokenizers.Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_in_batches(
    encode: Callable[[list[str]], Ragged], words: pa.Array
) -> pa.Array:
    texts = _decode_utf8(words)
    batches = (
        texts[start : start + _WORDS_PER_CALL]
        for start in range(0, len(texts), _WORDS_PER_CALL)
    )
    encoded = [to_binary_array(*encode(batch)) for batch in batches]
    return pa.chunked_array(encoded, pa.binary()).combine_chunks()


def _decode_utf8(strings: pa.Array) -> list[str]:
    """Decode values as UTF-8, treating nulls as empty strings and replacing invalid bytes."""
    raw_values = (
        strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [value.decode(errors="replace") for value in raw_values]


def _to_ragged_array(rows: list[list[int]]) -> Ragged:
    bounds = lengths_to_bounds(np.fromiter(map(len, rows), np.int64, len(rows)))
    return np.fromiter(itertools.chain.from_iterable(rows), "<u4", bounds[-1]), bounds
