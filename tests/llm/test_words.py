"""Tests that word splitting, batching and per-word tokenization match reference implementations."""

from __future__ import annotations

import pickle
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import vocabularies
from starmart.llm.batches import chunks, group_batches_by_key
from starmart.llm.vocabularies import Vocabulary, WordTokenCache
from starmart.llm.words import ASCII_NON_ALPHANUMERICS, split_words
from tests.llm.support import EDGE_CASE_TEXTS


def split_into_rows(values, offsets):
    return [list(row) for row in np.split(values, offsets[1:-1])]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aZ9 \t\n\x0b-_É "), min_size=1), st.booleans())
def test_split_words_matches_regex(texts, whitespace_only):
    pattern = (
        rb"[^\x20\x09-\x0D]+"
        if whitespace_only
        else rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    )
    separator_args = () if whitespace_only else (ASCII_NON_ALPHANUMERICS,)
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], *separator_args, fold=True
    )
    decoded_words = np.array(words.spellings(), object)[words.codes]
    assert split_into_rows(decoded_words, words.bounds) == [
        re.findall(pattern, (text or "").encode().lower()) for text in texts
    ]


def test_chunking_and_grouping_preserve_rows_and_order():
    table = pa.table(
        {
            "key": [n // 7 for n in range(50)],
            "text": ["x" * n or None for n in range(50)],
        }
    )
    batches = list(chunks(table.to_batches(9), limit=100))
    assert pa.Table.from_batches(batches) == table and max(map(len, batches)) == 6
    assert [
        len(group) for group in group_batches_by_key(table.to_batches(9), "key")
    ] == [7] * 7 + [1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_texts_matches_reference_tokenizer(name):
    vocabulary = Vocabulary.load(name)
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    encoder = vocabulary.encoder()
    for texts in (
        EDGE_CASE_TEXTS[:6],
        EDGE_CASE_TEXTS,
        [None],
        ["Word " * 700 + "x" * 3000],
    ):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (
            split_into_rows(*encoder.encode_texts(pa.array(texts, pa.string())))
            == expected
        )


def test_encode_words_matches_sentencepiece_on_single_spaced_text():
    vocabulary = Vocabulary.load("piece_bpe_32k.model")
    text = "The 3 cafés, 𐍈 and 漢字."
    expected = sentencepiece.SentencePieceProcessor(
        model_proto=vocabulary.content
    ).encode(text)
    assert split_into_rows(
        *vocabulary.encoder().encode_words(split_words(pa.array([text])))
    ) == [expected]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"]
)
def test_only_rare_characters_fall_back_to_bytes(name):
    encoder = Vocabulary.load(name).encoder()
    ids, offsets = encoder.encode_texts(pa.array(["plain words", "𐍈𐍈𐍈"]))
    ascii_fallback_mask, rare_fallback_mask = split_into_rows(
        encoder.fallback_ids()[ids], offsets
    )
    assert not any(ascii_fallback_mask) and np.mean(rare_fallback_mask) > 0.9


@pytest.fixture(scope="module")
def word_ends():
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    return Tokenizer.from_buffer(vocabulary.content), vocabulary.encoder()


TEXT_FRAGMENTS = [
    *"aZsßÉÿ×Σİ9 \n\xa0\u0301\x01.,;:!?)\"'<|",
    "'re",
    "<|endoftext|>",
    "</w>",
]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_stem_splitting_and_word_caching_preserve_token_ids(word_ends, texts):
    tokenizer, encoder = word_ends
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        split_into_rows(*encoder.encode_texts(pa.array(texts, pa.string()))) == expected
    )


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHE_BYTES", 50)
    cache_misses = []
    cache = WordTokenCache(
        lambda uncached: cache_misses.extend(uncached.to_pylist())
        or uncached.cast(pa.binary())
    )
    for words in ([b"a", b"b"], [b"c" * 20, b"a"], [b"a"]):
        assert cache.ids_of(pa.array(words, pa.large_binary())).to_pylist() == words
    assert cache_misses == [b"a", b"b", b"c" * 20, b"a"]


def test_tiktoken_words_are_encoded_independently():
    for text in ("It's 3.14, café 😀 ok", "odd\xa0 \xa0space"):
        encoder = Vocabulary.load("byte_bpe_50k.tiktoken").encoder()
        expected_ids, _ = encoder.encode_texts(
            pa.array([f" {word}" for word in text.split(" ")])
        )
        assert (
            encoder.encode_words(split_words(pa.array([text])))[0].tolist()
            == expected_ids.tolist()
        )


def test_broadcast_vocabulary_loads_once_and_does_not_require_starmart_on_workers(
    spark, monkeypatch
):
    payloads = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    get_encoder = Vocabulary.load("piece_bpe_32k.model").broadcast(spark)
    assert get_encoder() is get_encoder()
    assert b"starmart" not in payloads[0]
