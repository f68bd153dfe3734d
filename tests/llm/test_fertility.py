"""Tests for base counts against brute force and for quality bands on synthetic corrupted text."""

from __future__ import annotations

import base64
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import jobs
from starmart.llm.fertility import fit_bands, apply_quality_rules, compute_metrics
from starmart.llm.tables import read_table
from starmart.llm.text_statistics import compute_base_counts, detect_dominant_scripts
from starmart.llm.vocabularies import Vocabulary
from starmart.llm.words import split_words
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, collect_by_id, generate_text

TEXT_FRAGMENTS = ["a ", "a b c ", "é#", "\n", "\r\n", " ", "x x x x x ", "<|>"]


@pytest.fixture(scope="module")
def pieces():
    return [Vocabulary.load("piece_bpe_32k.model")]


def plain_counts(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map(
    "".join
) | st.sampled_from(EDGE_CASE_TEXTS)


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_base_counts_match_brute_force(texts):
    array = pa.array(texts, pa.string())
    assert list(zip(*compute_base_counts(array, split_words(array)).values())) == list(
        map(plain_counts, texts)
    )


def test_detects_dominant_script_by_word_count():
    words = split_words(
        pa.array(["one 2 (два) три", "漢字 12", "12 !", None, "b я", "b"])
    )
    assert detect_dominant_scripts(words).to_pylist() == [
        "CYRILLIC",
        "CJK",
        "NONE",
        "NONE",
        "CYRILLIC",
        "LATIN",
    ]


def test_metrics_match_hand_computed_values(table, pieces):
    rows = [(1, "the the cat cat"), (2, "𐍈"), (None, None)]
    metrics = collect_by_id(compute_metrics(table(DOCS_SCHEMA, rows), pieces))
    assert metrics[1][-3:] == (3.0, 0.0, 0.5)
    assert metrics[2][-3:] == (0.2, 0.8, 1.0)
    assert metrics[None][-8:] == (0, 0, 0, 0, 0, None, None, None)


def test_fits_bands_per_language_and_script(table, pieces):
    rng = random.Random(7)
    to_gothic = str.maketrans(
        "abcdefghijklmnopqrstuvwxyz", "".join(map(chr, range(0x10330, 0x1034A)))
    )
    clean_rows = [
        (generate_text(rng, rng.randint(15, 400), lang), lang)
        for lang in ("aa", "cc") * 40
    ]
    clean_rows += [
        (generate_text(rng, 100).translate(to_gothic), None) for _ in range(20)
    ]
    clean_rows += [
        (generate_text(rng, 100), "rare"),
        (generate_text(rng, 40_000), "aa"),
    ]
    # Deliberately corrupted synthetic texts. Duplicates of the first make up most "aa" rows.
    corrupted_texts = {
        " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(90)
        ): "chars_per_token",
        generate_text(rng, 90).replace("e", "𐌴"): "byte_fallback_share",
        " ".join(
            f"the the the {word}" for word in generate_text(rng, 40).split()
        ): "token_entropy",
    }
    rows = [
        *clean_rows,
        *(
            (text, "aa")
            for text in [
                *corrupted_texts,
                *[next(iter(corrupted_texts))] * 100,
                *EDGE_CASE_TEXTS,
            ]
        ),
    ]
    docs_df = table(
        f"{DOCS_SCHEMA}, lang string, kept int",
        [(doc_id, *row, 0) for doc_id, row in enumerate(rows)],
    )
    metrics_df = compute_metrics(docs_df, pieces)
    results = collect_by_id(apply_quality_rules(metrics_df, fit_bands(metrics_df)))
    assert [doc_id for doc_id in sorted(results) if results[doc_id].kept] == list(
        range(len(clean_rows))
    )
    for doc_id, reason in enumerate(corrupted_texts.values(), len(clean_rows)):
        assert reason in results[doc_id].out_of_band


def test_empty_input_returns_no_rows(table, pieces):
    metrics_df = compute_metrics(table(DOCS_SCHEMA, []), pieces)
    assert apply_quality_rules(metrics_df, fit_bands(metrics_df)).collect() == []


def test_job_agrees_with_quality_labels(spark, medium_dir):
    results = collect_by_id(jobs.document_quality(spark, medium_dir))
    for doc in read_table(spark, medium_dir, "documents").collect():
        counts = plain_counts(doc.text)
        assert results[doc.doc_id][1:7] == (
            *counts,
            counts[0] < 10 or 5 * counts[4] > counts[0],
        )
    labels = read_table(spark, medium_dir, "labels").collect()
    high_quality_rows = [results[label.doc_id] for label in labels if label.quality]
    assert (
        np.mean([row.kept for row in high_quality_rows if not row.base_failed]) > 0.98
    )
    assert (
        np.mean([results[label.doc_id].kept for label in labels if not label.quality])
        < 0.4
    )
