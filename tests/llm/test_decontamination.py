"""Tests for the FM-index and benchmark decontamination against brute-force references."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starmart.llm import decontamination, jobs
from starmart.llm.batches import bounds_to_row_indices
from starmart.llm.decontamination import (
    find_contaminated_spans,
    is_contaminated,
    remove_spans,
)
from starmart.llm.fm_index import FMIndex, build_suffix_array
from starmart.llm.words import split_words, get_sliding_windows
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_definition,
    collect_by_id,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 2, 70_000]), max_size=150),
    st.lists(st.integers(0, 3), min_size=1),
)
def test_fm_index_finds_all_occurrences(text, pattern):
    terminated = [*text, 0]
    assert list(build_suffix_array(np.array(terminated))) == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FMIndex(np.array(text, int), sample_rate=5)
    (first_row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 900, "block_bytes": 700}])
def test_spans_match_brute_force_across_shard_and_block_sizes(table, sizes):
    rng = random.Random(5)
    passage = generate_text(rng, 60).split()
    items = [
        " ".join(passage[pos : pos + size])
        for pos, size in [(0, 30), (20, 30), (0, 13), (52, 4)]
    ]
    items = [
        *enumerate([*items, *EDGE_CASE_TEXTS, "la " * 20, generate_text(rng, 90)], 5),
        (5, items[0]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 30_000,
        " ".join(passage[:7]),
        " ".join(passage[7:14]),
    ]
    for _ in range(60):
        pos = rng.randrange(55)
        excerpt = ", ".join(passage[pos : pos + rng.randint(5, 40)]).upper()
        texts.append(
            f"{generate_text(rng, rng.randrange(9))} {excerpt}!\n{generate_text(rng, rng.randrange(300))}"
        )
    ngram_index = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for pos in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[pos : pos + 13]), set()).add(
                str(item_id)
            )

    results = collect_by_id(
        find_contaminated_spans(
            table(DOCS_SCHEMA, enumerate(texts)), table(ITEMS_SCHEMA, items), **sizes
        )
    )
    for doc_id, words in enumerate(map(words_of, texts)):
        windows = [
            (pos, size)
            for size in set(map(len, ngram_index))
            for pos in range(len(words) - size + 1)
        ]
        windows = [
            (pos, size)
            for pos, size in windows
            if tuple(words[pos : pos + size]) in ngram_index
        ]
        matched_positions = sorted(
            {pos + offset for pos, size in windows for offset in range(size)}
        )
        row = results[doc_id]
        assert (row.n_words, row.n_hit) == (len(words), len(matched_positions))
        assert [
            pos for span in row.spans for pos in range(span.first_word, span.end_word)
        ] == matched_positions
        assert all(a.end_word < b.first_word for a, b in zip(row.spans, row.spans[1:]))
        assert row.item_ids == sorted(
            {i for pos, n in windows for i in ngram_index[tuple(words[pos : pos + n])]}
        )


def test_removes_spans_and_flags_contamination_at_five_percent(table):
    texts = [
        "é: Red, FOX é red fox red fox.",
        "red fox" + " x" * 38,
        "red fox" + " x" * 39,
        None,
    ]
    docs_df = table(
        f"{DOCS_SCHEMA}, spans int",
        [(doc_id, text, 0) for doc_id, text in enumerate(texts)] * 2,
    )
    spans_df = find_contaminated_spans(
        docs_df, table(ITEMS_SCHEMA, [(None, "red fox")])
    ).join(docs_df.drop("spans"), "doc_id")
    cleaned_text = remove_spans(col("text"), col("spans"))
    rows = collect_by_id(
        spans_df.select(
            "doc_id", is_contaminated(), "item_ids", cleaned_text
        ).distinct()
    )
    assert [rows[doc_id][1:3] for doc_id in range(4)] == [
        (True, []),
        (True, []),
        (False, []),
        (False, []),
    ]
    assert (rows[0][3], rows[3][3]) == ("é:  é .", None)


def test_memory_is_bounded_when_all_items_share_long_prompt():
    prompt = " ".join(f"w{n}" for n in range(100))
    items = split_words(pa.array([f"{prompt} question{n}" for n in range(1000)]))
    docs = split_words(pa.array([f"page{n} {prompt}" for n in range(200)]))
    starts, lengths, bounds = get_sliding_windows(items.bounds, 13)
    tracemalloc.start()
    try:
        _, matches = decontamination._search_shard(
            docs, items, starts, lengths, bounds_to_row_indices(bounds)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(matches, np.indices((200, 1000)).reshape(2, -1))
    assert peak_bytes < 50 << 20


def test_handles_empty_inputs_and_null_ids(table):
    docs_df = table(DOCS_SCHEMA, [(1, "some words"), (None, "some words")])
    assert [
        tuple(row)
        for row in find_contaminated_spans(docs_df, table(ITEMS_SCHEMA, [])).collect()
    ] == [(1, 2, [], [], 0)]
    assert (
        find_contaminated_spans(
            table(DOCS_SCHEMA, []), table(ITEMS_SCHEMA, [(1, "some")])
        ).collect()
        == []
    )


def test_job_matches_sql_definition(spark, small_dir):
    assert_matches_definition(
        jobs.benchmark_overlap(spark, small_dir), small_dir, "benchmark_overlap"
    )
