"""Tests that the Jaccard join finds the same pairs and groups as an all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import jobs, voronoi
from starmart.llm.jaccard_join import find_near_duplicate_groups, find_similar_pairs
from starmart.llm.tables import read_table
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, collect_by_id, generate_text
from tests.support import NO_BROADCAST, collect_sorted_rows, settings


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(sets):
    pairs = itertools.combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]


def label_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def expected_groups(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    labels = label_components(sets, brute_force_similar_pairs(sets))
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sorted(sets)]


@pytest.fixture(scope="module")
def corpus():
    """Build borderline, chained and exact duplicates, texts sharing a passage, and edge cases."""
    rng = random.Random(4)
    base_words = generate_text(rng, 120).split()
    chain_words = [f"w{n}" for n in range(400)]
    passage = generate_text(rng, 50)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "a b c d",
        "a b c d e",
        *[" ".join(base_words)] * 40,
    ]
    for _ in range(150):
        edited_words = list(base_words)
        for pos in rng.sample(range(0, 120, 6), rng.randint(1, 5)):
            edited_words[pos] = rng.choice("xy")
        texts.append(" ".join(edited_words))
    texts += [
        " ".join(chain_words[pos : pos + 94]) for pos in (*range(0, 200, 10), 201)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randrange(40))}" for _ in range(40)]
    texts += [long_text := generate_text(rng, 20_000), long_text + " and a little more"]
    rng.shuffle(texts)
    return dict(enumerate(texts, -50))


@pytest.mark.parametrize("region_load", [voronoi.MAX_REGION_LOAD, 12_000])
def test_groups_match_brute_force(spark, table, corpus, region_load):
    rows = [
        (*row, "clash") for row in [*corpus.items(), (3, corpus[3]), (None, corpus[3])]
    ]
    with settings(spark, NO_BROADCAST):
        docs_df = table(f"{DOCS_SCHEMA}, shingles string", rows)
        assert collect_sorted_rows(
            find_near_duplicate_groups(docs_df, region_load=region_load)
        ) == expected_groups(corpus)


def test_finds_all_similar_pairs_between_distinct_shingle_sets(table, corpus):
    membership_df, pairs_df = find_similar_pairs(
        table(DOCS_SCHEMA, corpus.items()), region_load=20_000
    )
    representatives = {}
    expected = {
        doc_id: representatives.setdefault(shingles(text) or doc_id, doc_id)
        for doc_id, text in corpus.items()
    }
    assert {
        doc_id: row.representative
        for doc_id, row in collect_by_id(membership_df).items()
    } == expected
    assert collect_sorted_rows(pairs_df) == brute_force_similar_pairs(
        {doc_id: shingles(corpus[doc_id]) for doc_id in representatives.values()}
    )


def test_counts_similar_pairs_per_document(table, corpus):
    pairs = brute_force_similar_pairs(
        {doc_id: shingles(text) for doc_id, text in corpus.items()}
    )
    expected = Counter(itertools.chain.from_iterable(pairs))
    counts_df = (
        find_similar_pairs(table(DOCS_SCHEMA, corpus.items()))
        .link_counts()
        .select("doc_id", "n_links")
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, expected[doc_id]) for doc_id in sorted(corpus)
    ]


def test_pivots_partition_clustered_region_without_losing_pairs(table, monkeypatch):
    rng = random.Random(6)
    starts = [1000 * rng.randrange(12) + rng.randrange(12) for _ in range(400)]
    sets = {
        doc_id: frozenset(range(start, start + 30))
        for doc_id, start in enumerate(starts)
    }
    members_df = table(
        "region long, doc_id long, shingles array<long>, centrality double",
        [(0, doc_id, sorted(values), 1.0) for doc_id, values in sets.items()],
    )
    steps, original_stored = [], voronoi.stored
    monkeypatch.setattr(
        voronoi,
        "stored",
        lambda df, step: steps.append(step) or original_stored(df, step),
    )
    pairs_df = voronoi.join_regions(
        members_df, voronoi.SimilarityJoinConfig(80, True, region_load=25_000)
    )
    assert collect_sorted_rows(pairs_df.distinct()) == brute_force_similar_pairs(sets)
    assert steps.count("cells") >= 2


def test_replicates_sets_only_to_earlier_cells_within_window():
    distances = np.array([[0.5, 0.2, 0.3], [0.7, 0.2, 0.2], [1.0, 1.0, 1.0]])
    assert voronoi.assign_voronoi_cells(distances, 0.4).tolist() == [
        [1, 1, 0],
        [0, 1, 0],
        [1, 0, 0],
    ]


def test_empty_input_returns_no_groups(table):
    assert find_near_duplicate_groups(table(DOCS_SCHEMA, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(
        jobs.near_duplicates(spark, small_dir)
    ) == expected_groups(texts)
