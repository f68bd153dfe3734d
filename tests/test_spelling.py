"""Test matching at edit distance one and connected components, using synthetic names."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, pairwise, product
from random import Random

from starmart.analytics.spelling import find_near_matches
from starmart.operators import joins
from starmart.operators.components import connected_components
from starmart.operators.edits import generate_edit_patterns
from tests.support import get_final_plan, collect_sorted_rows


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:index] + b[index + 1 :] == a for index in range(len(b)))


def find_pairs_sharing_pattern(table, texts: list[str]) -> set[tuple[int, int]]:
    ids_by_pattern = defaultdict(list)
    df = table("id bigint, text string", enumerate(texts))
    for row_id, *pattern in generate_edit_patterns(df, "text", "id").collect():
        ids_by_pattern[tuple(pattern)].append(row_id)
    return {
        pair for ids in ids_by_pattern.values() for pair in combinations(sorted(ids), 2)
    }


def test_short_strings_share_a_pattern_iff_edit_distance_is_one(table):
    alphabet = "a^\n\u0301\U0001d4b6"
    texts = [
        "".join(chars) for size in range(5) for chars in product(alphabet, repeat=size)
    ]
    expected = {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
        if is_one_edit_apart(a, b)
    }
    assert find_pairs_sharing_pattern(table, texts) == expected


def test_long_strings_are_compared_without_truncation(table):
    stem = "ab" * 5000
    texts = [stem + "xy", stem + "xz", stem + "yx", "b" + stem + "xy"]
    assert find_pairs_sharing_pattern(table, texts) == {(0, 1), (0, 3)}


def test_connected_components_handle_long_chains_and_large_star_graphs(table):
    nodes = Random(1).sample(range(-(10**12), 10**12), 500)
    chain = nodes[:300]
    star = nodes[300:498]
    pair = nodes[498:]
    edges = [*pairwise(chain), *[(star[0], leaf) for leaf in star], *[tuple(pair)] * 2]
    members = defaultdict(list)
    for node, component in connected_components(
        table("a bigint, b bigint", edges)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, (chain, star, pair))
    )


def test_near_matches_do_not_broadcast_above_size_limit(table, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    storms = table("storm_name string", [("anna",), ("anna",), ("bo",), (None,)])
    birth_rows = [("ana", 5), ("ana", 6), ("anna", 7), ("ob", 8), ("jo", 9)]
    matches = find_near_matches(
        storms, table("birth_name string, births bigint", birth_rows)
    )
    assert "BroadcastExchange" not in get_final_plan(matches)
    assert collect_sorted_rows(matches) == [("anna", "ana", 2, 11), ("bo", "jo", 1, 9)]
