"""Tests for line deduplication against hand-computed rows, brute force and its SQL definition."""

from __future__ import annotations

import random
import re

from starmart.llm import jobs, line_dedup
from starmart.llm.line_dedup import apply_bitmaps, keep_bitmaps
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_definition,
    collect_by_id,
)
from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def test_keeps_duplicate_line_only_in_document_with_lowest_id(table):
    docs_df = table(
        DOCS_SCHEMA,
        [
            (7, "own line of seven\n\tSHARED LINE one \r\nshort\nÉcole primaire"),
            (3, "shared line one\nshort\nshared line one\nécole primaire"),
            (9, "Shared line one\nshared line ONE"),
        ],
    )
    bitmaps_df = keep_bitmaps(docs_df)
    assert collect_sorted_rows(bitmaps_df) == [
        (3, 4, 0, [(0, 4)]),
        (7, 4, 1, [(0, 1), (2, 2)]),
        (9, 2, 2, []),
    ]
    texts = dict(apply_bitmaps(docs_df, bitmaps_df).collect())
    assert (texts[7], texts[9]) == ("own line of seven\nshort\nÉcole primaire", "")


def test_skewed_lines_and_long_and_edge_case_texts_match_brute_force(spark, table):
    rng = random.Random(1)
    line_pool = ["a line that most have"] * 20 + [
        f"{n} Line ééé"[: 8 + n % 4] for n in range(40)
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(300)
    ] + EDGE_CASE_TEXTS * 2
    texts.append(
        "\n".join(
            f"the line number {n}" if n % 2 else line_pool[0] for n in range(60_000)
        )
    )
    first_doc_by_line, expected = {}, {}
    for doc_id, text in enumerate(texts):
        keyed_lines = [
            (line.encode().strip().lower().decode(), line)
            for line in (text or "").split("\n")
        ]
        retained_lines = [
            line
            for key, line in keyed_lines
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id
        ]
        expected[doc_id] = text and "\n".join(retained_lines)
    with settings(spark, NO_BROADCAST | NO_COALESCING):
        docs_df = table(DOCS_SCHEMA, enumerate(texts))
        assert dict(apply_bitmaps(docs_df, keep_bitmaps(docs_df)).collect()) == expected


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(table):
    line = "the very same line"
    docs_df = table(
        "keep string, text string, position int, doc_id long, `a.b` int",
        [
            ("k", line, 5, 1, 0),
            ("k", line, 5, 1, 0),
            ("k", line, 5, 2, 0),
            ("k", line, 5, None, 0),
        ],
    )
    bitmaps_df = keep_bitmaps(docs_df)
    assert {
        doc_id: row.n_dropped for doc_id, row in collect_by_id(bitmaps_df).items()
    } == {1: 0, 2: 1}
    deduplicated_df = apply_bitmaps(docs_df, bitmaps_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[1] for row in collect_sorted_rows(deduplicated_df)] == [
        "",
        line,
        line,
        line,
    ]


def test_empty_input_returns_no_bitmaps(table):
    assert keep_bitmaps(table(DOCS_SCHEMA, [])).collect() == []


def test_plan_range_partitions_hashes_and_has_no_python_udfs(table, monkeypatch):
    plans = []
    original_stored = line_dedup.stored
    monkeypatch.setattr(
        line_dedup,
        "stored",
        lambda df, step: plans.append(get_physical_plan(df))
        or original_stored(df, step),
    )
    docs_df = table(DOCS_SCHEMA, [(1, "a line long enough")]).repartition(2)
    plans.append(get_physical_plan(apply_bitmaps(docs_df, keep_bitmaps(docs_df))))
    assert plans[1].count("rangepartitioning") == 2 and "text" not in plans[1]
    assert not re.search("Python|Pandas|Arrow", "".join(plans))


def test_job_matches_sql_definition(spark, medium_dir):
    result_df = jobs.deduplicated_lines(spark, medium_dir)
    assert_matches_definition(result_df, medium_dir, "deduplicated_lines")


def test_case_folding_is_ascii_only(table):
    chars = [
        chr(code_point) for code_point in (*range(0x80, 0x800), *range(0x2000, 0x2200))
    ]
    texts = [f"a long line {char}." for char in chars] + ["A LONG LINE é."]
    bitmaps_df = keep_bitmaps(table(DOCS_SCHEMA, enumerate(texts)))
    assert [row.doc_id for row in bitmaps_df.where("n_dropped > 0").collect()] == [
        len(chars)
    ]
