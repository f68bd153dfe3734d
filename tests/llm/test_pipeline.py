"""Tests that each corpus pipeline stage removes exactly the test documents that target it."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from starmart.llm.tables import deduplicate_by_id, stored
from tests.llm.support import DOCS_SCHEMA, collect_by_id, generate_text
from tests.support import collect_sorted_rows

SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, keep string, component_id int"
)


@pytest.fixture
def passage(table, tmp_path):
    text = generate_text(random.Random(1), 40)
    table("item_id long, text string", [(1, text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return text


def test_each_stage_removes_expected_documents(spark, table, tmp_path, passage):
    rng = random.Random(2)
    texts = {doc_id: generate_text(rng, 200) for doc_id in range(60)} | {
        60: generate_text(rng, 20_000)
    }
    texts |= {
        100: None,
        101: "",
        102: "это совсем другой язык " * 10,
        103: f"{texts[0]}\n \n",
        104: f"{texts[1]}\n{(unique_text := generate_text(rng, 50))}",
        105: f"{texts[2]} the end",
        106: f"{generate_text(rng, 100)} {passage}",
        107: f"{generate_text(rng, 2000)} {passage}",
    }
    rows = [
        (doc_id, t, "aa" if doc_id < 60 else None, len(t or ""), "k", 7)
        for doc_id, t in texts.items()
    ]
    docs_df = table(SCHEMA, [*rows, rows[5], (None, *rows[6][1:])])
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids[name] = {row[0] for row in docs_df.collect()} - {
            row[0] for row in filtered_df.collect()
        }
        docs_df = filtered_df
    assert removed_ids == {
        "language_id": {100, 101, 102},
        "line_dedup": {None, 103},
        "jaccard_join": {105},
        "decontamination": {106},
    }
    modified_docs = {
        doc_id: row
        for doc_id, row in collect_by_id(docs_df).items()
        if tuple(row) not in rows
    }
    assert modified_docs == {104: (104, unique_text, None, len(unique_text), "k", 7)}
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == collect_by_id(docs_df).keys()


def test_unlabeled_corpus_drops_only_texts_without_letters(spark, table, tmp_path):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None)]
    docs_df = table("doc_id long, text string, lang string", rows)
    assert (
        collect_sorted_rows(
            corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))
        )
        == rows[:1]
    )


def test_empty_corpus_produces_no_sequences(spark, table, tmp_path, passage):
    table(SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_resumes_after_completed_stages_unless_input_changed(
    spark, table, tmp_path, passage, monkeypatch
):
    started_stages = []

    def make_stage(name):
        def append_name(spark, docs_df, data_dir):
            started_stages.append(name)
            suffix = (
                "raise_error('made-up outage')"
                if started_stages == ["a", "b"]
                else repr(name)
            )
            return docs_df.selectExpr("doc_id", f"concat(text, {suffix}) AS text")

        return name, append_name

    def run_pipeline(*new_rows):
        if new_rows:
            table(DOCS_SCHEMA, new_rows).write.parquet(
                f"{tmp_path}/documents.parquet", mode="append"
            )
        return collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage("a"), make_stage("b")])
    with pytest.raises(Exception, match="made-up outage"):
        run_pipeline((1, "x"))
    assert run_pipeline() == run_pipeline() == [(1, "xab")]
    assert started_stages == ["a", "b", "b"]
    assert run_pipeline((2, "y")) == [(1, "xab"), (2, "yab")]


def test_deduplicates_rows_by_doc_id(table):
    docs_df = table(
        "doc_id long, text string, row int",
        [(1, "a", 9), (1, "b", 1), (1, "b", 2), (2, None, 0)] * 2,
    )
    assert collect_sorted_rows(deduplicate_by_id(docs_df)) == [
        (1, "b", 2),
        (2, None, 0),
    ]
