"""Tests that the CLI runs a job by name and forwards its options."""

from __future__ import annotations

import pytest

from starmart.llm.__main__ import main
from starmart.llm.sharding import SlotMap
from tests.llm.support import DOCS_SCHEMA
from tests.support import collect_sorted_rows


def test_job_writes_result_and_persists_tables(spark, table, tmp_path):
    table(DOCS_SCHEMA, [(1, "é"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    path_args = [
        f"--data={tmp_path}",
        f"--result={tmp_path}/result",
        f"--output-dir={tmp_path}",
    ]
    main(["document_shards", *path_args])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_rows(result_df.select("doc_id", "size")) == [(1, 10), (2, 8)]
    assert SlotMap(spark, f"{tmp_path}/slot_map").versions() == [1]


def test_rejects_option_not_supported_by_job():
    with pytest.raises(SystemExit, match="2"):
        main(["url_verdicts", "--data=corpus", "--tokenizer-dir=vocabularies"])
