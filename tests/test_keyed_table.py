"""Test upserts into Parquet-backed tables, using a dict as the reference model."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from starmart.sources import folders, keyed_table
from starmart.sources.keyed_table import KeyedTable
from tests.support import sort_rows, collect_sorted_rows

SCHEMA = "k int, v int"


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], compact_after=3)


def test_commits_match_dict_semantics_across_compactions(table, stored):
    rng, keys, expected = Random(1), [None, *range(7)], {}
    assert collect_sorted_rows(stored.read()) == []
    for version in range(8):
        deletes, upserts = rng.sample(keys, 2), dict.fromkeys(
            rng.sample(keys, 3), version
        )
        stored.commit(table(SCHEMA, upserts.items()), table("k int", zip(deletes)))
        expected = {k: v for k, v in expected.items() if k not in deletes} | upserts
        assert collect_sorted_rows(stored.read()) == sort_rows(expected.items())
    assert stored.superseded()
    active_files = stored.read().inputFiles()
    assert not any(
        version_dir in file
        for version_dir in stored.superseded()
        for file in active_files
    )


def test_large_snapshot_is_not_rewritten_for_small_changes(table, stored):
    stored.replace(table(SCHEMA, enumerate(range(50_000))))
    for key in range(3):
        stored.commit(table(SCHEMA, [(key, -1)]))
    assert stored.superseded() == []
    assert collect_sorted_rows(stored.read().filter(col("k") < 4)) == [
        (0, -1),
        (1, -1),
        (2, -1),
        (3, 3),
    ]


def test_version_is_committed_only_once(table, stored):
    assert stored.commit(table(SCHEMA, [(1, 1)]), version=0)
    assert not stored.commit(table(SCHEMA, [(1, 2)]), version=0)
    assert collect_sorted_rows(stored.read()) == [(1, 1)]


def test_read_ignores_uncommitted_files(table, stored, monkeypatch):
    stored.replace(table(SCHEMA, [(1, 1)]))
    with monkeypatch.context() as patch:
        patch.setattr(folders, "put_marker", lambda *_: None)
        stored.commit(table(SCHEMA, [(1, 2), (2, 2)]))
    assert collect_sorted_rows(stored.read()) == [(1, 1)]
    stored.commit(table(SCHEMA, [(3, 3)]))
    assert collect_sorted_rows(stored.read()) == [(1, 1), (3, 3)]


def test_reads_can_be_filtered_by_key(table, stored):
    stored.replace(table(SCHEMA, [(None, 0), (1, 0), (2, 0)]))
    stored.commit(table(SCHEMA, [(1, 1), (3, 1)]))
    assert collect_sorted_rows(stored.read(among=table("k int", zip([None, 1])))) == [
        (None, 0),
        (1, 1),
    ]
    assert collect_sorted_rows(stored.written_in(1)) == [(1, 1), (3, 1)]


def test_single_key_read_prunes_other_buckets(table, stored, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 20_000)
    stored.replace(table(SCHEMA, enumerate(range(50_000))), next_id=7)
    stored.commit(
        table(SCHEMA, [(key, -key) for key in range(0, 50_000, 5)]), next_id=9
    )
    assert stored.next_id() == 9 and len(stored.read().inputFiles()) > 32
    for key, value in ((14, 14), (15, -15)):
        result_df = stored.read(among=table("k bigint", [(key,)]))
        assert (
            collect_sorted_rows(result_df) == [(key, value)]
            and len(result_df.inputFiles()) == 2
        )


def test_writer_deletes_only_its_own_superseded_versions(
    spark, table, stored, tmp_path
):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["k"]).replace(table(SCHEMA, [(0, 0)]))
    for version in range(1, 10):
        stored.commit(table(SCHEMA, [(1, version)]))
    assert sorted({int(path.name[:12]) for path in tmp_path.glob("0*")}) == [
        0,
        6,
        7,
        8,
        9,
    ]
    assert collect_sorted_rows(stored.read()) == [(0, 0), (1, 9)]
