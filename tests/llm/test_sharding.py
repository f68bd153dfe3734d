"""Tests that shards are balanced, positions are contiguous and rebalancing moves little data."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from starmart.llm import jobs, sharding
from starmart.llm.sharding import (
    SlotLoads,
    SlotMap,
    place,
    compute_slot_loads,
    write_shards,
)
from starmart.llm.tables import read_table
from tests.llm.support import collect_by_id
from tests.support import (
    NO_COALESCING,
    largest_task_share,
    collect_sorted_rows,
    settings,
)


def assert_contiguous_positions(assignments):
    by_shard = defaultdict(list)
    for shard, position in assignments:
        by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def test_job_produces_24_balanced_shards_with_contiguous_positions(spark, medium_dir):
    assignments = collect_by_id(jobs.document_shards(spark, medium_dir))
    docs = collect_by_id(read_table(spark, medium_dir, "documents"))
    assert {
        doc_id: (row["size"], row.text_crc32) for doc_id, row in assignments.items()
    } == {
        doc_id: (len(doc.text.encode()) + 8, zlib.crc32(doc.text.encode()))
        for doc_id, doc in docs.items()
    }
    assert_contiguous_positions((row.shard, row.slot) for row in assignments.values())
    shard_sizes = np.bincount(
        *zip(*[(row.shard, row["size"]) for row in assignments.values()])
    )
    assert len(shard_sizes) == 24 and shard_sizes.max() < 1.01 * shard_sizes.min()


def test_rebalancing_retains_versions_and_minimizes_data_movement(spark, tmp_path):
    sizes = np.random.default_rng(0).integers(500, 1500, 4096)
    loads = SlotLoads(np.ones(4096, int), sizes)
    slot_map = SlotMap(spark, str(tmp_path))
    initial, unchanged, scaled_up, scaled_down = (
        slot_map.rebalance(loads, num_shards) for num_shards in (24, 24, 25, 20)
    )

    assert slot_map.versions() == [1, 2, 3, 4]
    assert (slot_map.read(1) == initial).all() and (
        slot_map.read() == scaled_down
    ).all()
    assert (unchanged == initial).all()
    assert sizes[scaled_up != initial].sum() < 1.05 * sizes.sum() / 25
    assert sizes[scaled_down != scaled_up].sum() < 1.05 * sizes.sum() / 5
    for slot_to_shard, num_shards in ((scaled_up, 25), (scaled_down, 20)):
        shard_sizes = np.bincount(slot_to_shard, sizes)
        assert len(shard_sizes) == num_shards and np.ptp(shard_sizes) <= sizes.max()
    with pytest.raises(ValueError, match="cannot change"):
        slot_map.rebalance(SlotLoads(sizes[:9], sizes[:9]), 2)


def test_oversized_slot_gets_dedicated_shard(spark, tmp_path):
    sizes = np.full(300, 10)
    slot_map = SlotMap(spark, str(tmp_path))
    slot_map.rebalance(SlotLoads(sizes, sizes), 6)
    sizes[17] = 1500
    shard_sizes = np.bincount(slot_map.rebalance(SlotLoads(sizes, sizes), 6), sizes)
    assert sorted(shard_sizes) == [590, 600, 600, 600, 600, 1500]


@pytest.mark.parametrize("count", [0, 60])
def test_null_and_duplicate_keys_are_sharded_and_written(spark, table, tmp_path, count):
    rows = [(n % 7 or None, n % 5 or None, "old", n) for n in range(count)]
    records_df = table("id long, bytes long, shard string, first_position int", rows)
    loads = compute_slot_loads(records_df, "id", "bytes", slots=64)
    sharded_df = place(
        records_df, "id", loads, SlotMap(spark, f"{tmp_path}/map").rebalance(loads, 3)
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    written_df = spark.read.schema(sharded_df.schema).parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(
        written_df.select("id", "bytes", "first_position")
    ) == collect_sorted_rows(records_df.drop("shard"))
    assert_contiguous_positions(written_df.select("shard", "position").collect())


def test_hot_key_row_numbering_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "CROWDED_RECORDS", 100)
    records_df = spark.range(0, 6000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, id, NULL) AS id",
        "10 AS bytes",
        "'x' AS record",
        "7 AS `part.no`",
    )
    loads = compute_slot_loads(records_df, "id", "bytes", slots=256)
    with settings(spark, NO_COALESCING):
        sharded_df = place(
            records_df, "id", loads, SlotMap(spark, str(tmp_path)).rebalance(loads, 3)
        )
        assert largest_task_share(sharded_df.filter("position >= 0")) < 0.35
    assert collect_sorted_rows(
        sharded_df.drop("virtual_slot", "shard", "position")
    ) == collect_sorted_rows(records_df)
    assert_contiguous_positions(sharded_df.select("shard", "position").collect())


def test_documents_with_null_ids_are_sharded_by_text(spark, tmp_path):
    docs_df = spark.range(2400).selectExpr(
        "bigint(NULL) AS doc_id", "string(1000 + id) AS text"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    counts = dict(
        jobs.document_shards(spark, str(tmp_path)).groupBy("shard").count().collect()
    )
    assert counts == dict.fromkeys(range(24), 100)
