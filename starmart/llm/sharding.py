"""Assign records to shards of nearly equal size using a fixed set of virtual slots.

Each record's key hashes to a fixed virtual slot. Only the small slot-to-shard map changes, so
rebalancing moves whole slots and minimizes data movement. Every version of the map is retained so
that readers of older shards can still locate their records.
"""

from __future__ import annotations

import heapq
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from starmart.llm.tables import column, stored, unique_column_name
from starmart.operators.sequences import running_sum, with_preceding_aggregates
from starmart.sources import folders
from starmart.sources.literal import create_local_dataframe

VIRTUAL_SLOTS = 16_384

# A slot is skewed if its record count exceeds both this threshold and this multiple of the mean.
# Positions in skewed slots are computed across multiple tasks.
CROWDED_RECORDS, CROWDED_FACTOR = 20_000, 8


@dataclass(frozen=True)
class SlotLoads:
    """The record count and size in bytes of each virtual slot."""

    records: np.ndarray
    sizes: np.ndarray

    def crowded_slots(self) -> list[int]:
        """Return the skewed slots, which have too many records for a single task."""
        threshold = max(CROWDED_RECORDS, CROWDED_FACTOR * self.records.mean())
        return np.flatnonzero(self.records > threshold).tolist()


class SlotMap:
    """A versioned slot-to-shard map stored in a directory. Supports one writer at a time.

    Each version is a Parquet table committed by a marker file, so a failed write leaves previous
    versions intact.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def versions(self) -> list[int]:
        """List the committed versions, numbered from 1."""
        return sorted(self._tables())

    def read(self, version: int | None = None) -> np.ndarray:
        """Return the shard of each slot at `version`, which defaults to the latest."""
        tables = self._tables()
        path = f"{self._folder}/maps/{tables[version or max(tables)]}"
        return np.array(
            [shard for _, shard in sorted(self._spark.read.parquet(path).collect())]
        )

    def rebalance(self, loads: SlotLoads, n_shards: int) -> np.ndarray:
        """Rebalance the latest map across `n_shards`, commit it as a new version and return it."""
        latest_version = max(self.versions(), default=0)
        previous_map = (
            self.read(latest_version)
            if latest_version
            else np.full(len(loads.sizes), -1)
        )
        if len(previous_map) != len(loads.sizes):
            raise ValueError(
                f"this map has {len(previous_map)} virtual slots, which cannot change"
            )
        new_map = _rebalance_slots(previous_map, loads.sizes, n_shards)
        table_name = f"{latest_version + 1}-{uuid.uuid4().hex}"
        map_df = create_local_dataframe(
            self._spark, enumerate(new_map), "virtual_slot int, shard int"
        )
        map_df.coalesce(1).write.parquet(f"{self._folder}/maps/{table_name}")
        folders.put_marker(self._spark, f"{self._folder}/versions/{table_name}")
        return new_map

    def _tables(self) -> dict[int, str]:
        names = folders.list_entries(self._spark, f"{self._folder}/versions")
        return {int(name.split("-")[0]): name for name in names}


def compute_slot_loads(
    records: DataFrame, key: str, size: str, slots: int = VIRTUAL_SLOTS
) -> SlotLoads:
    """Compute the record count and total `size` per slot. Null sizes count as zero."""
    totals_df = records.groupBy(_virtual_slot(key, slots)).agg(
        F.count("*"), F.sum(column(size))
    )
    loads = SlotLoads(np.zeros(slots, np.int64), np.zeros(slots, np.int64))
    for slot, count, total_size in totals_df.collect():
        loads.records[slot], loads.sizes[slot] = count, total_size or 0
    return loads


def place(
    records: DataFrame, key: str, loads: SlotLoads, slot_to_shard: np.ndarray
) -> DataFrame:
    """Add `virtual_slot`, `shard` and `position` to the records that `loads` was computed from.

    Positions are zero-based and contiguous within each shard, ordered by slot and then by key.
    Rows are numbered per slot and offset by the record count of the shard's preceding slots, so no
    task processes a whole shard.

    Every row is assigned a shard. Rows with the same key, including null, share a slot, so a hot
    key produces a large shard. Rows in a skewed slot are numbered across multiple tasks, in input
    partition order. Existing columns with any of the three names are replaced.
    """
    shard_counts = dict.fromkeys(slot_to_shard, 0)
    slot_offsets = []
    for slot, (shard, count) in enumerate(zip(slot_to_shard, loads.records)):
        slot_offsets.append((slot, shard, shard_counts[shard]))
        shard_counts[shard] += count
    offset_col = unique_column_name(records, "first_position")
    offsets_df = create_local_dataframe(
        records.sparkSession,
        slot_offsets,
        f"virtual_slot int, shard int, {offset_col} long",
    )
    slotted_df = records.drop("shard", "position").withColumn(
        "virtual_slot", _virtual_slot(key, len(slot_to_shard))
    )
    return (
        _with_slot_positions(slotted_df, key, loads.crowded_slots())
        .join(broadcast(offsets_df), "virtual_slot")
        .withColumn("position", col(offset_col) + col("position"))
        .drop(offset_col)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of `place` to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(folder)


def _virtual_slot(key: str, slots: int) -> Column:
    return pmod(xxhash64(column(key)), lit(slots)).cast("int")


def _with_slot_positions(
    slotted_df: DataFrame, key: str, skewed_slots: list[int]
) -> DataFrame:
    """Add each record's zero-based `position` within its slot."""
    is_skewed = col("virtual_slot").isin(skewed_slots)
    slot_window = Window.partitionBy("virtual_slot").orderBy(column(key))
    non_skewed_df = slotted_df.filter(~is_skewed).withColumn(
        "position", row_number().over(slot_window) - 1
    )
    if not skewed_slots:
        return non_skewed_df
    # Duplicate rows differ only by partition ID and row ID. Materializing makes both stable.
    skewed_df = slotted_df.filter(is_skewed).select(
        "virtual_slot",
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("row"),
        struct("*").alias("record"),
    )
    numbered_df = with_preceding_aggregates(
        stored(skewed_df, "crowd"),
        ["virtual_slot"],
        col("part"),
        ["row"],
        before=running_sum(lit(1)),
    )
    return non_skewed_df.union(numbered_df.select("record.*", zeroifnull("before")))


def _rebalance_slots(
    previous_map: np.ndarray, slot_sizes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Assign unassigned slots to the least-loaded shards, largest slot first, then rebalance.

    Each rebalancing step moves a slot to the least-loaded shard from the most-loaded shard with a
    slot that would reduce the imbalance. It prefers slots that take neither shard past the mean,
    so that little data is moved twice.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    slot_to_shard = np.where(previous_map < n_shards, previous_map, -1)
    is_assigned = slot_to_shard >= 0
    shard_sizes = np.bincount(
        slot_to_shard[is_assigned], slot_sizes[is_assigned], n_shards
    ).astype(np.int64)
    shard_heap = sorted(
        zip(
            shard_sizes,
            np.bincount(slot_to_shard[is_assigned], minlength=n_shards),
            range(n_shards),
        )
    )
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_sizes[slot]
    ):
        _, slot_count, shard = shard_heap[0]
        slot_to_shard[slot] = shard
        shard_sizes[shard] += slot_sizes[slot]
        heapq.heapreplace(shard_heap, (shard_sizes[shard], slot_count + 1, shard))
    # Empty slots add no load yet. Assign them round-robin to spread future records evenly.
    empty_slots = np.flatnonzero(~is_assigned & (slot_sizes == 0))
    slot_to_shard[empty_slots] = np.arange(len(empty_slots)) % n_shards

    mean_size = shard_sizes.mean()
    while True:
        target = shard_sizes.argmin()
        for source in np.argsort(-shard_sizes, kind="stable"):
            imbalance = shard_sizes[source] - shard_sizes[target]
            candidates = np.flatnonzero(
                (slot_to_shard == source) & (slot_sizes > 0) & (slot_sizes < imbalance)
            )
            if len(candidates):
                break
        else:
            return slot_to_shard
        ideal_size = min(
            abs(shard_sizes[source] - mean_size), mean_size - shard_sizes[target]
        )
        slot = candidates[np.abs(slot_sizes[candidates] - ideal_size).argmin()]
        slot_to_shard[slot] = target
        shard_sizes[source] -= slot_sizes[slot]
        shard_sizes[target] += slot_sizes[slot]
