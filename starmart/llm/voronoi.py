"""Exact set similarity join within regions, using recursive Voronoi partitioning.

Jaccard distance is a metric, so if two sets are at most `r` apart and have different nearest
pivots, each is at most `2r` farther from the other's pivot than from its own. Replicating the sets
in that window to the neighbouring cell lets every cell be joined independently. Cells are split
recursively until they fit in a task, and then again within the task (Jacox and Samet, 2008).

Pivots cannot separate sets that are all close together or all far apart. Such regions fall back to
a block nested-loop join, in which sets that match the central pivot are not compared with each
other because they are already connected.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.batches import (
    from_list_array,
    group_batches_by_key,
    bounds_to_row_indices,
    release_memory,
    row_sums,
    to_list_array,
)
from starmart.llm.tables import stored
from starmart.operators.joins import lookup_join
from starmart.workspace import get_shuffle_partitions

# A region's load is its shingle count plus a fixed overhead per set. This limits a task to
# comparing about 4,000 sets, or 8 MB of shingles, at a time.
MAX_REGION_LOAD = 1 << 20
_BASE_SET_LOAD = 256

_NUM_PIVOTS = 8
_MAX_LEAF_SETS = 32
_MAX_MATRIX_CELLS = 1 << 22

# A split is only worth the replication if the cells hold at most this share of the region's pairs.
_MAX_SPLIT_RATIO = 0.75

# Tolerance added to the replication window, so that rounding errors can only add sets to it.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityJoinConfig:
    """Jaccard threshold (`percent`) and output mode: all edges (`every_link`) or connectivity."""

    percent: int
    every_link: bool
    region_load: int = MAX_REGION_LOAD

    @property
    def window(self) -> float:
        """The replication window: twice the maximum distance between matching sets."""
        return 2 * (100 - self.percent) / 100 + _EPSILON

    def links(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Test the threshold in integer arithmetic, given each pair's overlap and summed sizes."""
        return (100 + self.percent) * overlaps >= self.percent * size_sums


def join_regions(members: DataFrame, config: SimilarityJoinConfig) -> DataFrame:
    """Find similar sets within each region and return edges `a, b`, possibly with duplicates.

    `members` is a materialized table `region, doc_id, shingles, centrality` of sorted, non-empty
    sets. Unless `every_link` is set, a row only means that `a` and `b` are transitively connected.
    """
    leaf_regions, edges = [], []
    for depth in itertools.count():
        loads = members.groupBy("region").agg(
            F.sum(_estimate_set_load(config)).alias("load")
        )
        oversized = stored(
            loads.filter(col("load") > config.region_load).drop("load"), "crowded"
        )
        if oversized.isEmpty():
            break
        leaf_regions.append(
            lookup_join(members, oversized, ["region"], "left_anti").drop("centrality")
        )
        oversized_members = lookup_join(members, oversized, ["region"], "left_semi")
        assigned = stored(_assign_to_cells(oversized_members, depth, config), "cells")
        assigned = lookup_join(
            assigned,
            stored(_plan_region_splits(assigned, config), "cuts"),
            ["region"],
            "inner",
        )

        edges.append(assigned.filter("core").select(col("centre").alias("a"), "doc_id"))
        leaf_regions.append(_build_block_pair_regions(assigned.filter(~col("cut"))))
        subregion_ids = transform(
            "cells", lambda cell: xxhash64("region", lit(depth), cell)
        )
        subregions = assigned.filter("cut").withColumn("region", explode(subregion_ids))
        members = stored(subregions.select(*members.columns), "members")

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for region in group_batches_by_key(batches, "region"):
            for a, b in _join_in_memory(
                region["doc_id"].to_numpy(), region["shingles"], config
            ):
                if len(a):
                    yield pa.record_batch({"a": a, "b": b})

    regions = functools.reduce(
        DataFrame.unionByName, leaf_regions, members.drop("centrality")
    )
    regions = regions.repartition(
        get_shuffle_partitions(members.sparkSession), "region"
    )
    matches = regions.sortWithinPartitions("region", "doc_id").mapInArrow(
        join_partition, "a long, b long"
    )
    return functools.reduce(DataFrame.union, edges, matches).filter(
        col("a") != col("b")
    )


def assign_voronoi_cells(distances: np.ndarray, window: float) -> np.ndarray:
    """Return a boolean matrix that assigns each set (row) to pivot cells (columns).

    A set is assigned to its nearest pivot and to any lower-indexed pivots within the window.
    Replicating in one direction is enough to co-locate a pair.
    """
    in_window = distances <= distances.min(axis=1, keepdims=True) + window
    return in_window & (
        np.arange(distances.shape[1]) <= distances.argmin(axis=1)[:, None]
    )


def _estimate_set_load(config: SimilarityJoinConfig) -> Column:
    """Estimate a set's load, capped at a quarter of the limit so a few huge sets fit one region."""
    return least(F.size("shingles") + _BASE_SET_LOAD, lit(config.region_load // 4))


def _assign_to_cells(
    members: DataFrame, depth: int, config: SimilarityJoinConfig
) -> DataFrame:
    """Compare each set with its region's pivots: the most central set and a hash-based sample.

    Adds the assigned `cells`, the central pivot's ID (`centre`), whether the set matches that pivot
    (`core`), and whether it is too far from it to match any core set (`far`).
    """
    centrality_key = struct(-col("centrality"), "doc_id")
    sort_keys = [
        centrality_key,
        *(xxhash64("doc_id", lit(depth), lit(n)) for n in range(1, _NUM_PIVOTS)),
    ]
    pivots = members.groupBy("region").agg(
        min_by("doc_id", centrality_key).alias("centre"),
        array(*[min_by("shingles", sort_key) for sort_key in sort_keys]).alias(
            "pivots"
        ),
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region, region_pivots in itertools.chain.from_iterable(
            map(_iter_regions, batches)
        ):
            overlaps, size_sums = _compute_pivot_overlaps(
                region["shingles"], region_pivots
            )
            distances = 1 - overlaps / (size_sums - overlaps)
            rows, cells = np.nonzero(assign_voronoi_cells(distances, config.window))
            cells = to_list_array(
                cells, np.searchsorted(rows, np.arange(len(region) + 1))
            )
            is_core = config.links(overlaps, size_sums)[:, 0] & (not config.every_link)
            new_columns = {
                "cells": cells,
                "core": is_core,
                "far": distances[:, 0] > config.window,
            }
            yield pa.record_batch(
                dict(zip(region.column_names, region.columns)) | new_columns
            )
        release_memory()

    schema = ", ".join(map(" ".join, members.dtypes))
    return lookup_join(members, pivots, ["region"], "inner").mapInArrow(
        assign_cells,
        f"{schema}, centre long, cells array<long>, core boolean, far boolean",
    )


def _iter_regions(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield each region's rows and pivots, without copying the pivots repeated on every row."""
    indexed = batch.drop_columns("pivots").append_column(
        "row", pa.array(np.arange(len(batch)))
    )
    for region in group_batches_by_key([indexed.sort_by("region")], "region"):
        yield region.drop_columns("row"), batch["pivots"][
            region["row"][0].as_py()
        ].values


def _plan_region_splits(assigned: DataFrame, config: SimilarityJoinConfig) -> DataFrame:
    """Decide whether to split each region into cells (`cut`), and compute fallback block counts."""
    is_primary_cell = col("cell") == array_max("cells")
    cell_loads = (
        assigned.withColumn("cell", explode("cells"))
        .groupBy("region", "cell")
        .agg(
            F.sum(_estimate_set_load(config)).cast("double").alias("load"),
            F.sum(
                when(
                    is_primary_cell & col("core"), _estimate_set_load(config)
                ).otherwise(0)
            ).alias("core"),
            F.sum(
                when(
                    is_primary_cell & ~col("core"), _estimate_set_load(config)
                ).otherwise(0)
            ).alias("rim"),
        )
    )
    total_load = F.sum("core") + F.sum("rim")
    return cell_loads.groupBy("region").agg(
        (F.sum(col("load") ** 2) <= _MAX_SPLIT_RATIO * total_load**2).alias("cut"),
        ceil(2 * F.sum("core") / config.region_load).alias("core_blocks"),
        ceil(2 * F.sum("rim") / config.region_load).alias("rim_blocks"),
    )


def _build_block_pair_regions(assigned: DataFrame) -> DataFrame:
    """Build a region per block pair, except core-core pairs. Non-core (`rim`) blocks come first."""
    is_core = col("core")
    rim_blocks = col("rim_blocks")
    doc_hash = xxhash64("doc_id")
    block_id = when(is_core, rim_blocks + pmod(doc_hash, "core_blocks")).otherwise(
        pmod(doc_hash, rim_blocks)
    )
    n_candidate_blocks = rim_blocks + when(is_core | col("far"), 0).otherwise(
        col("core_blocks")
    )
    paired = assigned.filter(rim_blocks > 0).withColumn(
        "other", explode(sequence(lit(0), n_candidate_blocks - 1))
    )
    pair_id = xxhash64("region", least(block_id, "other"), greatest(block_id, "other"))
    is_required = (col("other") != block_id) | (rim_blocks == 1)
    return paired.filter(is_required).select(
        pair_id.alias("region"), "doc_id", "shingles"
    )


def _join_in_memory(
    ids: np.ndarray, sets: pa.Array, config: SimilarityJoinConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Self-join a region that fits in memory. `ids` must be in ascending order."""
    if len(ids) > _MAX_LEAF_SETS:
        pivots = sets.take(np.linspace(0, len(ids) - 1, _NUM_PIVOTS).astype(int))
        overlaps, size_sums = _compute_pivot_overlaps(sets, pivots)
        cells = assign_voronoi_cells(
            1 - overlaps / (size_sums - overlaps), config.window
        )
        if (cells.sum(axis=0) ** 2).sum() <= _MAX_SPLIT_RATIO * len(ids) ** 2:
            for cell in map(np.flatnonzero, cells.T):
                yield from _join_in_memory(ids[cell], sets.take(cell), config)
            return
    if len(ids) > 1:
        adjacency = _build_adjacency_matrix(sets, config)
        a, b = (
            np.nonzero(np.triu(adjacency, 1))
            if config.every_link
            else _build_star_edges(adjacency)
        )
        yield ids[a], ids[b]


def _compute_pivot_overlaps(
    sets: pa.Array, pivots: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size and summed sizes for each set (row) and pivot (column)."""
    values, bounds = from_list_array(sets)
    overlaps = []
    for pivot in (pivot.values.to_numpy() for pivot in pivots):
        nearest = pivot[np.searchsorted(pivot, values).clip(max=len(pivot) - 1)]
        overlaps.append(row_sums(nearest == values, bounds))
    return (
        np.column_stack(overlaps),
        np.diff(bounds)[:, None] + pivots.value_lengths().to_numpy(),
    )


def _build_adjacency_matrix(sets: pa.Array, config: SimilarityJoinConfig) -> np.ndarray:
    """Flag matching pairs by multiplying the shared shingles' incidence matrix by its transpose."""
    values, bounds = from_list_array(sets)
    sizes, order = np.diff(bounds), np.argsort(values)
    adjacent_equal = values[order[1:]] == values[order[:-1]]
    equals_previous = np.append(False, adjacent_equal)
    is_shared = equals_previous | np.append(adjacent_equal, False)
    rows = bounds_to_row_indices(bounds)[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    # float32 represents integer counts exactly, well beyond the width of a chunk.
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    n_columns = columns.max(initial=-1) + 1
    chunk_width = max(1, _MAX_MATRIX_CELLS // len(sets))
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sets), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
    return np.stack(
        [
            config.links(row.astype(np.int64), sizes + size)
            for row, size in zip(overlaps, sizes)
        ]
    )


def _build_star_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from the first set in each connected component to its other members."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    non_roots = np.flatnonzero(roots != np.arange(len(adjacency)))
    return roots[non_roots], non_roots
