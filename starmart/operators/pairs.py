"""Many-to-many joins whose output is balanced across tasks.

Adaptive query execution detects skew from a join's input, but a key with few rows on each side can
still produce most of the output. Each key's cross product is therefore sized first, and large ones
are split into a grid of tiles. Each left row is replicated across one band (grid row) and each right
row across one grid column, so every pair is produced in exactly one tile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from starmart.functions.arrays import lookup_by_index
from starmart.operators.joins import (
    broadcast_if_small,
    materialize_distinct_keys,
    semi_join,
)
from starmart.workspace import materialize, get_shuffle_partitions

PAIRS_PER_TILE = 50_000
PAIRS_PER_TASK = 8_000_000


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Inner-join two DataFrames that may both have duplicate `keys`. Null keys never match.

    `left` should be the larger side, and is scanned once. `right` should be materialized.
    """
    left, right = _prefilter_join_inputs(left, right, keys)
    tile_plan = _plan_cuts(left, right, keys, pairs_per_tile)
    left, right, tile_keys = _assign_tiles(
        left, right, keys, tile_plan, left.columns, right.columns
    )
    # Repartition both sides, since Spark may choose to broadcast either of them.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    joined = left.repartition(num_partitions, *tile_keys).join(
        right.repartition(num_partitions, *tile_keys), tile_keys
    )
    return joined.drop("_band", "_column")


def fan_out_join_with_ids(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    name: str,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Join like `fan_out_join` and add consecutive ids, starting at 0, in column `name`.

    `left_id` and `right_id` are each side's unique id columns. The output is far larger than the
    input, so ids are assigned without sorting, shuffling or materializing it: each right row
    reserves one id per left row in its tile, and a left row's rank in the tile is its offset into
    that range. The ids are deterministic for a given input.
    """
    left, right = _prefilter_join_inputs(left, right, keys)
    tile_plan = _plan_cuts(left, right, keys, pairs_per_tile)
    left, right, tile_keys = _assign_tiles(
        left, right, keys, tile_plan, [left_id], [right_id]
    )

    left_counts = left.groupBy(*tile_keys).agg(count("*").alias("_height"))
    right_with_ids, pair_count = _reserve_ids(
        right.join(left_counts, tile_keys), right_id, tile_keys
    )
    num_partitions = max(
        get_shuffle_partitions(left.sparkSession),
        math.ceil(pair_count / PAIRS_PER_TASK),
    )
    rank = row_number().over(Window.partitionBy(*tile_keys).orderBy(left_id)) - 1
    return (
        left.repartition(num_partitions, *tile_keys)
        .withColumn("_rank", rank)
        .join(right_with_ids.repartition(num_partitions, *tile_keys), tile_keys)
        .withColumn(name, col("_first_id") + col("_rank"))
        .drop("_band", "_column", "_rank", "_first_id")
    )


def _prefilter_join_inputs(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Drop rows with null join keys, and materialize the left rows that have a match."""
    right = right.dropna(subset=list(keys))
    matched_left = semi_join(left, materialize_distinct_keys(right, keys))
    return materialize(matched_left, "matching_rows", compact=True), right


def _plan_cuts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], pairs_per_tile: int
) -> DataFrame:
    """Materialize the number of bands and columns for each key that needs more than one tile.

    Rows are counted by key hash. Collisions are harmless: both keys get the same grid dimensions.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    tagged_keys = left.select(key_hash, lit(True).alias("is_left")).unionByName(
        right.select(key_hash, lit(False).alias("is_left"))
    )
    # A key missing from the left side produces no pairs, but its right rows are still shuffled.
    key_counts = tagged_keys.groupBy("_key_hash").agg(
        greatest(count_if("is_left"), lit(1)).cast("double").alias("height"),
        count_if(~col("is_left")).alias("width"),
    )
    # Keep tiles as square as possible to minimize row replication.
    height, width = col("height"), col("width")
    max_tile_width = greatest(
        lit(math.isqrt(pairs_per_tile)), floor(pairs_per_tile / height)
    )
    tile_width = least(width, max_tile_width)
    tile_plan = key_counts.filter(height * width > pairs_per_tile).select(
        "_key_hash",
        ceil(height / floor(pairs_per_tile / tile_width)).cast("int").alias("_bands"),
        ceil(width / tile_width).cast("int").alias("_columns"),
    )
    return broadcast_if_small(materialize(tile_plan, "cuts"))


def _assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_plan: DataFrame,
    left_salt_cols: Sequence[str],
    right_salt_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Assign rows to tiles by hashing the salt columns; return both sides and the tile join keys."""

    def get_tile_count(axis: str) -> Column:
        return coalesce(f"{axis}s", lit(1))

    def explode_to_tiles(
        side: DataFrame, salt_cols: Sequence[str], hash_axis: str, replica_axis: str
    ) -> DataFrame:
        with_plan = side.join(tile_plan, xxhash64(*keys) == col("_key_hash"), "left")
        return with_plan.select(
            *side.columns,
            pmod(xxhash64(*salt_cols), get_tile_count(hash_axis))
            .cast("int")
            .alias(hash_axis),
            explode(sequence(lit(0), get_tile_count(replica_axis) - 1)).alias(
                replica_axis
            ),
        )

    return (
        explode_to_tiles(left, left_salt_cols, "_band", "_column"),
        explode_to_tiles(right, right_salt_cols, "_column", "_band"),
        [*keys, "_band", "_column"],
    )


def _reserve_ids(
    right: DataFrame, right_id: str, tile_keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Replace `_height` with its exclusive prefix sum `_first_id`; also return the grand total.

    The sums are computed in parallel over about sqrt(n) evenly sized blocks, so both the block size
    and the list of collected block totals grow only with the square root of the row count.
    """
    materialized = materialize(right, "reserved_ids")
    num_blocks = lit(math.isqrt(materialized.count()) + 1)
    materialized = materialized.withColumn(
        "_block", pmod(xxhash64(right_id, *tile_keys), num_blocks)
    )
    offsets = {}
    total = 0
    for block_id, block_total in sorted(
        materialized.groupBy("_block").sum("_height").collect()
    ):
        offsets[block_id] = total
        total += block_total
    running_window = (
        Window.partitionBy("_block")
        .orderBy(right_id, *tile_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_id = (
        lookup_by_index(col("_block"), offsets)
        + F.sum("_height").over(running_window)
        - col("_height")
    )
    return (
        materialized.withColumn("_first_id", first_id).drop("_block", "_height"),
        total,
    )
