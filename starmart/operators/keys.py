"""Distributed generation of consecutive surrogate keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmart.functions.arrays import lookup_by_index
from starmart.workspace import materialize, get_shuffle_partitions

ROWS_PER_RANGE = 2_000_000


def add_surrogate_key(
    df: DataFrame, order: Sequence[str], name: str, start: int = 0, large: bool = False
) -> DataFrame:
    """Prepend a column `name` of consecutive ids beginning at `start`, ascending by `order`.

    Nulls sort first, and tied rows get consecutive ids. If `order` distinguishes all non-identical
    rows, the result is independent of input ordering and partitioning.

    Rows are range-partitioned, sorted and numbered within each partition, then materialized to fix
    the sampled range boundaries. Each id is offset by the row counts of the preceding partitions,
    so only one row per partition is collected. The input partition id is the last range key: it
    spreads many equal rows across partitions and, unlike a random salt, is stable across retries.

    With `large`, the input is counted first and should already be materialized. It gets more
    partitions than the session's shuffle setting if a task would otherwise sort more than
    `ROWS_PER_RANGE` rows, and the partitions are written as compact files.
    """
    required_partitions = math.ceil(df.count() / ROWS_PER_RANGE) if large else 0
    # Without an explicit partition count, AQE may coalesce small partitions.
    partition_args = (
        [required_partitions]
        if required_partitions > get_shuffle_partitions(df.sparkSession)
        else []
    )
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*partition_args, *order, "_origin")
        .sortWithinPartitions(*order)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_position"),
        ),
        name,
        compact=large,
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_position"), count("*")).collect()
    )
    offsets = {}
    next_id = start
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_id - first_position
        next_id += row_count
    key = col("_position") + lookup_by_index(col("_range"), offsets)
    return partitioned.select(key.alias(name), *df.columns)
