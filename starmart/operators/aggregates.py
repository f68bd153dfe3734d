"""Per-key aggregations that avoid shuffling all of a hot key's rows to one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.operators.keys import add_surrogate_key
from starmart.workspace import materialize, get_shuffle_partitions

ROWS_PER_TASK = 500_000
_SAMPLES_PER_TASK = 500


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute `df.groupBy(*keys).agg(*agg_exprs)` for keys that are nearly unique.

    Spark's map-side partial aggregation makes each task hold all of its input keys, and saves
    nothing at this cardinality. Instead, rows are repartitioned first, at about `ROWS_PER_TASK`
    rows per partition. Only hot keys that would fill a partition are still aggregated map-side.

    A sampling pass estimates the row count and detects the hot keys, at most one per partition.
    The sample affects only where rows are aggregated; the result is always exact.
    """
    fraction = _SAMPLES_PER_TASK / ROWS_PER_TASK
    key_hash = xxhash64(*keys)
    sample = df.select(key_hash.alias("key_hash")).sample(fraction, seed=0)
    key_counts = materialize(sample.groupBy("key_hash").count(), "key_sizes")
    hot_key_hash = when(col("count") > _SAMPLES_PER_TASK, col("key_hash"))
    sample_size, hot_keys = key_counts.agg(
        zeroifnull(F.sum("count")), collect_list(hot_key_hash)
    ).first()
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(sample_size / _SAMPLES_PER_TASK),
    )

    is_hot = key_hash.isin(hot_keys)
    non_hot_agg = (
        df.filter(~is_hot)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    return (
        non_hot_agg.union(df.filter(is_hot).groupBy(*keys).agg(*agg_exprs))
        if hot_keys
        else non_hot_agg
    )


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order`, breaking ties on the remaining columns.

    Nulls sort lowest. Partial aggregation reduces each input partition to one row per key before
    the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    max_rows = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("_best"))
    return max_rows.select(*keys, "_best.*").select(*df.columns)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int, name: str
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in column `name`.

    Spark also applies row number limits of up to 1,000 before the shuffle, so a task receives at
    most `n` rows per key from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= n)


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute the median of non-null values per key, averaging the middle two for even counts.

    Spark's built-in exact median holds all of a key's values in one task. This version numbers the
    rows with a distributed sort and selects the middle ones by position.
    """
    values = df.select(*keys, value_col).filter(col(value_col).isNotNull())
    numbered = add_surrogate_key(values, [*keys, value_col], "sorted_position")
    midpoint = (F.min("sorted_position") + F.max("sorted_position")) / 2
    median_positions = (
        numbered.groupBy(*keys)
        .agg(array(floor(midpoint), ceil(midpoint)).alias("middles"))
        .select(explode("middles").alias("sorted_position"))
    )
    median_rows = numbered.join(median_positions, "sorted_position", "left_semi")
    return median_rows.groupBy(*keys).agg(avg(value_col).alias(name))
