"""Many-to-one lookup joins, in which each row has at most one match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starmart.workspace import materialize, get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024
ROWS_PER_SALT = 20_000
_SALTS_PER_TASK = 4


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table's estimated size is within the broadcast limit."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialized table; larger tables use a shuffle join."""
    return broadcast(table) if is_broadcastable(table) else table


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of the lookup `table` to `df` with a null-safe join on `keys`.

    `table` may be any size: Spark broadcasts it only if its statistics show it is small. Otherwise
    both sides feed the join directly from a shuffle, even if `table` was just grouped by `keys`.
    Adaptive query execution (AQE) needs that plan shape to split a hot key across tasks.
    """
    aliases = {key: f"_matched_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `lookup_join` of raw, arbitrarily skewed rows against a materialized table.

    A small table is broadcast. Otherwise the keys are counted first and hot keys are salted, with
    their `table` row replicated for each salt. The salt comes from the input partition id, so even
    duplicate rows are spread across tasks. A key is hot only if it exceeds a quarter of the average
    rows per task, so the broadcast list of hot keys has at most four entries per task.
    """
    if is_broadcastable(table):
        return lookup_join(df, broadcast(table), keys)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    rows_per_salt = max(ROWS_PER_SALT, df.count() // (_SALTS_PER_TASK * num_partitions))
    key_hash = xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("_key_hash")).agg(count("*").alias("_rows"))
    hot_keys = broadcast(
        materialize(key_counts.filter(col("_rows") > rows_per_salt), "hot_keys")
    )
    num_salts = least(
        coalesce(ceil(col("_rows") / rows_per_salt), lit(1)), lit(num_partitions)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_counts = side.join(hot_keys, key_hash == col("_key_hash"), "left")
        return with_counts.select(*side.columns, salt.alias("_salt"))

    salted = add_salt(df, spark_partition_id() % num_salts)
    replicated = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows that match the materialized `keys_df` on all of its columns (null-safe)."""
    right = broadcast(keys_df) if is_broadcastable(keys_df) else keys_df.distinct()
    return lookup_join(df, right, keys_df.columns, "left_semi")


def materialize_distinct_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the distinct `keys` of a table so that Spark has size statistics for them."""
    return materialize(table.select(*keys).distinct(), "keys")


def prefilter_by_join_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop unmatched rows before a join with `table`, if that is possible without a shuffle.

    The filter applies when the table's distinct keys can be broadcast, even if the table itself is
    large. Otherwise `df` is returned unchanged, and Spark may add its own runtime filter to the join.
    """
    keys_df = materialize_distinct_keys(table, keys)
    return semi_join(df, keys_df) if is_broadcastable(keys_df) else df
