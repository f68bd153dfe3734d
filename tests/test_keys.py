"""Test that surrogate keys are ordered, contiguous, deterministic and assigned in parallel."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from starmart.operators.keys import add_surrogate_key
from tests.support import NO_COALESCING, sort_rows, collect_sorted_rows, settings


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_surrogate_keys_follow_sort_order_regardless_of_partitioning(
    spark, table, partitions
):
    rng = Random(partitions)
    words = [None, "", "a", "B", "é", "ｅ", "\U0001d4b6"]
    rows = [(rng.choice([None, -1, 9, 10]), rng.choice(words)) for _ in range(300)]
    with settings(spark, {"spark.sql.shuffle.partitions": partitions, **NO_COALESCING}):
        keyed_df = add_surrogate_key(
            table("n int, word string", rows), ["n", "word"], "id"
        )
    assert collect_sorted_rows(keyed_df) == [
        (index, *row) for index, row in enumerate(sort_rows(rows))
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_surrogate_keys_can_exceed_32_bits(spark, count):
    keyed_df = add_surrogate_key(spark.range(count), ["id"], "key", start=2**40)
    assert collect_sorted_rows(keyed_df) == [(2**40 + n, n) for n in range(count)]


def test_key_assignment_splits_large_duplicate_group_across_tasks(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=24).select(
        when(col("id") % 2 == 0, 7).otherwise(col("id")).alias("value")
    )
    with settings(spark, NO_COALESCING):
        keyed_df = add_surrogate_key(skewed_df, ["value"], "key")
    rows_per_file = [pq.read_metadata(file).num_rows for file in keyed_df.inputFiles()]
    assert max(rows_per_file) < 60_000 / 4
    keys, values = zip(*collect_sorted_rows(keyed_df))
    assert keys == tuple(range(60_000))
    assert list(values) == sorted(values)
