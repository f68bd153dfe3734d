"""Test many-to-many and interval joins against nested-loop reference implementations."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from starmart.operators import pairs
from starmart.operators.intervals import interval_join, range_lookup
from starmart.workspace import materialize
from tests.support import (
    NO_BROADCAST,
    sort_rows,
    largest_task_share,
    collect_sorted_rows,
    settings,
)

SKEWED_KEYS = ["hot"] * 6 + ["warm"] * 2 + ["cold", None]
LEFT_ROWS = list(enumerate(Random(1).choices([*SKEWED_KEYS, "left only"], k=120)))
RIGHT_ROWS = list(enumerate(Random(2).choices([*SKEWED_KEYS, "right only"], k=60)))
EXPECTED_PAIRS = sorted(
    (a, b, key)
    for a, key in LEFT_ROWS
    for b, right_key in RIGHT_ROWS
    if key and key == right_key
)


@pytest.fixture
def sides(table):
    return table("a bigint, key string", LEFT_ROWS), table(
        "b bigint, key string", RIGHT_ROWS
    )


@pytest.mark.parametrize("pairs_per_tile", [1, 50, 10**6])
def test_fan_out_join_emits_each_pair_once_for_any_tile_size(sides, pairs_per_tile):
    joined = pairs.fan_out_join(*sides, ["key"], pairs_per_tile)
    assert collect_sorted_rows(joined.select("a", "b", "key")) == EXPECTED_PAIRS


@pytest.mark.parametrize("pairs_per_tile", [1, 50, 10**6])
def test_pair_ids_are_contiguous(spark, sides, pairs_per_tile):
    with settings(spark, NO_BROADCAST):
        joined = pairs.fan_out_join_with_ids(
            *sides, ["key"], "a", "b", "id", pairs_per_tile
        )
        rows = collect_sorted_rows(joined.select("id", "a", "b", "key"))
    assert [row[0] for row in rows] == list(range(len(EXPECTED_PAIRS)))
    assert sorted(row[1:] for row in rows) == EXPECTED_PAIRS


def test_pair_ids_do_not_depend_on_partitioning(sides):
    def collect_pairs_with_ids(left, right):
        return collect_sorted_rows(
            pairs.fan_out_join_with_ids(left, right, ["key"], "a", "b", "id", 50)
        )

    assert collect_pairs_with_ids(*sides) == collect_pairs_with_ids(
        *[side.repartition(5) for side in sides]
    )


def test_all_hot_keys_are_tiled_regardless_of_key_count(spark):
    df = spark.range(60_000).select((col("id") % 30_000).alias("k"))
    tile_plan = pairs._plan_cuts(df, df, ["k"], pairs_per_tile=1)
    assert collect_sorted_rows(tile_plan.groupBy("_bands", "_columns").count()) == [
        (2, 2, 30_000)
    ]


def test_hot_key_pairs_are_distributed_across_tasks(spark):
    df = materialize(spark.range(600).withColumn("k", lit(1)), "one_key")
    left, right = df.toDF("a", "k"), df.toDF("b", "k")
    with settings(spark, NO_BROADCAST):
        joined = pairs.fan_out_join_with_ids(
            left, right, ["k"], "a", "b", "id", pairs_per_tile=1000
        )
        assert largest_task_share(joined) < 0.2


def test_pairs_are_distributed_across_tasks_when_left_side_is_broadcast(spark):
    left = materialize(spark.range(20).selectExpr("id AS a", "1 AS k"), "few")
    right = materialize(
        spark.range(0, 20_000, 1, 1).selectExpr("id AS b", "1 AS k"), "many"
    )
    joined = pairs.fan_out_join(left, right, ["k"], pairs_per_tile=1000)
    assert largest_task_share(joined) < 0.2


def test_interval_join_matches_points_to_containing_intervals(table):
    rng = Random(3)
    points = [(rng.randrange(2), rng.randint(-70, 70)) for _ in range(150)]
    starts = [rng.randint(-70, 70) for _ in range(60)]
    intervals = [
        (rng.randrange(2), low, low + rng.choice([-1, 0, 1, 7, 8, 64]))
        for low in starts
    ]
    intervals.append((0, -(10**12), 10**12))
    joined = interval_join(
        table("k int, at bigint", points),
        table("k int, low bigint, high bigint", intervals),
        ["k"],
        "at",
        "low",
        "high",
    )
    candidates = [
        (k, at, *bounds) for k, at in points for j, *bounds in intervals if j == k
    ]
    expected = sorted(row for row in candidates if row[2] <= row[1] <= row[3])
    assert collect_sorted_rows(joined.select("k", "at", "low", "high")) == expected


@pytest.mark.parametrize("count", [5, 1000])
def test_range_lookup_matches_reference_for_few_and_many_ranges(table, count):
    bands = [
        (10 * n if n else None, 10 * n + 7 if n < count - 1 else None, n)
        for n in range(count)
    ]
    values = [None, -(10**9), 10**9, 12, *range(0, 10 * count, 3)]

    def find_band(value):
        matches = (
            n
            for low, high, n in bands
            if (low or -(10**10)) <= value <= (high or 10**10)
        )
        return None if value is None else next(matches, None)

    ranges = table("low int, high int, band int", bands)
    result = range_lookup(table("v int", zip(values)), col("v"), ranges, "low", "high")
    assert collect_sorted_rows(result) == sort_rows(
        (value, find_band(value)) for value in values
    )
