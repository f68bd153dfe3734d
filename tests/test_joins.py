"""Test key, range and spatial lookups, and the prefilter applied before large joins."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from starmart.operators import joins
from starmart.operators.polygons import with_containing_ring
from starmart.plans.wind_scale import with_wind_category
from starmart.sources.landing import LANDED_SCHEMAS
from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    get_final_plan,
    largest_task_share,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def test_lookup_join_is_null_safe_and_keeps_unmatched_rows(table):
    df = table("k int, j string", [(1, None), (None, None), (0, ""), (2, "x")])
    lookup_df = table("k int, j string, id int", [(1, None, 10), (None, None, 11)])
    expected = [(None, None, 11), (0, "", None), (1, None, 10), (2, "x", None)]
    assert collect_sorted_rows(joins.lookup_join(df, lookup_df, ["k", "j"])) == expected


def test_lookup_join_on_unmaterialized_aggregate_splits_skewed_partition(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k")
    df = spark.range(0, 90_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("load")
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        assert "skew=true" in get_final_plan(
            joins.lookup_join(df, df.groupBy("k").count(), ["k"])
        )


def test_salted_join_distributes_duplicate_rows_and_matches_unsalted_result(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    join_key = when(col("id") % 2 == 1, col("id")).alias("k")
    df = spark.range(0, 8000, numPartitions=32).select(join_key)
    lookup_df = (
        spark.range(1000).select(join_key, lit("found").alias("mark")).distinct()
    )
    with settings(
        spark, {**NO_BROADCAST, **NO_COALESCING, "spark.sql.shuffle.partitions": 32}
    ):
        salted_df = joins.salted_lookup_join(df, lookup_df, ["k"])
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            joins.lookup_join(df, lookup_df, ["k"])
        )
        assert largest_task_share(salted_df) < 0.15


def test_only_small_tables_get_broadcast_hint(spark):
    def get_join_plan(row_count):
        return get_physical_plan(
            spark.range(10**9).join(
                joins.broadcast_if_small(spark.range(row_count)), "id"
            )
        )

    with settings(spark, NO_BROADCAST):
        assert "Broadcast" in get_join_plan(100)
        assert "Broadcast" not in get_join_plan(10**8)


@pytest.mark.parametrize("limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_semi_join_returns_matching_rows_once_with_or_without_broadcast(
    table, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    df = table("k string, n int", [("a", 1), ("a", 2), (None, 3), ("b", 4), ("", 5)])
    keys_df = table("k string", zip(["a", "a", None, "z"]))
    assert collect_sorted_rows(joins.semi_join(df, keys_df)) == [
        (None, 3),
        ("a", 1),
        ("a", 2),
    ]


@pytest.mark.parametrize(
    ("limit", "kept"), [(joins.BROADCAST_LIMIT_BYTES, 10), (0, 100)]
)
def test_prefilter_drops_unmatched_rows_only_when_keys_fit_broadcast_limit(
    spark, monkeypatch, limit, kept
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    assert (
        joins.prefilter_by_join_keys(
            spark.range(100), spark.range(0, 100, 10), ["id"]
        ).count()
        == kept
    )


def test_hurricanes_are_classified_at_every_category_boundary(table):
    category_by_wind = {
        63: None,
        64: 1,
        82: 1,
        83: 2,
        95: 2,
        96: 3,
        112: 3,
        113: 4,
        136: 4,
        137: 5,
        999: 5,
    }
    expected = {("HU", wind, category) for wind, category in category_by_wind.items()}
    expected |= {
        ("HU", None, None),
        ("HU", -99, None),
        ("TS", 100, None),
        (None, 100, None),
    }
    observations_df = table(
        "storm_type string, wind int", [row[:2] for row in expected]
    )
    assert (
        set(collect_sorted_rows(with_wind_category(observations_df, "wind")))
        == expected
    )


def test_point_in_polygon_handles_concave_rings_and_islands_and_picks_lowest_code_on_overlap(
    table,
):
    rings = [
        ("BB", 1, [(0, 0), (0, 6), (6, 6), (6, 4), (2, 4), (2, 2), (6, 2), (6, 0)]),
        ("BB", 2, [(-3.5, -3.5), (-3.1, -3.3), (-3.5, -3.1)]),
        ("AA", 1, [(5, 5), (9, 5), (9, 9), (5, 9)]),
    ]
    expected = [
        (-3.4, -3.3, "BB"),
        (-3.2, -3.48, None),
        (1.0, 3.0, "BB"),
        (2.0, -1.0, None),
        (2.0, 1.0, "BB"),
        (4.0, 3.0, None),
        (5.5, 5.5, "AA"),
    ]
    points_df = table(
        "latitude double, longitude double", [row[:2] for row in expected]
    )
    borders_df = table(LANDED_SCHEMAS["state_borders"], rings)
    assert set(
        collect_sorted_rows(
            with_containing_ring(points_df, borders_df, "state_code", "in")
        )
    ) == set(expected)
