"""Test that name count aggregation scales its partitions with key cardinality, using synthetic rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, count, length, when

from starmart.feeds import name_revisions
from starmart.operators import aggregates
from starmart.quality.names import name_counts
from starmart.workspace import materialize
from tests.landed import at_hour
from tests.support import largest_task_share, get_physical_plan, collect_sorted_rows

NUM_KEYS = 20_000


@pytest.fixture
def births(spark, monkeypatch):
    """Return one row per key, with enough keys for twenty tasks."""
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", NUM_KEYS // 20)
    df = spark.range(0, NUM_KEYS, numPartitions=2).selectExpr(
        "'AA' AS birth_state_code",
        "'F' AS gender",
        "2001 AS birth_year",
        "concat('n', id) AS birth_name",
        "5L AS births",
    )
    # Materialize so that Spark does not drop the constant columns from the grouping key.
    return materialize(df, "births")


@pytest.fixture
def written_plans(births, monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_getter = type(births).write.fget

    def write_spy(df):
        plans.append(get_physical_plan(df))
        return original_getter(df)

    monkeypatch.setattr(type(births), "write", property(write_spy))
    return plans


def summing_tasks(plan: str) -> int:
    """Return the partition count of the shuffle before the partial sum, or 0 if there is none."""
    match = re.search(r"partial_sum.*\n.*Exchange hashpartitioning\(.*, (\d+)\)", plan)
    return int(match[1]) if match else 0


def test_name_counts_repartition_keys_evenly_before_aggregation(births):
    counts = name_counts(births)
    assert summing_tasks(get_physical_plan(counts)) >= 19
    assert largest_task_share(counts) < 0.07
    assert collect_sorted_rows(counts) == sorted(
        ("AA", "F", 2001, f"n{n}", 5, 1) for n in range(NUM_KEYS)
    )


def test_hot_key_is_partially_aggregated_before_shuffle(births):
    skewed_df = births.select(
        when(length("birth_name") == 2, col("birth_name")).alias("key")
    )
    counts = aggregates.aggregate_high_cardinality(
        skewed_df, ["key"], count("*").alias("rows")
    )
    assert re.search(r"partial_count.*\n(?!.*Exchange)", get_physical_plan(counts))
    assert collect_sorted_rows(counts) == [
        (None, NUM_KEYS - 10),
        *[(f"n{n}", 1) for n in range(10)],
    ]


def test_count_history_repartitions_before_aggregating_initial_counts(
    births, table, written_plans
):
    change = table(
        "births bigint, issued_at timestamp_ntz, revision_id bigint",
        [(9, at_hour(0), 1)],
    )
    valid_revisions = (
        births.filter("birth_name = 'n0'").drop("births").crossJoin(change)
    )
    history = name_revisions.build_count_history(births, valid_revisions)
    assert max(map(summing_tasks, written_plans)) >= 19
    assert collect_sorted_rows(history.groupBy("version", "births").count()) == [
        (1, 5, NUM_KEYS),
        (2, 9, 1),
    ]


def test_count_table_load_repartitions_before_aggregation(
    spark, births, written_plans, tmp_path
):
    count_table = name_revisions.NameCountTable(spark, str(tmp_path))
    count_table.load(births)
    assert max(map(summing_tasks, written_plans)) >= 19
    assert collect_sorted_rows(count_table.read().groupBy("births").count()) == [
        (5, NUM_KEYS)
    ]
