"""Tests for per-key and running aggregates, Gram matrices and data quality checks against plain Python."""

from __future__ import annotations

import statistics
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, lit

from starmart.operators import aggregates, checks
from starmart.operators.gram import compute_gram_matrices
from starmart.operators.sequences import (
    running_last,
    running_max,
    running_sum,
    with_preceding_aggregates,
)
from tests.support import (
    NO_COALESCING,
    assert_same_rows,
    get_final_plan,
    largest_task_share,
    collect_sorted_rows,
    settings,
)


def test_max_row_per_key_returns_full_row_and_ranks_nulls_lowest(table):
    rows = [
        ("a", None, "z"),
        ("a", 1, "x"),
        ("a", 1, "y"),
        (None, None, None),
        ("b", 2, None),
    ]
    max_rows_df = aggregates.get_max_row_per_key(
        table("k string, n int, rest string", rows), ["k"], ["n"]
    )
    assert collect_sorted_rows(max_rows_df) == [
        (None, None, None),
        ("a", 1, "y"),
        ("b", 2, None),
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("k", col("id") % 2)
    top_df = aggregates.get_top_n_per_key(df, ["k"], [desc("id")], 2, "place")
    assert collect_sorted_rows(top_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "2, Partial" in get_final_plan(top_df)


def test_medians_are_exact_for_odd_and_even_counts(table):
    rng = Random(1)
    groups = {
        size: [float(rng.randrange(9)) for _ in range(size)] for size in (1, 2, 7, 40)
    }
    rows = [(k, value) for k, values in groups.items() for value in [*values, None]]
    medians_df = aggregates.compute_exact_median(
        table("k int, v double", rows), ["k"], "v", "median"
    )
    assert_same_rows(
        medians_df, [(k, statistics.median(values)) for k, values in groups.items()]
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_aggregates_span_block_boundaries(table, block_size):
    rng = Random(2)
    keys = ["a", "a", "b", None]
    values = [None, None, None, *range(5)]
    rows = [
        (rng.choice(keys), position, rng.choice(values))
        for position in range(-20, 130, 2)
    ]
    value_col = col("v")
    aggregated_df = with_preceding_aggregates(
        table("k string, at int, v int", rng.sample(rows, len(rows))),
        keys=["k"],
        block=floor(col("at") / block_size),
        order=["at"],
        last=running_last(value_col),
        total=running_sum(value_col),
        peak=running_max(value_col),
    )

    def aggregate_preceding(key, position):
        preceding = [
            v
            for k, row_position, v in rows
            if k == key and row_position < position and v is not None
        ]
        return (
            (preceding[-1], sum(preceding), max(preceding))
            if preceding
            else (None, None, None)
        )

    assert_same_rows(
        aggregated_df,
        [
            (k, position, v, *aggregate_preceding(k, position))
            for k, position, v in rows
        ],
    )


def test_hot_key_running_aggregate_is_distributed_across_tasks(spark):
    df = spark.range(60_000).withColumn("k", (col("id") > 0).cast("int"))
    with settings(spark, NO_COALESCING):
        aggregated_df = with_preceding_aggregates(
            df, ["k"], floor(col("id") / 100), ["id"], n=running_sum(lit(1))
        )
        assert largest_task_share(aggregated_df.filter("n = id - 1")) < 0.2


def test_gram_matrices_are_summed_across_tasks_and_batches(spark, table):
    dense = np.random.default_rng(3).integers(0, 3, size=(2, 40, 6)).astype(float)
    rows = [
        (group, np.flatnonzero(vector).tolist(), vector[vector > 0].tolist())
        for group, vectors in enumerate(dense)
        for vector in vectors
    ]
    expected = [
        (group, i, j, float(vectors[:, i] @ vectors[:, j]), int(cooccurrence_count))
        for group, vectors in enumerate(dense)
        for (i, j), cooccurrence_count in np.ndenumerate(
            np.sign(vectors).T @ np.sign(vectors)
        )
    ]
    vectors_df = table("group int, positions array<int>, values array<double>", rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert_same_rows(compute_gram_matrices(vectors_df), expected)


@pytest.mark.parametrize(
    ("ids", "missing"),
    [([], 0), (range(200), 0), ([0, 0, 2], 1), ([None, -1, 1, 4], 3)],
)
def test_missing_ids_are_counted(table, ids, missing):
    assert collect_sorted_rows(
        checks.count_missing_ids(table("id bigint", zip(ids)), "id")
    ) == [(len(ids), missing)]


def test_orphans_are_counted_per_row_ignoring_null_keys(table):
    child_df = table("c string", zip(["A", "a", "a", None]))
    parent_df = table("p string", zip("AAB"))
    assert collect_sorted_rows(
        checks.count_orphan_rows(child_df, "c", parent_df, "p")
    ) == [(3, 2)]


def test_profiling_distinguishes_null_blank_and_padded_values(table):
    df = table(
        "a string, b string", [(a, None) for a in (None, "", "  ", " 95", "95", "130")]
    )
    assert collect_sorted_rows(checks.profile_text_columns(df)) == [
        ("a", 1, 2, 1, 2, "130", "95", 3),
        ("b", 6, 0, 0, 0, None, None, None),
    ]
