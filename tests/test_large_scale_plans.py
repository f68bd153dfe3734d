"""Test every job at simulated scale, with size-based broadcasts off and low skew thresholds."""

from __future__ import annotations

import re

import pytest

from starmart.catalog import JOBS
from starmart.definitions import list_query_names, load_query
from starmart.operators import joins, pairs
from starmart.sources import keyed_table
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    check_selected_jobs,
    get_physical_plan,
    settings,
)

SLOW_OPERATOR_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"

# Allow a single-partition shuffle only for global aggregates, which send one partial row per task.
SINGLE_PARTITION_PATTERN = r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])"


def assert_distributed(df):
    plan = get_physical_plan(df)
    assert not re.search(SLOW_OPERATOR_PATTERN, plan)
    assert not re.search(SINGLE_PARTITION_PATTERN, plan)


@pytest.fixture(scope="module")
def large_scale_runs(request, spark, awkward_dir):
    """Run the selected jobs, checking their results and the plan of every DataFrame they write."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    original_plan_cuts = pairs._plan_cuts

    def check_plan_and_get_writer(df):
        assert_distributed(df)
        return original_write(df)

    def check_job(name):
        result_df = JOBS[name](spark, awkward_dir)
        assert_distributed(result_df)
        if name in list_query_names():
            assert_matches_sql(result_df, awkward_dir, load_query(name))

    with settings(spark, NO_BROADCAST), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        patch.setattr(joins, "ROWS_PER_SALT", 3)
        patch.setattr(
            pairs,
            "_plan_cuts",
            lambda *args: original_plan_cuts(*args[:-1], pairs_per_tile=40),
        )
        patch.setattr(keyed_table, "BUCKET_BYTES", 8192)
        patch.setattr(dataframe_cls, "write", property(check_plan_and_get_writer))
        return check_selected_jobs(request, spark, check_job)


@pytest.mark.parametrize("name", JOBS)
def test_job_is_correct_and_distributed_at_scale(large_scale_runs, name):
    large_scale_runs[name].result()


def test_single_partition_pattern_detects_unpartitioned_window(spark):
    numbered_df = spark.range(10).selectExpr("row_number() OVER (ORDER BY -id)")
    assert re.search(SINGLE_PARTITION_PATTERN, get_physical_plan(numbered_df))


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("name_lifecycle", "source_file"),
        ("name_match_coverage", "latitude"),
        ("storm_summary", "rec_identifier"),
        ("storm_category_changes", "remarks"),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, name, unread):
    assert unread not in get_physical_plan(JOBS[name](spark, small_dir))


def test_position_filter_is_pushed_down_to_scan(spark, small_dir):
    plan = get_physical_plan(JOBS["track_state_geocode"](spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(latitude", plan)
