"""Test that loads limit sorting and intermediate disk usage, using synthetic data."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from starmart.operators import keys
from starmart.plans.jobs import storms_baby_names_fact
from starmart.plans.names import baby_names_fact
from starmart.sources import folders, raw_files
from starmart.sources.landing import read_landed
from starmart.workspace import new_scratch_dir, scratch_scope
from tests.landed import make_name_line, make_track_row
from tests.support import collect_sorted_rows


def get_last_plan(spark) -> str:
    """Return the physical plan of the most recent query or write across all sessions."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription()


@pytest.mark.parametrize("states", [51, 100])
def test_staging_partitions_lines_by_state_without_sorting(spark, land, states):
    lines = [
        make_name_line("Anna", 2001, n, state=f"S{n % states}") for n in range(500)
    ]
    original_conf = spark.conf.getAll
    path = raw_files.stage_table(spark, land(name_lines=lines), "name_lines")
    plan = get_last_plan(spark)
    assert "WriteFiles" in plan and "Sort" not in plan
    assert collect_sorted_rows(
        spark.read.text(path).select("source_file", "value")
    ) == sorted(lines)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("count", [2000, 4000])
def test_sort_partition_size_stays_bounded_as_input_grows(
    spark, land, monkeypatch, count
):
    monkeypatch.setattr(keys, "ROWS_PER_RANGE", 100)
    data_dir = land(
        name_lines=[make_name_line("Anna", 2001, n) for n in reversed(range(count))]
    )
    fact_df = baby_names_fact(read_landed(spark, data_dir, "name_lines"))
    assert max(pq.read_metadata(file).num_rows for file in fact_df.inputFiles()) < 200
    assert collect_sorted_rows(fact_df) == [
        (n, 2001, n, "AA", "F", "anna") for n in range(count)
    ]


def test_main_fact_intermediate_tables_use_under_two_bytes_per_line(
    spark, land, tmp_path
):
    lines = [
        make_name_line(f"Anna{n % 2}", 1925 + n // 1000, 5 + n % 37)
        for n in range(100_000)
    ]
    data_dir = land(name_lines=lines, storm_tracks=[make_track_row(name="ANNA0")])
    with scratch_scope(spark):
        fact_df = storms_baby_names_fact(spark, data_dir, str(tmp_path))
        scratch_root = new_scratch_dir(spark, "any").rpartition("/")[0]
        assert folders.get_size_in_bytes(spark, scratch_root) < 2 * len(lines)
    assert [row[0] for row in collect_sorted_rows(fact_df.select("baby_name_id"))] == [
        n for n in range(len(lines)) if n % 1000 < 500
    ]
