"""Test approximate aggregates, samples and previews against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import pytest

from starmart.analytics import jobs
from starmart.plans.jobs import storm_date_preview
from starmart.quality.names import load_landed_births
from tests.support import (
    query_definition,
    parametrize_data_dir,
    collect_sorted_rows,
    run_sql,
)

NAME_ROWS_SQL = (
    "SELECT birth_state_code, gender, birth_year, birth_name, popularity FROM defined"
)


@parametrize_data_dir("medium", "awkward", "empty")
def test_approx_distinct_names_are_within_five_percent_at_every_grouping_level(
    spark, data_dir
):
    names_by_group = defaultdict(list)
    for state, _, year, name, _ in query_definition(
        data_dir, "valid_name_lines", NAME_ROWS_SQL
    ):
        for group_key in product([state, None], [year // 10 * 10, None]):
            names_by_group[group_key].append(name)
    rows = collect_sorted_rows(jobs.approx_distinct_names(spark, data_dir))
    assert len(rows) == len(names_by_group)
    for state, decade, line_count, estimate in rows:
        assert line_count == len(names_by_group[state, decade])
        assert estimate == pytest.approx(
            len(set(names_by_group[state, decade])), rel=0.05, abs=2
        )


@parametrize_data_dir("large", "awkward", "empty")
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = (
        "SELECT birth_year, gender, list(popularity ORDER BY popularity) FROM defined"
    )
    groups = query_definition(
        data_dir, "valid_name_lines", f"{query} GROUP BY ALL ORDER BY 1, 2"
    )
    rows = collect_sorted_rows(jobs.approx_popularity_quantiles(spark, data_dir))
    for (year, gender, counts), row in zip(groups, rows, strict=True):
        assert row[:3] == (year, gender, len(counts))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in counts
            assert bisect_left(counts, estimate) <= (quantile + 0.005) * len(counts) + 1
            assert (
                bisect_right(counts, estimate) >= (quantile - 0.005) * len(counts) - 1
            )


@parametrize_data_dir("medium", "awkward", "empty")
def test_stratified_sample_represents_every_stratum(spark, data_dir):
    def get_stratum(row):
        return row[0], row[2] // 10

    population = {row[:5] for row in query_definition(data_dir, "name_counts")}
    stratum_sizes = Counter(map(get_stratum, population))
    sample = collect_sorted_rows(jobs.births_stratified_sample(spark, data_dir))
    assert len({row[:5] for row in sample} & population) == len(sample)
    assert Counter(map(get_stratum, sample)) == {
        key: min(size, 20) for key, size in stratum_sizes.items()
    }
    assert all(row[5] == max(stratum_sizes[get_stratum(row)] / 20, 1) for row in sample)
    for predicate in (lambda row: row[1] == "F", lambda row: row[4] > 20):
        error = sum(row[5] for row in sample if predicate(row)) - sum(
            map(predicate, population)
        )
        assert abs(error) * math.sqrt(len(sample)) <= 4 * len(population)


@parametrize_data_dir("awkward", "empty")
def test_preview_returns_up_to_ten_raw_dates(spark, data_dir):
    source_dates = Counter(run_sql(data_dir, "SELECT storm_date FROM storm_tracks")[1])
    preview_dates = Counter(collect_sorted_rows(storm_date_preview(spark, data_dir)))
    assert preview_dates.total() == min(10, source_dates.total())
    assert preview_dates <= source_dates
