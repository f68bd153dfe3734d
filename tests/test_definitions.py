"""Test that each job with a SQL definition returns the same columns and rows as that query."""

from __future__ import annotations

import pytest

from starmart.catalog import JOBS
from starmart.definitions import list_query_names, load_query
from tests.support import assert_matches_sql, check_selected_jobs


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def comparisons(request, spark):
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def check_job(name):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, load_query(name))

    return check_selected_jobs(request, spark, check_job)


@pytest.mark.parametrize("name", [name for name in JOBS if name in list_query_names()])
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
