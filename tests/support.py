"""Test helpers for comparing DataFrames and running the reference SQL definitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from starmart.definitions import load_query
from starmart.sources.landing import LANDED_SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def parametrize_data_dir(*datasets: str) -> pytest.MarkDecorator:
    """Parametrize `data_dir` over the given datasets: small, medium, large, awkward or empty."""
    return pytest.mark.parametrize("data_dir", datasets, indirect=True)


def check_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run `check` on the `name` parameter of every selected test that uses the requesting fixture.

    Jobs run concurrently because a single job on small data leaves most cores idle.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(check), name)
            for name in job_names
        }


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the landed tables in `data_dir` with DuckDB; return Spark-style dtypes and the rows."""
    with duckdb.connect() as connection:
        for table in LANDED_SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def query_definition(
    data_dir: str, name: str, query: str = "SELECT * FROM defined"
) -> list[tuple]:
    """Run `query` with the SQL definition of `name` available as the CTE `defined`."""
    return run_sql(data_dir, f"WITH defined AS ({load_query(name)}) {query}")[1]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, then by their float values, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(v is not None, None if isinstance(v, float) else v) for v in row]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a small floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
        assert len(got) == len(wanted)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a SQL query."""
    expected_dtypes, expected_rows = run_sql(data_dir, query)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of a DataFrame's rows in its largest output partition."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
