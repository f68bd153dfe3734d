"""Shared fixtures: the Spark session and the landed table directories used as job input."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from starmart.session import session_builder
from starmart.sources.literal import create_local_dataframe
from tests.awkward import generate_edge_case_tables
from tests.landed import write_landed


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("starmart-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the time zone, so test in one with daylight saving time.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_landed(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_landed(tmp_path_factory.mktemp("empty"), state_list=[])


@pytest.fixture
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the directory selected by the test's `parametrize_data_dir` mark."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def land(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new landing directory."""
    return lambda **tables: write_landed(tmp_path_factory.mktemp("landed"), **tables)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)
