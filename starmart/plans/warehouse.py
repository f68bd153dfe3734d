"""Warehouse storage: one directory per published table, plus a build log."""

from __future__ import annotations

import re
import uuid
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from starmart.plans.wind_scale import WIND_SCALE_SCHEMA
from starmart.sources import folders
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.literal import create_local_dataframe
from starmart.sources.parquet import write_parquet
from starmart.workspace import run_concurrently

FILE_FORMATS = ("csv", "csv.gz", "parquet")

# CSV files have no header, so readers depend on these columns and their order.
TABLE_SCHEMAS = {
    "state_ref": "state_code string, state_name string, state_id bigint",
    "wind_scale_ref": WIND_SCALE_SCHEMA,
    "baby_names_fact": (
        "baby_name_id bigint, birth_year int, popularity bigint, birth_state_code string, "
        "gender string, birth_name string"
    ),
    "storms_by_name_dim": (
        "storm_id string, storm_name string, associated_records int, storm_date string, "
        "storm_time string, rec_identifier string, storm_type string, latitude string, "
        "longitude string, max_sustained_wind_kt float, minimum_pressure_mbar string, "
        "storm_state_code string, storm_year int, cyclone_num string, basin string"
    ),
    "storms_location_dim": (
        "location_id bigint, storm_id string, storm_name string, storm_year int, "
        "storm_type string, storm_state_code string"
    ),
    "storms_severity_dim": (
        "severity_id bigint, storm_id string, storm_name string, storm_year int, category int, "
        "max_sustained_wind_kt float"
    ),
    "storms_metadata_fact": (
        "storm_meta_id bigint, storm_id string, storm_name string, storm_year int, "
        "severity_id bigint, category int, location_id bigint, storm_state_code string"
    ),
    "storms_baby_names_fact": (
        "storm_baby_name_id bigint, baby_name_id bigint, storm_meta_id bigint, storm_id string, "
        "storm_name string, storm_year int, category int, storm_state_code string, "
        "birth_year int, birth_name string, popularity bigint, birth_state_code string, "
        "gender string"
    ),
}

# The surrogate key column of each table that has one. Keys start at 0 and have no gaps.
SURROGATE_KEYS = {
    "state_ref": "state_id",
    "baby_names_fact": "baby_name_id",
    "storms_location_dim": "location_id",
    "storms_severity_dim": "severity_id",
    "storms_metadata_fact": "storm_meta_id",
    "storms_baby_names_fact": "storm_baby_name_id",
}


# An extension (incremental load) may update rows in these tables, so it rewrites them in full.
# All other tables are append-only.
REWRITTEN_TABLES = ("storms_location_dim", "storms_severity_dim")

_EXTENSION_PREFIX = "with-"


class IncompleteBuildError(RuntimeError):
    """The latest build has not published all tables, so they may be inconsistent."""


class Warehouse:
    """Tables published under one directory, as headerless CSV or as Parquet (smaller and faster).

    `file_format` defaults to the latest build's format, or to gzipped CSV if there is no build. The
    main fact table is denormalized, so uncompressed it is far larger than the sources.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str | None = None
    ) -> None:
        if file_format and file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.folder = folder
        self.ledger = BuildLog(spark, f"{folder}/_ledger")
        self.file_format = file_format or self.ledger.file_format() or "csv.gz"

    def publish(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with `df`, also saving its schema if it has undeclared extra columns."""
        self.write_files(df, f"{self.folder}/{table}")
        if len(df.columns) > len(StructType.fromDDL(TABLE_SCHEMAS[table])):
            df.limit(0).write.parquet(f"{self.folder}/{table}/_columns/table")

    def extend(self, load_id: str, tables: dict[str, DataFrame]) -> None:
        """Atomically commit an incremental load to multiple tables.

        Rows go to a subdirectory of each table and become visible only once the build log lists it.
        """
        if not re.fullmatch(r"\w+", load_id):
            raise ValueError(
                f"a load is named with letters, digits and underscores, not {load_id!r}"
            )
        extension_name = f"{load_id}-{uuid.uuid4().hex}"
        write_tasks = [
            partial(
                self.write_files,
                df,
                f"{self.folder}/{table}/_extensions/{extension_name}",
            )
            for table, df in tables.items()
        ]
        run_concurrently(self.spark, *write_tasks)
        self.ledger.record_extension(extension_name)

    def write_files(self, df: DataFrame, path: str) -> None:
        """Overwrite `path` with `df` in the warehouse's file format."""
        if self.file_format == "parquet":
            write_parquet(df, path)
        else:
            write_csv(df, path, gzip=self.file_format == "csv.gz")

    def read(self, table: str) -> DataFrame:
        """Read one table; see `snapshot`."""
        return self.snapshot(table)[table]

    def snapshot(self, *tables: str) -> dict[str, DataFrame]:
        """Read a consistent snapshot of `tables` (default: all). Raise if the build is incomplete."""
        if missing := self.ledger.unfinished():
            raise IncompleteBuildError(
                f"{self.folder} lacks {', '.join(missing)}; resume its build"
            )
        extensions = self.ledger.extensions()
        return {
            table: self.read_files(table, *extensions)
            for table in tables or TABLE_SCHEMAS
        }

    def read_files(self, table: str, *extensions: str) -> DataFrame:
        """Read a table's files with its schema, without checking that the build is complete."""
        table_dir = f"{self.folder}/{table}"
        schema = TABLE_SCHEMAS[table]
        if folders.is_folder(self.spark, f"{table_dir}/_columns"):
            schema = self.spark.read.parquet(f"{table_dir}/_columns/table").schema
        extension_paths = [f"{table_dir}/_extensions/{name}" for name in extensions]
        paths = [
            table_dir,
            *(path for path in extension_paths if folders.is_folder(self.spark, path)),
        ]
        paths = paths[-1:] if table in REWRITTEN_TABLES else paths
        if self.file_format == "parquet":
            return self.spark.read.schema(schema).parquet(*paths)
        # Only state_ref comes from a source format that allows multiline values.
        return read_csv(self.spark, paths, schema, line_breaks=table == "state_ref")

    def inventory(self) -> DataFrame:
        """Return each table's row count and surrogate key range, read from the published files."""

        def compute_table_stats(table: str, df: DataFrame) -> DataFrame:
            id_col = (
                col(SURROGATE_KEYS[table])
                if table in SURROGATE_KEYS
                else lit(None).cast("bigint")
            )
            return df.agg(
                lit(table).alias("table_name"),
                count("*").alias("row_count"),
                F.min(id_col).alias("min_id"),
                F.max(id_col).alias("max_id"),
            )

        return reduce(
            DataFrame.unionByName, starmap(compute_table_stats, self.snapshot().items())
        )

    def provenance(self) -> DataFrame:
        """Return each table's row count and the run of the completed build that published it."""
        runs_df = create_local_dataframe(
            self.spark,
            self.ledger.finished().items(),
            "table_name string, published_in_run int",
        )
        return (
            self.inventory()
            .select("table_name", "row_count")
            .join(runs_df, "table_name", "left")
        )


class BuildLog:
    """A durable log of which tables the latest build has completed.

    The log is a directory of empty marker files named `<build>.<run>.<event>`. A run's first event
    is its file format, and each later event is a fully written table. A new build therefore
    invalidates all earlier entries with a single marker, before it modifies any table. An extension
    (incremental load) of a completed build is logged as a run with a single event.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def finished(self) -> dict[str, int]:
        """Map each completed table to the 1-based number of the run that published it."""
        return {
            event: run for run, event in self._latest()[1] if event in TABLE_SCHEMAS
        }

    def unfinished(self) -> list[str]:
        """List the tables the latest build has yet to publish; empty if no build has started."""
        events = {event for _, event in self._latest()[1]}
        return [table for table in TABLE_SCHEMAS if events and table not in events]

    def extensions(self) -> list[str]:
        """List the latest build's extensions, oldest first, each as `<load_id>-<attempt>`."""
        events = [event for _, event in sorted(self._latest()[1])]
        return [
            event.removeprefix(_EXTENSION_PREFIX)
            for event in events
            if event.startswith(_EXTENSION_PREFIX)
        ]

    def file_format(self) -> str | None:
        """Return the latest build's file format, or None if there is no build."""
        return next(
            (event for _, event in self._latest()[1] if event in FILE_FORMATS), None
        )

    def start_run(self, file_format: str, new_build: bool) -> None:
        """Record the start of a new build, or of a run that resumes the latest build."""
        build, events = self._latest()
        if new_build or not events:
            self._put(build + 1, 1, file_format)
        elif file_format == self.file_format():
            self._put(build, max(events)[0] + 1, file_format)
        else:
            raise ValueError(
                f"a build begun as {self.file_format()} cannot go on as {file_format}"
            )

    def record(self, table: str) -> None:
        """Record that the current run has published `table`."""
        build, events = self._latest()
        self._put(build, max(events)[0], table)

    def record_extension(self, name: str) -> None:
        """Commit an extension by recording that all its files have been written."""
        build, events = self._latest()
        self._put(build, max(events)[0] + 1, _EXTENSION_PREFIX + name)

    def _latest(self) -> tuple[int, list[tuple[int, str]]]:
        """Return the latest build's number (0 if there is none) and its (run, event) entries."""
        entries = [
            name.split(".", 2)
            for name in folders.list_entries(self._spark, self._folder)
        ]
        latest_build = max((int(build) for build, _, _ in entries), default=0)
        return latest_build, [
            (int(run), event)
            for build, run, event in entries
            if int(build) == latest_build
        ]

    def _put(self, build: int, run: int, event: str) -> None:
        folders.put_marker(self._spark, f"{self._folder}/{build:06d}.{run:03d}.{event}")
