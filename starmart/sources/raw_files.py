"""Readers and writers for the three source file formats: JSON, text and CSV.

Each reader returns the columns of the corresponding landed table, and each writer exports that
table in its source format.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from starmart.sources import folders
from starmart.sources.csv import GZIP_OPTIONS, read_by_header, write_csv
from starmart.sources.landing import STORM_COLUMNS, read_landed, write_landed
from starmart.workspace import run_concurrently, new_scratch_dir, clone_session

log = logging.getLogger(__name__)

# Maps column names to field names in the state JSON records.
STATE_FIELDS = {"state": "State", "abbrev": "Abbrev", "code": "Code"}

# Maps column names to storm CSV header names, where they differ.
STORM_HEADER = {
    "max_sustained_wind_kt": "max_sustained_wind(kt)",
    "minimum_pressure_mbar": "minimum_pressure(mbar)",
}
DEFAULT_STORM_LAYOUT = tuple(
    STORM_HEADER.get(column, column) for column in STORM_COLUMNS
)

# A directory may also contain the other sources. Name files end in .txt (case-insensitive),
# optionally followed by a compression suffix.
_NAME_FILE_GLOB = "*.[Tt][Xx][Tt]{,.gz,.bz2,.zst,.lz4,.snappy,.deflate}"

# Keeping one writer open per state lets a task avoid sorting by state, which could spill.
# If a task sees more source files than this limit, Spark sorts the remaining rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 64}


@dataclass(frozen=True)
class RawFiles:
    """Paths of the warehouse's sources. Each is a file, a directory or a glob pattern.

    Set `further_columns` to keep storm file columns beyond the standard twelve.
    """

    states: str
    names: str
    storms: str
    further_columns: bool = False


def read_state_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a multiline JSON array of states, keeping empty strings. Fail on malformed input."""
    schema = ", ".join(f"{field} string" for field in STATE_FIELDS.values())
    states = spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
    return states.toDF(*STATE_FIELDS).select("code", "state", "abbrev")


def get_name_file_options(spark: SparkSession, path: str) -> dict[str, object]:
    """Return recursive reader options, with a name file filter only if `path` is a directory."""
    filter_options = (
        {"pathGlobFilter": _NAME_FILE_GLOB} if folders.is_folder(spark, path) else {}
    )
    return {"recursiveFileLookup": True, **filter_options}


def read_name_files(spark: SparkSession, path: str) -> DataFrame:
    """Read name files into one DataFrame of lines, logging a warning if other files are skipped."""
    lines = spark.read.options(**get_name_file_options(spark, path)).text(path)
    unfiltered = spark.read.text(path, recursiveFileLookup=True)
    if skipped := sorted(set(unfiltered.inputFiles()) - set(lines.inputFiles())):
        log.warning(
            "%d files are not read as name files, such as %s", len(skipped), skipped[:5]
        )
    return lines.select("_metadata.file_name", "value").toDF("source_file", "raw_line")


def read_storm_csv(
    spark: SparkSession, path: str | list[str], further: bool = False
) -> DataFrame:
    """Read storm CSV files with varying layouts as strings. Set `further` to keep extra columns."""
    df = read_by_header(spark, path, [*DEFAULT_STORM_LAYOUT, *STORM_HEADER], further)
    # Files may also use the table's column names as their wind and pressure headers.
    coalesced = {
        header: coalesce(df[header], df[column])
        for column, header in STORM_HEADER.items()
    }
    df = df.withColumns(coalesced).drop(*STORM_HEADER)
    return df.toDF(*STORM_COLUMNS, *df.columns[len(STORM_COLUMNS) :])


def open_sources(spark: SparkSession, sources: RawFiles) -> dict[str, DataFrame]:
    """Read the sources, keyed by landed table name. Fail fast on a bad path or storm header."""
    return {
        "state_list": read_state_json(spark, sources.states),
        "storm_tracks": read_storm_csv(spark, sources.storms, sources.further_columns),
        "name_lines": read_name_files(spark, sources.names),
    }


def ingest_raw_files(spark: SparkSession, sources: RawFiles, data_dir: str) -> None:
    """Ingest the raw files into new landed tables for states, name lines and storm rows."""
    for table, df in open_sources(spark, sources).items():
        write_landed(df, data_dir, table)


def write_state_json(states: DataFrame, path: str) -> None:
    """Write the small, static state list as a single JSON array with one record per line."""
    record = to_json(
        struct(*[col(column).alias(field) for column, field in STATE_FIELDS.items()])
    )
    sorted_records = sort_array(
        collect_list(struct("state", "code", record.alias("record")))
    )
    document = format_string("[\n%s\n]", array_join(sorted_records["record"], ",\n"))
    states.agg(document).write.text(path)


def write_name_files(
    lines: DataFrame, path: str, by: str = "source_file", gzip: bool = False
) -> None:
    """Overwrite `path` with name lines as text, partitioned by the `by` column.

    There is no shuffle, so write parallelism matches read parallelism.
    """
    line = col("raw_line")
    # A byte order mark at the start of a file would be lost on read. Prefix it with a space,
    # which is trimmed later.
    escaped_line = when(line.startswith("\ufeff"), concat(lit(" "), line)).otherwise(
        line
    )
    writer = lines.select(by, escaped_line).write.mode("overwrite").partitionBy(by)
    writer.options(**(GZIP_OPTIONS if gzip else {})).text(path)


def write_storm_csv(
    tracks: DataFrame, path: str, by: str | None = None, gzip: bool = False
) -> None:
    """Write storm rows as CSV with the standard header, partitioned by the `by` column if given."""
    renamed = tracks.withColumnsRenamed(STORM_HEADER)
    write_csv(renamed, path, header=True, by=[by] if by else [], gzip=gzip)


_WRITERS = {
    "state_list": write_state_json,
    "name_lines": partial(write_name_files, gzip=True),
    "storm_tracks": partial(write_storm_csv, gzip=True),
}


def stage_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export a landed table to a scratch directory in its source format and return the path."""
    path = new_scratch_dir(spark, table)
    _WRITERS[table](
        read_landed(clone_session(spark, _CONCURRENT_WRITER_CONF), data_dir, table),
        path,
    )
    return path


def stage_all(spark: SparkSession, data_dir: str) -> RawFiles:
    """Export the three landed tables that a warehouse is built from."""
    return RawFiles(
        *run_concurrently(
            spark,
            lambda: stage_table(spark, data_dir, "state_list"),
            lambda: stage_table(spark, data_dir, "name_lines"),
            lambda: stage_table(spark, data_dir, "storm_tracks"),
        )
    )
