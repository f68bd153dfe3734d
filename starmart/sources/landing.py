"""Landing layer: unmodified raw inputs, each stored as a Parquet table in the data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import folders

STORM_COLUMNS = (
    "storm_id",
    "storm_name",
    "associated_records",
    "storm_date",
    "storm_time",
    "rec_identifier",
    "storm_type",
    "latitude",
    "longitude",
    "max_sustained_wind_kt",
    "minimum_pressure_mbar",
    "storm_state_code",
)

LANDED_SCHEMAS = {
    "name_lines": "source_file string, raw_line string",
    "storm_tracks": ", ".join(f"{column} string" for column in STORM_COLUMNS),
    "state_list": "code string, state string, abbrev string",
    "state_borders": (
        "state_code string, ring_no int, vertices array<struct<latitude:double,longitude:double>>"
    ),
    "track_archive_lines": "source_file string, line_no bigint, raw_line string",
    "track_updates": (
        "update_id bigint, issued_at timestamp_ntz, change_type string, storm_id string, "
        "observed_at timestamp_ntz, storm_name string, storm_type string, latitude double, "
        "longitude double, wind_kt int, pressure_mbar int, remarks string"
    ),
    "name_revisions": (
        "revision_id bigint, issued_at timestamp_ntz, change_type string, "
        "birth_state_code string, gender string, birth_year int, birth_name string, "
        "popularity bigint"
    ),
}


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a file or a directory."""
    return spark.read.schema(LANDED_SCHEMAS[table]).parquet(_path(data_dir, table))


def read_derived(
    spark: SparkSession, data_dir: str, table: str, source_table: str
) -> DataFrame | None:
    """Read a derived table that a job wrote to `data_dir`, or return None if it does not exist.

    Raise `RuntimeError` if the table is incomplete or older than the landed `source_table`.
    """
    path = f"{data_dir}/{table}"
    if not folders.is_folder(spark, path):
        return None
    success_marker = folders.list_entries(spark, f"{path}/_SUCCESS")
    source_mtime = get_landed_modification_time(spark, data_dir, source_table)
    if (
        not success_marker
        or folders.get_modification_time(spark, f"{path}/_SUCCESS") < source_mtime
    ):
        raise RuntimeError(
            f"{path} is incomplete or older than {source_table}; run {table} again"
        )
    return spark.read.parquet(path)


def write_landed(df: DataFrame, data_dir: str, table: str) -> None:
    """Create a landed table from `df`, which must have its columns. Fail if the table exists."""
    df.write.parquet(_path(data_dir, table))


def get_landed_size_bytes(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> int:
    """Return the total on-disk size of the given landed tables."""
    return sum(
        folders.get_size_in_bytes(spark, _path(data_dir, table)) for table in tables
    )


def get_landed_modification_time(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return the modification time of a landed table's newest file, in milliseconds."""
    return folders.get_modification_time(spark, _path(data_dir, table))


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"
