"""Streaming file sources that read from inbox directories."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starmart.sources import folders, raw_files
from starmart.sources.landing import (
    LANDED_SCHEMAS,
    get_landed_modification_time,
    get_landed_size_bytes,
    read_landed,
)
from starmart.sources.literal import create_local_dataframe
from starmart.workspace import run_concurrently

# Limits the micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 * 1024**3

DEFAULT_DELIVERY_COUNT = 3


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )


def name_line_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the lines of incoming name files as a `raw_line` column."""
    options = raw_files.get_name_file_options(spark, inbox)
    return _create_stream_reader(spark).options(**options).text(inbox).toDF("raw_line")


def storm_file_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the `path` of incoming storm CSV files, whose column layouts may differ."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        _create_stream_reader(spark)
        .format("binaryFile")
        .schema(schema)
        .load(inbox)
        .select("path")
    )


def read_storm_batch(files_df: DataFrame) -> DataFrame:
    """Read the files in a `storm_file_stream` micro-batch, resolving columns by header."""
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        for (path,) in files_df.select("path").collect()
    ]
    if not paths:
        return create_local_dataframe(
            files_df.sparkSession, [], LANDED_SCHEMAS["storm_tracks"]
        )
    return raw_files.read_storm_csv(files_df.sparkSession, paths)


def track_update_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the storm update feed from incoming Parquet files."""
    return (
        _create_stream_reader(spark)
        .schema(LANDED_SCHEMAS["track_updates"])
        .parquet(inbox)
    )


STREAM_READERS = {
    "name_lines": name_line_stream,
    "storm_tracks": storm_file_stream,
    "track_updates": track_update_stream,
}


def backfill(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    stream_dir: str,
    start_queries: Callable[..., Sequence[StreamingQuery]],
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Backfill a stream by replaying landed tables through inboxes under `stream_dir`.

    `start_queries` takes one stream per table and is called once per delivery, so the queries stop
    after each delivery and restart from their checkpoints. Rerunning a backfill resumes it, but
    raises if a landed table has changed, because new rows cannot be distinguished from old ones.
    """
    staging_dir = f"{stream_dir}/waiting"
    inbox = f"{stream_dir}/inbox"

    def stage_table(table: str) -> None:
        fingerprint = f"{get_landed_size_bytes(spark, data_dir, [table])}-{get_landed_modification_time(spark, data_dir, table)}"
        markers = folders.list_entries(spark, f"{stream_dir}/_taken/{table}")
        if not markers:
            df = read_landed(spark, data_dir, table)
            _write_deliveries(table, df, f"{staging_dir}/{table}", delivery_count)
            folders.make_dirs(spark, f"{inbox}/{table}")
            folders.put_marker(spark, f"{stream_dir}/_taken/{table}/{fingerprint}")
        elif markers != [fingerprint]:
            raise RuntimeError(
                f"{table} has changed since it was taken in; "
                f"put new files in {inbox}/{table}, or start in a new folder"
            )

    run_concurrently(spark, *[partial(stage_table, table) for table in tables])
    streams = [STREAM_READERS[table](spark, f"{inbox}/{table}") for table in tables]
    for delivery_id in range(delivery_count):
        for table in tables:
            if f"delivery={delivery_id}" in folders.list_entries(
                spark, f"{staging_dir}/{table}"
            ):
                source_dir = f"{staging_dir}/{table}/delivery={delivery_id}"
                folders.move(
                    spark, source_dir, f"{inbox}/{table}/delivery-{delivery_id}"
                )
        for query in start_queries(*streams):
            query.awaitTermination()


def _write_deliveries(
    table: str, df: DataFrame, path: str, delivery_count: int
) -> None:
    """Split rows across `delivery_count` directories in one pass, in the table's source format."""
    deliveries_df = df.withColumn(
        "delivery", monotonically_increasing_id() % delivery_count
    )
    if table == "name_lines":
        raw_files.write_name_files(deliveries_df, path, by="delivery")
    elif table == "storm_tracks":
        raw_files.write_storm_csv(deliveries_df, path, by="delivery")
    else:
        deliveries_df.write.parquet(path, mode="overwrite", partitionBy="delivery")
