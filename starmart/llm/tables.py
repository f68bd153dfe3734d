"""Input table readers and DataFrame utilities shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json

from starmart.sources import folders
from starmart.workspace import materialize, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` in the shared directory and clean up the shuffle files this produces.

    Spark otherwise retains shuffle files until the next garbage collection, so a multi-step job
    would need local disk for all of them at once. Only the call that enables cleanup disables it
    again, so overlapping calls leave the session config unchanged.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    if previous_value == "true":
        return materialize(rows, label)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_or_materialize(
    spark: SparkSession, table_dir: str, build_table: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table in `table_dir`, building it only if no previous attempt was committed.

    Each attempt writes to its own directory and is committed by a marker file. Intermediate data
    materialized by `build_table` is deleted as soon as the table is written.
    """
    committed_attempts = folders.list_entries(spark, f"{table_dir}/finished")
    attempt_id = committed_attempts[0] if committed_attempts else uuid.uuid4().hex
    if not committed_attempts:
        with scratch_scope(spark):
            build_table().write.parquet(f"{table_dir}/{attempt_id}")
        folders.put_marker(spark, f"{table_dir}/finished/{attempt_id}")
    return spark.read.parquet(f"{table_dir}/{attempt_id}")


def get_input_version(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Return a fingerprint of the input tables' paths, sizes and modification times."""
    paths = [f"{data_dir}/{table}.parquet" for table in tables]
    file_stats = [
        (
            folders.get_size_in_bytes(spark, path),
            folders.get_modification_time(spark, path),
        )
        for path in paths
    ]
    return xxhash.xxh3_64_hexdigest(repr((paths, file_stats)).encode())


def column(name: str) -> Column:
    """Return a quoted column reference, so that `name` may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Append underscores to `candidate` until it does not collide with a column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep one row per `doc_id`.

    Among duplicates, the row whose text sorts last is kept. Uniqueness is checked first without
    reading the text column, so full rows are not shuffled when the IDs are already unique.
    """
    docs_df = docs_df.filter(col("doc_id").isNotNull())
    if docs_df.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return docs_df
    row = struct(*map(column, docs_df.columns))
    selected_row = max_by(row, struct("text", to_json(row.dropFields("text"))))
    return docs_df.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")


def join_by_id(docs_df: DataFrame, attributes_df: DataFrame, how: str) -> DataFrame:
    """Join wide document rows to narrow attribute rows on `doc_id` without sorting the documents.

    `attributes_df` grows with the corpus, so it is never broadcast. It is the build side of a
    shuffled hash join, and the documents are the streamed side.
    """
    joined_df = docs_df.join(attributes_df.hint("shuffle_hash"), "doc_id", how)
    added_columns = joined_df.columns[len(docs_df.columns) :]
    return joined_df.select(*map(column, docs_df.columns + added_columns))
