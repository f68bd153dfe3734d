"""Working directories on shared storage, and helpers for multi-step jobs.

All intermediate data is written under `spark.checkpoint.dir`, so losing an executor only requires
retrying the tasks it was running.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starmart.sources import folders

_RUN_ID = uuid.uuid4().hex
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

# Parquet v2 pages delta-encode ascending numbers. Large pages let the codec compress repeated
# strings whose cardinality is too high for dictionary encoding.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.page.row.count.limit": 250_000,
    "parquet.page.size": 4 * 1024**2,
    "parquet.dictionary.page.size": 4 * 1024**2,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate data, which is deleted when the application exits."""
    scratch_root = f"{get_checkpoint_dir(spark)}/starmart-scratch-{_RUN_ID}"
    folders.make_temp_dir(spark, scratch_root)
    return f"{_SCOPE.get() or scratch_root}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate data on exit, so long-running streams do not accumulate it."""
    scope_dir = new_scratch_dir(spark, "scope")
    token = _SCOPE.set(scope_dir)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        folders.remove(spark, scope_dir)


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, or a unique output path that outlives the application."""
    return (
        output_dir or f"{get_checkpoint_dir(spark)}/starmart-output/{uuid.uuid4().hex}"
    )


def resolve_table_dir(
    spark: SparkSession, table: str, output_dir: str | None = None
) -> str:
    """Return the path of `table` under the directory from `resolve_output_dir`."""
    return f"{resolve_output_dir(spark, output_dir)}/{table}"


def materialize(df: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Compute `df` once, write it to Parquet and read it back.

    Unlike a cache or an RDD checkpoint, the result survives executor loss, supports column pruning,
    and has a measured size that Spark uses to decide whether to broadcast it.

    `compact` files are much smaller, so Spark underestimates their data size. Use them for large
    tables that are scanned or shuffled, not for lookup tables.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    df.write.options(**(_COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly to `repartition` prevents adaptive query execution from coalescing
    partitions whose input is small but whose output is large.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, conf_overrides: dict[str, Any]) -> SparkSession:
    """Clone the session and apply `conf_overrides` without affecting other queries."""
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (inherited_conf | conf_overrides).items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order.

    If a step fails, the others still run to completion before the exception is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        with_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_session(step)) for step in steps
        ]
    return [future.result() for future in futures]
