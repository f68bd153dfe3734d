"""Entry points for starting a stream from an inbox or backfilling it from landed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.analytics.storms import filter_named_storms, storm_summary
from starmart.quality.storms import load_base_points
from starmart.sources.landing import get_landed_size_bytes, read_landed
from starmart.streaming import deliveries, updates
from starmart.streaming.inbox import STREAM_READERS, backfill
from starmart.streaming.stored import CheckpointedStream
from starmart.workspace import (
    materialize,
    clone_session,
    get_shuffle_partitions,
    resolve_table_dir,
)

INPUT_BYTES_PER_PARTITION = 256 * 1024**2

STREAM_CLASSES = {
    stream_cls.TABLE: stream_cls
    for stream_cls in (
        deliveries.NameTotals,
        deliveries.SeverityDimension,
        deliveries.NamesakeLines,
        deliveries.StormNamesakes,
        updates.CleanUpdates,
        updates.StormStatus,
        updates.BasinDays,
        updates.HurricaneSpells,
        updates.CategoryAlerts,
    )
}


def start_from_inbox(
    stream: CheckpointedStream, inbox: str, data_dir: str
) -> list[StreamingQuery]:
    """Start a stream on the files in `<inbox>/<source>`, loading lookups from landed tables."""
    sources = [
        STREAM_READERS[table](stream.spark, f"{inbox}/{table}")
        for table in stream.SOURCES
    ]
    return stream.start(*sources, **_load_lookup_tables(stream, data_dir))


def run_backfill(
    stream_cls: type[CheckpointedStream],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    """Backfill a stream from the landed tables and return its output table."""
    # Spark never coalesces state store partitions, and each costs a commit per micro-batch, so cap
    # them at the core count unless the input size requires more.
    partitions_by_size = (
        get_landed_size_bytes(spark, data_dir, stream_cls.SOURCES)
        // INPUT_BYTES_PER_PARTITION
    )
    num_partitions = min(
        max(partitions_by_size, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )
    stream_dir = resolve_table_dir(spark, stream_cls.TABLE, output_dir)
    stream = stream_cls(
        clone_session(spark, {"spark.sql.shuffle.partitions": num_partitions}),
        stream_dir,
    )
    start_queries = partial(stream.start, **_load_lookup_tables(stream, data_dir))
    backfill(stream.spark, data_dir, stream_cls.SOURCES, stream_dir, start_queries)
    return stream_cls(spark, stream_dir).read()


def _load_lookup_tables(
    stream: CheckpointedStream, data_dir: str
) -> dict[str, DataFrame]:
    def load_storms() -> DataFrame:
        summary = filter_named_storms(
            storm_summary(load_base_points(stream.spark, data_dir))
        )
        return materialize(
            summary.select("storm_id", "storm_name", "season", "peak_category"),
            "storms",
        )

    loaders = {
        "storms": load_storms,
        "states": lambda: read_landed(stream.spark, data_dir, "state_list"),
    }
    return {name: loaders[name]() for name in stream.LOOKUPS}
