"""Checkpointing, triggers and sinks shared by all streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.sources.keyed_table import KeyedTable
from starmart.workspace import scratch_scope

# Defaults that the session can override; batch queries ignore them. RocksDB keeps state off-heap,
# and changelog checkpointing uploads only the state changed by each micro-batch. Row count
# tracking is disabled because it costs a read per write.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CONF_LOCK = Lock()


class CheckpointedStream:
    """A stream that keeps its checkpoints and tables under one directory on shared storage.

    Subclasses implement `start`, which takes source streams and returns the running queries, and
    `read`, which returns the output table. Queries process all available data and stop, unless
    `every` sets a processing-time trigger interval such as `"1 minute"`, which keeps them running.

    The first run permanently fixes the state partition count at the session's shuffle partition
    count.
    """

    # The positional source streams of `start`, the lookup tables it takes as keyword arguments,
    # and the default output directory name.
    SOURCES: tuple[str, ...]
    LOOKUPS: tuple[str, ...] = ()
    TABLE: str

    def __init__(
        self, spark: SparkSession, folder: str, every: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def _table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append to a Parquet sink, whose metadata log makes each batch visible exactly once."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        return self._launch(writer, name)

    def _appended(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to `handler`, which must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        return self._launch(
            df.writeStream.outputMode("update").foreachBatch(process_batch), "batches"
        )

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        checkpoint_dir = f"{self.folder}/progress/{name}"
        # A query copies the session config on start, so the config can be restored immediately.
        with _use_state_store_conf(self.spark):
            return writer.trigger(**self._trigger).start(
                checkpointLocation=checkpoint_dir
            )


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    with _CONF_LOCK:
        unset_keys = [
            key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_CONF[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def commit_batch(table: KeyedTable, changed: DataFrame, batch_id: int) -> None:
    """Upsert the rows that a streaming aggregation changed in a micro-batch."""
    if not table.commit(changed, version=batch_id):
        # This batch was committed before a failure, but must still run to advance the state store.
        changed.write.format("noop").mode("overwrite").save()
