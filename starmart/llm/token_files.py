"""Count tokens per document in flat, unindexed token files.

Each file is a sequence of fixed-width token IDs with a separator ID after each document. Files are
split into blocks that are scanned in parallel, so one large file is read by many tasks. A prefix
scan then gives each block the start of its first document and the number of preceding documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from starmart.llm.tables import stored
from starmart.operators.sequences import (
    running_max,
    running_sum,
    with_preceding_aggregates,
)
from starmart.workspace import get_shuffle_partitions

BLOCK_TOKENS = 4 << 20

# The prefix scan has two levels: within groups of this many blocks, and across group totals.
_BLOCKS_PER_GROUP = 64


def count_tokens(
    spark: SparkSession,
    path_pattern: str,
    separator_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Index the token files in a directory or matching a glob, reading IDs as the NumPy `dtype`.

    Returns `file, document, start, n_tokens, terminated` per document. Documents are numbered from
    0 within each file, `start` is the token offset in the file, and `n_tokens` excludes the
    separator. Consecutive separators produce an empty document. Tokens after a file's last
    separator form a document with `terminated` set to false. Trailing bytes that do not form a
    complete ID are ignored, and an empty file or directory produces no rows.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    files_df = spark.read.format("binaryFile").load(path_pattern)
    files_df = files_df.select(
        col("path").alias("file"), expr(f"length div {bytes_per_token}").alias("size")
    )
    block_starts = sequence(lit(0), col("size") - 1, lit(block_tokens))
    blocks_df = files_df.filter(col("size") > 0).withColumn(
        "first", explode(block_starts)
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            n_tokens = min(block_tokens, block["size"] - block["first"])
            fs, path = open_file_system(block["file"])
            with fs.open_input_file(path) as file:
                token_ids = np.frombuffer(
                    file.read_at(
                        n_tokens * bytes_per_token, block["first"] * bytes_per_token
                    ),
                    dtype,
                )
            ends = np.flatnonzero(token_ids == separator_id) + block["first"]
            if (
                block["first"] + n_tokens == block["size"]
                and token_ids[-1] != separator_id
            ):
                ends = np.append(ends, block["size"])
            block_batch = pa.RecordBatch.from_pylist([block])
            yield block_batch.append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )

    ends_df = blocks_df.repartition(
        get_shuffle_partitions(spark), "file", "first"
    ).mapInArrow(
        find_document_ends, "file string, size long, first long, ends array<long>"
    )
    offsets_df = with_preceding_aggregates(
        stored(ends_df, "separators"),
        ["file"],
        expr(f"first div {block_tokens * _BLOCKS_PER_GROUP}"),
        ["first"],
        documents_before=running_sum(size("ends").cast("long")),
        end_before=running_max(array_max("ends")),
    )
    previous_ends = array_prepend("ends", coalesce("end_before", lit(-1).cast("long")))
    spans = arrays_zip(
        F.slice(previous_ends, 1, size("ends")).alias("previous"), "ends"
    )
    spans_df = offsets_df.select("*", posexplode(spans).alias("index", "span"))
    start = col("span.previous") + 1
    end = col("span.ends")
    return spans_df.select(
        "file",
        (coalesce("documents_before", lit(0)) + col("index")).alias("document"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < col("size")).alias("terminated"),
    )


def open_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and path, for range reads in a task."""
    scheme, delimiter, location = path.partition(":/")
    if not delimiter:
        return pyarrow.fs.LocalFileSystem(), path
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:/{quote(location, safe='/:@')}")
