"""Cross-document line deduplication using only built-in Spark functions.

A line's deduplication key is the line with whitespace trimmed and A to Z lowercased. For each key
of at least `min_length` characters, matching lines are kept in the document with the smallest id
and removed from all other documents.

Only hashes are sorted, and the result is one bitmap per document. The bitmaps are a small fraction
of the corpus size, can be stored and reviewed, and are applied when the text is next read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    decode,
    first,
    flatten,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.tables import (
    join_by_id,
    deduplicate_by_id,
    stored,
    unique_column_name,
)
from starmart.llm.words import WHITE_SPACE
from starmart.workspace import get_shuffle_partitions


def keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return the materialized table `doc_id, n_lines, n_dropped, keep` for `docs(doc_id, text)`.

    `keep` is a run-length encoded bitmap of the retained lines: an array of `(start, length)`,
    with zero-based line positions.

    A null or empty text counts as one empty line, which is kept. Lines repeated only within one
    document are all kept. Rows with a null id are dropped, rows with the same id are treated as one
    document (see `deduplicate_by_id`), and other columns are ignored. Empty input returns no rows.
    """
    lines = stored(
        _hash_lines(deduplicate_by_id(docs.select("doc_id", "text")), min_length),
        "lines",
    )
    duplicates = _find_duplicate_lines(
        lines.filter(col("high").isNotNull()).drop("n_lines")
    )
    line_counts = lines.filter(col("position") == 0).select("doc_id", "n_lines")
    duplicates_by_doc = (
        duplicates.unionByName(line_counts, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("n_lines").alias("n_lines"),
            sort_array(collect_list("position")).alias("positions"),
        )
    )
    bitmaps = duplicates_by_doc.select(
        "doc_id",
        col("n_lines").cast("long"),
        size("positions").cast("long").alias("n_dropped"),
        _kept_line_ranges(col("positions"), col("n_lines")).alias("keep"),
    )
    return stored(bitmaps, "keep_bitmaps")


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, keep_emptied: bool = True
) -> DataFrame:
    """Return `docs` with only the retained lines in `text`, and all other columns unchanged.

    A text with no dropped lines or no bitmap is unchanged, so nulls are preserved. A text with every
    line dropped becomes empty. If `keep_emptied` is false, rows left blank by deduplication are
    filtered out.
    """
    bitmap_col = unique_column_name(docs, "keep")
    changes = bitmaps.filter(col("n_dropped") > 0).select(
        "doc_id", col("keep").alias(bitmap_col)
    )
    text = when(col(bitmap_col).isNull(), col("text")).otherwise(
        filter_lines_by_bitmap(col("text"), col(bitmap_col))
    )
    deduplicated = join_by_id(docs, changes, "left").withColumn("text", text)
    if not keep_emptied:
        deduplicated = deduplicated.filter(
            col(bitmap_col).isNull() | col("text").rlike(r"\S")
        )
    return deduplicated.drop(bitmap_col)


def filter_lines_by_bitmap(text: Column, bitmap: Column) -> Column:
    """Return `text` with only the lines selected by `bitmap`; null text is treated as empty."""

    def slice_runs(lines: Column) -> Column:
        return transform(
            bitmap, lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    return array_join(
        flatten(transform(array(_split_lines(text)), slice_runs)[0]), "\n"
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash keys of at least `min_length` characters to 128 bits.

    Each document's first line is always included, to carry the line count.
    """
    lines = docs.select("doc_id", _split_lines(col("text")).alias("lines"))
    lines = lines.withColumn("n_lines", size("lines")).select(
        "doc_id", "n_lines", posexplode_outer("lines").alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(WHITE_SPACE.decode())))
    meets_min_length = length("line") >= min_length
    keyed_lines = lines.filter(meets_min_length | (col("position") == 0)).withColumn(
        "key", when(meets_min_length, _fold_ascii_case(col("line")))
    )
    hash_columns = [
        when(col("key").isNotNull(), xxhash64(lit(name), "key")).alias(name)
        for name in ("high", "low")
    ]
    return keyed_lines.select(*hash_columns, "doc_id", "position", "n_lines")


def _fold_ascii_case(line: Column) -> Column:
    """Return a key that matches for two lines if and only if they are equal ignoring ASCII case.

    When decoded as Latin-1, the only other bytes that `lower` changes are the lead bytes of two-byte
    UTF-8 characters, which stay distinct by their length. This is far cheaper than `translate`.
    """
    return lower(decode(line.cast("binary"), "ISO-8859-1"))


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return `doc_id, position` of lines whose hash also occurs in a document with a smaller id.

    One hash may cover a third of all lines, so keys are salted by document id to mitigate skew. The
    first pass finds the first document in each salt bucket. Only those move to a shared bucket (-1)
    for the second pass; the rest stay in their salt buckets.
    """
    salt = pmod(F.hash("doc_id"), lit(get_shuffle_partitions(lines.sparkSession)))
    salted = _mark_first_document(lines.withColumn("heat", salt))
    regrouped = salted.withColumn("heat", when(col("first"), -1).otherwise(col("heat")))
    is_global_first = col("first") & (col("heat") == -1)
    return (
        _mark_first_document(regrouped.drop("first"))
        .filter(~is_global_first)
        .select("doc_id", "position")
    )


def _mark_first_document(lines: DataFrame) -> DataFrame:
    """Range-partition by hash and salt (`heat`), and flag the rows of each group's first document."""
    partition_cols = ("high", "low", "heat")
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_first = first("doc_id").over(window) == col("doc_id")
    return lines.repartitionByRange(*partition_cols).withColumn("first", is_first)


def _kept_line_ranges(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the `(start, length)` runs of lines between the sorted `dropped_positions`."""
    gaps = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(gaps, lambda run: run["length"] > 0)
