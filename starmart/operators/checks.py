"""Generic data quality checks and column profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_and,
    coalesce,
    col,
    count_if,
    length,
    lit,
    shiftright,
    trim,
    when,
)

from starmart.functions.bits import single_bit
from starmart.sources.literal import create_local_dataframe


def count_missing_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the row count n and, as `violations`, how many ids from 0 to n-1 are not in `column`.

    Ids are packed into 64-bit bitmaps before the shuffle. For ids stored in order, this makes the
    shuffle 64 times smaller than that of a distinct count.
    """
    row_count = df.count()
    value = col(column)
    bitmap_counts = (
        df.filter(value.between(0, row_count - 1))
        .groupBy(shiftright(value, 6))
        .agg(bit_count(bit_or(single_bit(value))).alias("present"))
    )
    expected = lit(row_count).cast("bigint")
    return bitmap_counts.agg(
        expected.alias("rows_checked"),
        (expected - coalesce(F.sum("present"), lit(0))).alias("violations"),
    )


def count_orphan_rows(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Count rows with a non-null foreign key `column` and, as `violations`, those not in `parent`."""
    child_keys = child.select(col(column).alias("value"), lit(True).alias("is_use"))
    parent_keys = parent.select(
        col(parent_column).alias("value"), lit(False).alias("is_use")
    )
    key_stats = (
        child_keys.unionByName(parent_keys)
        .filter(col("value").isNotNull())
        .groupBy("value")
        .agg(count_if("is_use").alias("uses"), bool_and("is_use").alias("is_orphan"))
    )
    return key_stats.agg(
        F.sum("uses").alias("rows_checked"),
        F.sum(when(col("is_orphan"), col("uses"))).alias("violations"),
    ).fillna(0)


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile an all-string DataFrame in a single scan, returning one row per column.

    Counts null, blank and space-padded values. The distinct count, lexicographic minimum and
    maximum, and maximum length are computed over trimmed, non-blank values.
    """
    trimmed = trim("value")
    frequencies = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", trimmed.alias("content"))
        .agg(
            F.count("*").alias("rows"),
            count_if(trimmed != col("value")).alias("padded"),
        )
    )
    non_blank = when(col("content") != "", col("content"))
    counts = {
        "null_count": F.sum(when(col("content").isNull(), col("rows"))),
        "blank_count": F.sum(when(col("content") == "", col("rows"))),
        "padded_count": F.sum(when(non_blank.isNotNull(), col("padded"))),
        "distinct_count": F.count(non_blank),
    }
    profiles = frequencies.groupBy("column_name").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.min(non_blank).alias("min_value"),
        F.max(non_blank).alias("max_value"),
        F.max(length(non_blank)).alias("max_length"),
    )
    column_names = create_local_dataframe(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    return column_names.join(profiles, "column_name", "left").fillna(0, list(counts))
