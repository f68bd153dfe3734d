"""Parquet writers for typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_parquet(
    df: DataFrame, path: str, partition_col: str
) -> DataFrame:
    """Overwrite `path` with `df`, partitioned by `partition_col`, and return the stored table.

    Nulls get their own partition. Rows are rebalanced first, so a small partition is written as
    one file and a skewed partition as many.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
