"""Incremental loading of storm and baby-name pairs, without rebuilding existing pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.operators.pairs import fan_out_join
from starmart.sources import folders

_SCHEMA = "baby_name_id bigint, storm_meta_id bigint, birth_name string, load_no int"


class IncrementalPairTable:
    """Table of baby-name rows and storm rows paired by name, partitioned by load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def add(self, load_no: int, names: DataFrame, storms: DataFrame) -> None:
        """Write the new pairs for a load, skipping loads that are already complete.

        `names` and `storms` are the fact tables to date, with each row tagged by its `load_no`. The
        new pairs come from joining new names to all storms, and existing names to new storms.
        """
        if load_no in self._complete():
            return
        load_col = col("load_no")

        def join_on_name(names_df: DataFrame, storms_df: DataFrame) -> DataFrame:
            return fan_out_join(
                names_df.select("baby_name_id", "birth_name"),
                storms_df.select(
                    "storm_meta_id", col("storm_name").alias("birth_name")
                ),
                ["birth_name"],
            ).select("baby_name_id", "storm_meta_id", "birth_name")

        pairs = join_on_name(
            names.filter(load_col == load_no), storms.filter(load_col <= load_no)
        )
        if load_no > 1:
            existing_name_pairs = join_on_name(
                names.filter(load_col < load_no), storms.filter(load_col == load_no)
            )
            pairs = pairs.unionByName(existing_name_pairs)
        pairs.write.mode("overwrite").parquet(f"{self._path}/load_no={load_no}")
        folders.put_marker(self._spark, f"{self._path}/_complete/{load_no}")

    def read(self) -> DataFrame:
        """Return the pairs from all completed loads, each with the `load_no` that added it."""
        pairs = self._spark.read.schema(_SCHEMA).parquet(self._path)
        return pairs.filter(col("load_no").isin(self._complete()))

    def _complete(self) -> list[int]:
        return [
            int(name)
            for name in folders.list_entries(self._spark, f"{self._path}/_complete")
        ]
