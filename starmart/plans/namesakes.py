"""The main fact table: storm records joined to baby-name records on name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.operators.pairs import PAIRS_PER_TILE, fan_out_join_with_ids


def storms_baby_names_fact(
    names_df: DataFrame, storms_df: DataFrame, pairs_per_tile: int = PAIRS_PER_TILE
) -> DataFrame:
    """Join the baby-names and storm fact tables on name, regardless of year or state.

    Both tables grow with the data, so neither is assumed to fit in memory, and the join for a
    skewed name is spread across multiple tasks.
    """
    pairs_df = fan_out_join_with_ids(
        names_df,
        storms_df.drop("severity_id", "location_id").withColumnRenamed(
            "storm_name", "birth_name"
        ),
        keys=["birth_name"],
        left_id="baby_name_id",
        right_id="storm_meta_id",
        name="storm_baby_name_id",
        pairs_per_tile=pairs_per_tile,
    )
    return pairs_df.select(
        "storm_baby_name_id",
        "baby_name_id",
        "storm_meta_id",
        "storm_id",
        col("birth_name").alias("storm_name"),
        "storm_year",
        "category",
        "storm_state_code",
        "birth_year",
        "birth_name",
        "popularity",
        "birth_state_code",
        "gender",
    )
