"""The state reference table and state code lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.operators.joins import broadcast_if_small
from starmart.operators.keys import add_surrogate_key


def state_ref(states_df: DataFrame) -> DataFrame:
    """Build the state reference table, with surrogate keys in name order to match the source."""
    renamed_df = states_df.select(
        col("code").alias("state_code"), col("state").alias("state_name")
    )
    keyed_df = add_surrogate_key(renamed_df, ["state_name", "state_code"], "state_id")
    return keyed_df.select("state_code", "state_name", "state_id")


def with_state_name(df: DataFrame, code_col: str, states_df: DataFrame) -> DataFrame:
    """Add `state_name` by looking up `code_col`. It is null if and only if the code is unknown."""
    lookup_df = states_df.select(
        col("code").alias(code_col), col("state").alias("state_name")
    )
    return df.join(broadcast_if_small(lookup_df), code_col, "left").select(
        *df.columns, "state_name"
    )
