"""The hurricane wind scale reference table and wind category classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starmart.operators.intervals import range_lookup
from starmart.sources.literal import create_local_dataframe

HURRICANE = "HU"
MAJOR_CATEGORY = 3

WIND_SCALE_SCHEMA = (
    "category int, min_sustained_wind_kt int, max_sustained_wind_kt int, "
    "sustained_wind_kt string, brief_damage_description string"
)

# Saffir-Simpson categories: inclusive bounds in knots (category 5 has no upper bound), range label
# and expected damage.
WIND_SCALE = (
    (1, 64, 82, "64-82", "Power outages that could last a few to several days."),
    (
        2,
        83,
        95,
        "83-95",
        "Near-total power loss is expected with outages that could last from several days to "
        "weeks.",
    ),
    (
        3,
        96,
        112,
        "96-112",
        "Electricity and water will be unavailable for several days to weeks after the storm "
        "passes.",
    ),
    (
        4,
        113,
        136,
        "113-136",
        "Catastrophic damage will occur; most of the area will be uninhabitable for weeks or "
        "months.",
    ),
    (
        5,
        137,
        None,
        "137+",
        "Catastrophic damage will occur; most of the area will be uninhabitable for weeks or "
        "months.",
    ),
)


def wind_scale_ref(spark: SparkSession) -> DataFrame:
    """Return the wind scale as a DataFrame."""
    return create_local_dataframe(spark, WIND_SCALE, WIND_SCALE_SCHEMA)


def with_wind_category(df: DataFrame, wind_col: str) -> DataFrame:
    """Add the hurricane `category` for `wind_col`, using a streaming-compatible expression.

    The category is null for winds below the scale and for any non-hurricane `storm_type`: other
    storms can reach the same wind speeds but have no category.
    """
    wind_kt = col(wind_col)
    category_expr = lit(None).cast("int")
    for category, min_kt, max_kt, *_ in WIND_SCALE:
        in_range = (
            wind_kt >= min_kt if max_kt is None else wind_kt.between(min_kt, max_kt)
        )
        category_expr = when(in_range, category).otherwise(category_expr)
    return df.withColumn(
        "category", when(col("storm_type") == HURRICANE, category_expr)
    )


def join_wind_scale(df: DataFrame, wind_col: str, scale_df: DataFrame) -> DataFrame:
    """Classify rows like `with_wind_category`, but with a range lookup against `scale_df`.

    The scale may have any number of ranges. All attributes of the matching range are added.
    """
    bound_aliases = {"min_sustained_wind_kt": "_from", "max_sustained_wind_kt": "_to"}
    wind_kt = when(col("storm_type") == HURRICANE, col(wind_col))
    return range_lookup(
        df, wind_kt, scale_df.withColumnsRenamed(bound_aliases), *bound_aliases.values()
    )
