"""Analyses of babies who share a storm's name.

These answer questions about the main fact table without building it. Each side is pre-aggregated
to the output grain, which also avoids counting a birth once per storm record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    last,
    lead,
    lit,
    min_by,
    struct,
    try_add,
    when,
    zeroifnull,
)

from starmart.analytics.effects import NAME_YEAR_KEY, explode_year_offsets
from starmart.analytics.storms import (
    filter_named_storms,
    get_max_category_by_name_and_year,
)
from starmart.functions.time import decade_of
from starmart.operators.joins import lookup_join
from starmart.plans.states import with_state_name
from starmart.quality.names import sum_births_by
from starmart.workspace import materialize

DEBUT_YEAR_OFFSETS = (0, 1, 2)
SHOCK_MIN_BIRTHS = 50
SHOCK_FACTOR = 2


def count_namesakes_in_hit_states(
    observations: DataFrame, births: DataFrame, states: DataFrame
) -> DataFrame:
    """Count a storm's namesakes in each state it was observed over, that year and the next.

    `observations` holds the observations of named storms, with a `category` column.
    """
    group_keys = ["storm_id", "storm_name", "storm_year", "state_code"]
    state_hits = (
        observations.withColumnRenamed("storm_state_code", "state_code")
        .filter(col("state_code").isNotNull())
        .groupBy(*group_keys)
        .agg(F.max("category").alias("max_category"))
        .withColumn("lag", explode(lit([0, 1])))
        .withColumn("birth_year", try_add("storm_year", "lag"))
    )
    state_births = sum_births_by(
        births,
        col("birth_name").alias("storm_name"),
        col("birth_state_code").alias("state_code"),
        "birth_year",
    )
    matched = lookup_join(
        state_hits, state_births, ["storm_name", "state_code", "birth_year"], "inner"
    )
    lags = {"births_same_year": 0, "births_next_year": 1}
    return (
        with_state_name(matched, "state_code", states)
        .groupBy(*group_keys, "state_name", "max_category")
        .agg(
            *[
                F.sum(when(col("lag") == lag, col("births")).otherwise(0)).alias(column)
                for column, lag in lags.items()
            ]
        )
    )


def build_births_cube(observations: DataFrame, births: DataFrame) -> DataFrame:
    """Aggregate valid `births` rows matching a storm's name and year by decade, gender and category.

    A null dimension marks a total over that dimension. A name can have several categories in a
    year, so the total over categories is computed as an extra category that counts each row once.
    """
    categories = observations.groupBy(
        col("storm_name").alias("birth_name"), col("storm_year").alias("birth_year")
    ).agg(collect_set(zeroifnull("category")).alias("categories"))
    birth_totals = births.groupBy(*NAME_YEAR_KEY, "gender").agg(
        count("*").alias("line_count"), F.sum("births").alias("births")
    )
    return (
        birth_totals.join(categories, list(NAME_YEAR_KEY))
        .withColumn("decade", decade_of(col("birth_year")))
        .withColumn(
            "category", explode(array_append("categories", lit(None).cast("int")))
        )
        .groupingSets(
            [
                [*dimensions, "category"]
                for dimensions in (["decade", "gender"], ["decade"], ["gender"], [])
            ],
            "decade",
            "gender",
            "category",
        )
        .agg(F.sum("line_count").alias("line_count"), F.sum("births").alias("births"))
    )


def find_debuts_after_storm(storms: DataFrame, births: DataFrame) -> DataFrame:
    """Find the states in which a name first appeared in its storm's season or the next two years.

    A state's first year on record is excluded, since every name would appear new that year.
    """
    first_year = F.min("birth_year")
    first_year_births = min_by("births", "birth_year")
    debuts = materialize(
        sum_births_by(births, "birth_state_code", *NAME_YEAR_KEY)
        .groupBy("birth_state_code", "birth_name")
        .agg(first_year.alias("birth_year"), first_year_births.alias("debut_births")),
        "debuts",
    )
    state_first_years = debuts.groupBy("birth_state_code").agg(
        first_year.alias("birth_year")
    )
    is_national_debut = col("birth_year") == first_year.over(
        Window.partitionBy("birth_name")
    )
    flagged = debuts.withColumn("first_anywhere", is_national_debut)
    valid_debuts = lookup_join(
        flagged, state_first_years, state_first_years.columns, "left_anti"
    )
    return lookup_join(
        explode_year_offsets(storms, DEBUT_YEAR_OFFSETS),
        valid_debuts,
        NAME_YEAR_KEY,
        "inner",
    ).select(
        "storm_id",
        "birth_state_code",
        "storm_name",
        "season",
        col("birth_year").alias("debut_year"),
        "debut_births",
        array_contains("hit_states", col("birth_state_code")).alias("state_was_hit"),
        "first_anywhere",
    )


def compute_match_coverage(observations: DataFrame, births: DataFrame) -> DataFrame:
    """Classify each name by whether it appears in storms, births or both."""
    storm_counts = observations.groupBy(col("storm_name").alias("given_name")).agg(
        count_distinct("storm_id").alias("storm_count")
    )
    birth_totals = sum_births_by(births, col("birth_name").alias("given_name"))
    found_in = (
        when(col("births").isNull(), "storms_only")
        .when(col("storm_count").isNull(), "babies_only")
        .otherwise("both")
    )
    joined = storm_counts.join(birth_totals, "given_name", "full")
    return joined.select(
        "given_name", found_in.alias("found_in"), "storm_count", "births"
    ).fillna(0)


def join_latest_storm_before_birth(storms: DataFrame, yearly: DataFrame) -> DataFrame:
    """Join each name and birth year to the name's latest storm in or before that year, if any.

    The as-of join unions one row per season with one per birth year, then forward-fills by name.
    """
    storm = struct("storm_id", "peak_category", "season")
    seasons = (
        filter_named_storms(storms)
        .groupBy(
            col("storm_name").alias("birth_name"), col("season").alias("birth_year")
        )
        .agg(min_by(storm, struct(-col("peak_category"), "storm_id")).alias("storm"))
    )
    as_of_window = Window.partitionBy("birth_name").orderBy("birth_year")
    return (
        yearly.unionByName(seasons, allowMissingColumns=True)
        .withColumn("storm", last("storm", ignorenulls=True).over(as_of_window))
        .filter(col("births").isNotNull())
        .select(
            *NAME_YEAR_KEY,
            "births",
            "storm.storm_id",
            "storm.peak_category",
            (col("birth_year") - col("storm.season")).alias("years_since"),
        )
    )


def detect_shocks(storms: DataFrame, yearly: DataFrame) -> DataFrame:
    """Find years when a common name's births halved or doubled, with any recent matching storm."""
    year_window = Window.partitionBy("birth_name").orderBy("birth_year")
    next_year = col("birth_year") + 1
    next_births = when(
        lead("birth_year").over(year_window) == next_year,
        lead("births").over(year_window),
    )
    year_over_year = yearly.select(
        "birth_name",
        next_year.alias("birth_year"),
        col("births").alias("previous_births"),
        next_births.otherwise(0).alias("births"),
    )
    births = col("births")
    previous_births = col("previous_births")
    direction = when(births * SHOCK_FACTOR <= previous_births, "fall").when(
        births >= previous_births * SHOCK_FACTOR, "rise"
    )
    shocks = year_over_year.withColumn("direction", direction).filter(
        (previous_births >= SHOCK_MIN_BIRTHS) & direction.isNotNull()
    )
    years_on_record = sum_births_by(yearly, "birth_year").filter(births > 0)
    valid_shocks = lookup_join(shocks, years_on_record, ["birth_year"], "left_semi")
    return lookup_join(
        valid_shocks,
        get_max_category_by_name_and_year(storms, lags=[0, 1]),
        NAME_YEAR_KEY,
    )
