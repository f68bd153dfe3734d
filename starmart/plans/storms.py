"""The three storm dimensions and the storm fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, substring_index, trim, when

from starmart.functions.storm_ids import extract_basin, extract_cyclone_number
from starmart.functions.text import clean_text, whole_number
from starmart.operators.joins import lookup_join, salted_lookup_join
from starmart.operators.keys import add_surrogate_key
from starmart.plans.wind_scale import with_wind_category
from starmart.sources.landing import STORM_COLUMNS
from starmart.workspace import materialize, run_concurrently

UNNAMED = "unnamed"
WIND_COLUMN = "max_sustained_wind_kt"

LOCATION_KEY = ("storm_id", "storm_name", "storm_type", "storm_state_code")
SEVERITY_KEY = ("storm_id", "storm_name", "storm_year", "category")

FACT_ORDER = ("storm_id", "storm_name", "storm_year", "severity_id", "location_id")


def clean_storm_rows(tracks_df: DataFrame) -> DataFrame:
    """Trim the storm columns, lowercase the name, and parse record count and wind as integers."""
    cleaned_df = tracks_df.withColumns(
        {name: clean_text(name) for name in STORM_COLUMNS}
    )
    return cleaned_df.withColumns(
        {
            "storm_name": lower("storm_name"),
            "associated_records": whole_number(col("associated_records")),
            WIND_COLUMN: whole_number(col(WIND_COLUMN)),
        }
    )


def storms_by_name_dim(tracks_df: DataFrame) -> DataFrame:
    """Return cleaned observations of named storms, with derived year, cyclone number and basin.

    Extra input columns are appended as cleaned strings, unless they collide with a derived column.
    """
    named_storms_df = clean_storm_rows(tracks_df).filter(col("storm_name") != UNNAMED)
    derived_columns = {
        "storm_year": whole_number(trim(substring_index("storm_date", "-", 1))),
        "cyclone_num": extract_cyclone_number("storm_id"),
        "basin": extract_basin("storm_id"),
    }
    extra_columns = {
        name: clean_text(col("`" + name.replace("`", "``") + "`"))
        for name in tracks_df.columns
        if name.lower() not in (*STORM_COLUMNS, *derived_columns)
    }
    return named_storms_df.withColumn(
        WIND_COLUMN, col(WIND_COLUMN).cast("float")
    ).select(
        *STORM_COLUMNS,
        *[expr.alias(name) for name, expr in (derived_columns | extra_columns).items()],
    )


def _type_on_land() -> Column:
    return when(col("storm_state_code").isNotNull(), col("storm_type"))


def build_storm_phases(observations_df: DataFrame) -> DataFrame:
    """Aggregate named-storm observations to the storm fact grain, with each phase's peak wind.

    A phase groups a storm's observations for one category and year, either at sea or as one storm
    type over one state. Both dimensions and the fact table are derived from the phases, so the
    observations are shuffled only once.
    """
    return (
        with_wind_category(observations_df, WIND_COLUMN)
        .groupBy(*SEVERITY_KEY, _type_on_land().alias("storm_type"), "storm_state_code")
        .agg(F.max(WIND_COLUMN).alias(WIND_COLUMN))
    )


def get_latest_years(phases_df: DataFrame) -> DataFrame:
    """Return the latest year per storm, storm type and state, excluding rows with no state."""
    return (
        phases_df.filter(col("storm_state_code").isNotNull())
        .groupBy(*LOCATION_KEY)
        .agg(F.max("storm_year").alias("storm_year"))
        .select(
            "storm_id", "storm_name", "storm_year", "storm_type", "storm_state_code"
        )
    )


def storms_location_dim(phases_df: DataFrame) -> DataFrame:
    """Build the location dimension from phases or observations, with ids in natural key order."""
    return add_surrogate_key(get_latest_years(phases_df), LOCATION_KEY, "location_id")


def get_peak_winds(phases_df: DataFrame) -> DataFrame:
    """Return the peak wind per storm, year and category, from phases or classified observations."""
    return phases_df.groupBy(*SEVERITY_KEY).agg(F.max(WIND_COLUMN).alias(WIND_COLUMN))


def storms_severity_dim(phases_df: DataFrame) -> DataFrame:
    """Build the severity dimension from `get_peak_winds`, with ids in natural key order."""
    return add_surrogate_key(get_peak_winds(phases_df), SEVERITY_KEY, "severity_id")


def _with_dimension_ids(
    phases_df: DataFrame, severity_df: DataFrame, location_df: DataFrame
) -> DataFrame:
    with_severity_df = lookup_join(
        phases_df, severity_df.select(*SEVERITY_KEY, "severity_id"), SEVERITY_KEY
    )
    return lookup_join(
        with_severity_df, location_df.select(*LOCATION_KEY, "location_id"), LOCATION_KEY
    )


def join_phases_to_dimensions(
    phases_df: DataFrame, severity_df: DataFrame, location_df: DataFrame
) -> DataFrame:
    """Join phases to both dimensions, returning storm fact rows without their surrogate key."""
    return _with_dimension_ids(phases_df, severity_df, location_df).select(
        "storm_id",
        "storm_name",
        "storm_year",
        "severity_id",
        "category",
        "location_id",
        "storm_state_code",
    )


def storms_metadata_fact(
    phases_df: DataFrame, severity_df: DataFrame, location_df: DataFrame
) -> DataFrame:
    """Join phases to both dimensions and assign surrogate keys ordered by `FACT_ORDER`."""
    return add_surrogate_key(
        join_phases_to_dimensions(phases_df, severity_df, location_df),
        FACT_ORDER,
        "storm_meta_id",
    )


def build_phases_and_dimensions(
    observations_df: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the materialized phases, severity dimension and location dimension from observations."""
    phases_df = materialize(build_storm_phases(observations_df), "storm_phases")
    severity_df, location_df = run_concurrently(
        observations_df.sparkSession,
        lambda: storms_severity_dim(phases_df),
        lambda: storms_location_dim(phases_df),
    )
    return phases_df, severity_df, location_df


def add_observation_dimension_ids(observations_df: DataFrame) -> DataFrame:
    """Add `severity_id` and `location_id` to named-storm observations by joining on the phase key."""
    joined_df = _with_dimension_ids(*build_phases_and_dimensions(observations_df)).drop(
        WIND_COLUMN
    )
    phase_ids_df = materialize(
        joined_df.withColumnRenamed("storm_type", "phase_type"), "phase_ids"
    )
    classified_df = with_wind_category(observations_df, WIND_COLUMN).withColumn(
        "phase_type", _type_on_land()
    )
    phase_key = [*SEVERITY_KEY, "phase_type", "storm_state_code"]
    return salted_lookup_join(classified_df, phase_ids_df, phase_key).drop("phase_type")


def build_storm_fact_from_tracks(tracks_df: DataFrame) -> DataFrame:
    """Build the storm fact table end to end from raw storm rows."""
    return storms_metadata_fact(
        *build_phases_and_dimensions(storms_by_name_dim(tracks_df))
    )
