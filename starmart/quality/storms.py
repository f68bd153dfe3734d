"""Validation of storm rows, conversion to track points, and data quality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    grouping,
    make_dt_interval,
    min_by,
    struct,
    trim,
    when,
)

from starmart.functions.geo import parse_coordinate
from starmart.functions.storm_ids import is_storm_id
from starmart.functions.text import clean_name, clean_text, is_full_match, whole_number
from starmart.operators.aggregates import get_max_row_per_key
from starmart.operators.polygons import with_containing_ring
from starmart.operators.projection import prevent_filter_pushdown
from starmart.plans.states import with_state_name
from starmart.plans.storms import UNNAMED, WIND_COLUMN, clean_storm_rows
from starmart.plans.wind_scale import with_wind_category
from starmart.sources.landing import read_derived, read_landed

POINT_KEY = ("storm_id", "observed_at")
REPORTED_COLUMNS = (
    "storm_name",
    "storm_type",
    "latitude",
    "longitude",
    "wind_kt",
    "pressure_mbar",
)

# Deduplication keeps the maximum row per storm and timestamp, ordered by these columns.
_DEDUP_ORDER = (
    "wind_kt",
    "pressure_mbar",
    "storm_name",
    "storm_type",
    "storm_state_code",
    "latitude",
    "longitude",
)


def parse_required_fields() -> dict[str, Column]:
    """Return expressions that parse the five required fields, yielding null for invalid values."""
    storm_id = trim("storm_id")
    date = trim("storm_date")
    time = trim("storm_time")
    return {
        "id": when(is_storm_id(storm_id), storm_id),
        "date": when(
            is_full_match(date, "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"),
            date.try_cast("date"),
        ),
        "time": when(
            is_full_match(time, "([01][0-9]|2[0-3])[0-5][0-9]"), time.try_cast("int")
        ),
        "latitude": parse_coordinate(trim("latitude"), "N", "S", 90),
        "longitude": parse_coordinate(trim("longitude"), "E", "W", 180),
    }


def clean_measurements(df: DataFrame) -> DataFrame:
    """Normalize the storm name and type, and replace missing-value sentinels with null."""
    name = clean_name("storm_name")
    return df.withColumns(
        {
            "storm_name": when(name != UNNAMED, name),
            "storm_type": clean_text("storm_type"),
            "wind_kt": when(col("wind_kt") >= 0, col("wind_kt")),
            "pressure_mbar": when(col("pressure_mbar") >= 1, col("pressure_mbar")),
        }
    )


def build_track_points(tracks: DataFrame, states: DataFrame) -> DataFrame:
    """Convert valid storm rows to typed points with a wind category, one per storm and minute."""
    required_fields = parse_required_fields()
    parsed = prevent_filter_pushdown(
        tracks.withColumns(required_fields), list(required_fields)
    )
    hhmm = col("time")
    time_of_day = make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
    typed = parsed.dropna(subset=list(required_fields)).withColumns(
        {
            "storm_id": col("id"),
            "observed_at": col("date").cast("timestamp_ntz") + time_of_day,
            "wind_kt": whole_number(trim(WIND_COLUMN)),
            "pressure_mbar": whole_number(trim("minimum_pressure_mbar")),
            "storm_state_code": clean_text("storm_state_code"),
        }
    )
    valid_state_code = when(col("state_name").isNotNull(), col("storm_state_code"))
    candidates = with_state_name(
        clean_measurements(typed), "storm_state_code", states
    ).select(*POINT_KEY, *REPORTED_COLUMNS, valid_state_code.alias("storm_state_code"))
    return with_wind_category(
        get_max_row_per_key(candidates, POINT_KEY, _DEDUP_ORDER), "wind_kt"
    )


def load_landed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed storm rows and build their track points."""
    tracks = read_landed(spark, data_dir, "storm_tracks")
    return build_track_points(tracks, read_landed(spark, data_dir, "state_list"))


def load_base_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load points for analysis from `storm_track_points`, falling back to `load_landed_points`.

    If `archive_track_points` exists, append its points whose key is not already present.
    """
    points = read_derived(spark, data_dir, "storm_track_points", "storm_tracks")
    points = load_landed_points(spark, data_dir) if points is None else points
    archive = read_derived(
        spark, data_dir, "archive_track_points", "track_archive_lines"
    )
    if archive is None:
        return points
    return points.unionByName(archive.join(points, list(POINT_KEY), "left_anti"))


def get_rejected_rows(tracks: DataFrame) -> DataFrame:
    """Return the invalid raw storm rows with all their error codes in a `reasons` column."""
    errors = [
        when(value.isNull(), f"bad_{name}")
        for name, value in parse_required_fields().items()
    ]
    validated = prevent_filter_pushdown(
        tracks.withColumn("reasons", concat_ws(",", *errors)), ["reasons"]
    )
    return validated.filter(col("reasons") != "")


def check_record_counts(tracks: DataFrame) -> DataFrame:
    """Reconcile each storm's declared record count with its number of distinct observation times.

    A storm's rows sometimes declare different counts, so use the mode, taking the smallest on ties.
    """
    declared_count_key = ["storm_id", "associated_records"]
    time_key = ["storm_id", "storm_date", "storm_time"]
    group_counts = (
        clean_storm_rows(tracks)
        .filter(col("storm_id").isNotNull())
        .groupingSets([declared_count_key, time_key], *time_key, "associated_records")
        .agg(count("*").alias("rows"), (grouping("storm_date") == 0).alias("is_time"))
    )
    associated_records = col("associated_records")
    mode_order = when(
        associated_records.isNotNull(), struct(-col("rows"), associated_records)
    )
    storm_counts = group_counts.groupBy("storm_id").agg(
        min_by(associated_records, mode_order).alias("declared_records"),
        F.sum(when(col("is_time"), col("rows"))).alias("row_count"),
        count_if("is_time").alias("distinct_times"),
    )
    declared_count = col("declared_records")
    actual_count = col("distinct_times")
    status = (
        when(declared_count.isNull(), "undeclared")
        .when(actual_count == declared_count, "complete")
        .when(actual_count < declared_count, "short")
        .otherwise("surplus")
    )
    return storm_counts.withColumn("status", status)


def check_state_codes(points: DataFrame, borders: DataFrame) -> DataFrame:
    """Validate the points' state codes, which feed the location dimension, against state borders.

    A point with a state code is confirmed if it lies in that state, and misplaced otherwise. A
    point that lies in a state but has no state code is uncoded.
    """
    reported_code = col("storm_state_code")
    actual_code = col("actual_code")
    return (
        with_containing_ring(points, borders, "state_code", "actual_code")
        .groupBy(coalesce(reported_code, actual_code).alias("state_code"))
        .agg(
            count_if(reported_code == actual_code).alias("confirmed_points"),
            count_if(
                reported_code.isNotNull() & ~reported_code.eqNullSafe(actual_code)
            ).alias("misplaced_points"),
            count_if(reported_code.isNull()).alias("uncoded_points"),
        )
        .filter(col("state_code").isNotNull())
    )
