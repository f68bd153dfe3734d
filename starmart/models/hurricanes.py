"""Predict whether a storm will become a hurricane from its first day of observations."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    dayofyear,
    least,
    lit,
    max_by,
    min_by,
    radians,
    sin,
    when,
)

from starmart.functions.storm_ids import extract_season
from starmart.functions.time import hours_interval
from starmart.models.fitting import assemble_features, is_held_out
from starmart.models.wind import clamp_wind, pressure_deficit
from starmart.operators.joins import salted_lookup_join
from starmart.workspace import materialize

FEATURE_WINDOW_HOURS = 24


def summarize_first_day(points: DataFrame) -> DataFrame:
    """Aggregate each storm's first day of observations and add the `became_hurricane` label."""
    points = materialize(points.drop("storm_name", "storm_type"), "track")
    outcomes = points.groupBy("storm_id").agg(
        F.min("observed_at").alias("first_seen"),
        (count("category") > 0).alias("became_hurricane"),
    )
    wind = clamp_wind()
    wind_observed_at = when(wind.isNotNull(), col("observed_at"))
    return (
        salted_lookup_join(points, materialize(outcomes, "outcomes"), ["storm_id"])
        .filter(
            col("observed_at")
            <= col("first_seen") + hours_interval(FEATURE_WINDOW_HOURS)
        )
        .groupBy(*outcomes.columns)
        .agg(
            count("*").alias("reports"),
            min_by(wind, wind_observed_at).alias("first_wind"),
            max_by(wind, wind_observed_at).alias("last_wind"),
            avg(wind).alias("mean_wind"),
            F.max(pressure_deficit(col("pressure_mbar"))).alias("deficit"),
            min_by("latitude", "observed_at").alias("latitude"),
            min_by("longitude", "observed_at").alias("longitude"),
            (count("storm_state_code") > 0).alias("over_land"),
            (count("category") > 0).alias("already_hurricane"),
        )
    )


def _build_features() -> Column:
    # Southern hemisphere seasons are offset from northern ones by half a year.
    is_southern = col("latitude") < 0
    time_of_year = (
        2 * math.pi * (dayofyear("first_seen") / 365.25 + is_southern.cast("int") / 2)
    )
    longitude = radians("longitude")
    return assemble_features(
        [
            col("mean_wind"),
            col("last_wind") - col("first_wind"),
            col("mean_wind").isNull(),
            col("deficit"),
            col("deficit").isNull(),
            least("reports", lit(5)),
            col("over_land"),
            F.abs("latitude"),
            is_southern,
            sin(longitude),
            cos(longitude),
            sin(time_of_year),
            cos(time_of_year),
        ]
    )


def predict_hurricane_probability(points: DataFrame) -> DataFrame:
    """Predict each held-out storm's probability of becoming a hurricane with logistic regression.

    Falls back to the Laplace-smoothed base rate unless the training set contains both classes.
    """
    examples = materialize(summarize_first_day(points), "first_days").withColumns(
        {"features": _build_features(), "label": col("became_hurricane").cast("double")}
    )
    training = examples.filter(~is_held_out())
    held_out = examples.filter(is_held_out())
    storm_count, hurricane_count = training.agg(
        count("*"), count_if("became_hurricane")
    ).first()
    if 0 < hurricane_count < storm_count:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        held_out = model.transform(held_out)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((hurricane_count + 1) / (storm_count + 2))
    return held_out.select(
        "storm_id",
        extract_season("storm_id").alias("season"),
        "became_hurricane",
        when(col("already_hurricane"), 1.0)
        .otherwise(probability)
        .alias("hurricane_chance"),
    )
