"""Forecast storm positions 24 hours ahead from recent motion and absolute latitude."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    hypot,
    lit,
    pmod,
    struct,
    when,
)

from starmart.functions.geo import wrap_longitude
from starmart.functions.time import hours_interval
from starmart.models.fitting import clamp, assemble_features, fit_linear, is_held_out
from starmart.workspace import materialize, run_concurrently

# The position fixes in each example, with their offsets in hours from the forecast issue time.
_FIX_OFFSET_HOURS = {
    "day_before": -24,
    "hours_12": -12,
    "hours_6": -6,
    "now": 0,
    "later": 24,
}

# Storms recurve east as they move poleward, so the latitude effect is piecewise linear.
_LATITUDE_KNOTS = (0, 15, 25, 35, 45)

# Faster movement indicates a mistyped position, so those examples are downweighted.
_MAX_DEGREES_PER_DAY = 20


def forecast_positions(points: DataFrame) -> DataFrame:
    """Forecast from each held-out point that has observations exactly 24 hours before and after.

    Poleward and eastward displacements are fitted as separate linear models. Returns an empty
    DataFrame if there are no training examples.
    """
    north, east = _compute_velocity("later")
    max_speed = greatest(
        *[hypot(*_compute_velocity(fix)) for fix in _FIX_OFFSET_HOURS if fix != "now"]
    )
    examples = materialize(_build_examples(points), "position_cases").withColumns(
        {
            "features": _build_features(),
            "poleward": north * _hemisphere_sign(),
            "eastward": east,
            "trust": greatest(max_speed / _MAX_DEGREES_PER_DAY, lit(1.0)) ** -4,
        }
    )
    train_df = examples.filter(~is_held_out())
    test_df = examples.filter(is_held_out())
    labels = ("poleward", "eastward")
    if train_df.isEmpty():
        test_df = train_df
    else:
        fit_jobs = [partial(fit_linear, train_df, label, "trust") for label in labels]
        for label, model in zip(
            labels, run_concurrently(points.sparkSession, *fit_jobs)
        ):
            test_df = model.transform(test_df.drop(label)).withColumnRenamed(
                "prediction", label
            )
    latitude = col("now.latitude") + col("poleward") * _hemisphere_sign()
    longitude = col("now.longitude") + col("eastward")
    return test_df.select(
        "storm_id",
        "observed_at",
        col("later.latitude").alias("later_latitude"),
        col("later.longitude").alias("later_longitude"),
        clamp(latitude, -90, 90).alias("forecast_latitude"),
        (pmod(longitude + 180, lit(360)) - 180).alias("forecast_longitude"),
    )


def _build_examples(points: DataFrame) -> DataFrame:
    """Explode each point to its five possible examples, to avoid sorting or collecting tracks."""
    exploded = points.withColumn("lead", explode(lit(list(_FIX_OFFSET_HOURS.values()))))
    issue_time = col("observed_at") - col("lead") * hours_interval(1)

    def get_position(lead: int) -> Column:
        axes = ("latitude", "longitude")
        return struct(
            *[F.max(when(col("lead") == lead, col(a))).alias(a) for a in axes]
        )

    examples = exploded.groupBy("storm_id", issue_time.alias("observed_at")).agg(
        *[get_position(lead).alias(fix) for fix, lead in _FIX_OFFSET_HOURS.items()]
    )
    return examples.dropna(
        subset=["day_before.latitude", "now.latitude", "later.latitude"]
    )


def _hemisphere_sign() -> Column:
    return when(col("now.latitude") < 0, -1).otherwise(1)


def _compute_velocity(fix: str) -> tuple[Column, Column]:
    """Return north and east velocity (degrees/day) between `fix` and now; null if it is missing."""
    days = _FIX_OFFSET_HOURS[fix] / 24
    delta_lat = col(f"{fix}.latitude") - col("now.latitude")
    return (
        delta_lat / days,
        wrap_longitude(col(f"{fix}.longitude") - col("now.longitude")) / days,
    )


def _build_features() -> Column:
    """Build the feature vector. A missing velocity falls back to the next longer interval's."""
    features = [
        greatest(F.abs("now.latitude") - knot, lit(0)) for knot in _LATITUDE_KNOTS
    ]
    north = east = lit(None)
    for fix in ("day_before", "hours_12", "hours_6"):
        north, east = map(coalesce, _compute_velocity(fix), (north, east))
        features += [north * _hemisphere_sign(), east]
    return assemble_features(features)
