"""Estimate wind speed from pressure and position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, greatest, lit, radians, sin, sqrt, when

from starmart.models.fitting import clamp, assemble_features, fit_linear, is_held_out
from starmart.workspace import materialize

AMBIENT_PRESSURE_MBAR = 1013
MAX_WIND_KT = 200


def pressure_deficit(pressure: Column) -> Column:
    """Return ambient pressure minus storm pressure, clamped to a physically plausible range."""
    return clamp(AMBIENT_PRESSURE_MBAR - pressure, -30, 170)


def clamp_wind() -> Column:
    """Clamp `wind_kt` to a physically plausible range, for use as a feature."""
    return clamp(col("wind_kt"), 0, MAX_WIND_KT)


def _build_features() -> Column:
    """Build the feature vector. Wind grows roughly as sqrt(deficit), less so at high latitudes."""
    deficit = pressure_deficit(col("pressure_mbar"))
    sqrt_deficit = sqrt(greatest(deficit, lit(0)))
    abs_latitude = F.abs("latitude")
    longitude = radians("longitude")
    return assemble_features(
        [
            deficit,
            deficit * deficit,
            sqrt_deficit,
            abs_latitude,
            abs_latitude * deficit,
            abs_latitude * sqrt_deficit,
            sin(longitude),
            cos(longitude),
        ]
    )


def estimate_winds(points: DataFrame) -> DataFrame:
    """Estimate wind speed for points that have a pressure and are missing wind or held out.

    The held-out points are used to evaluate imputation accuracy. Returns an empty DataFrame if
    there are no training examples.
    """
    with_pressure = points.select(
        "storm_id", "observed_at", "pressure_mbar", "wind_kt", "latitude", "longitude"
    ).filter(col("pressure_mbar").isNotNull())
    examples = materialize(with_pressure, "wind_examples").withColumn(
        "features", _build_features()
    )
    is_wind_missing = col("wind_kt").isNull()
    needs_prediction = is_wind_missing | is_held_out()
    # Train on winds as reported, but downweight outliers by how far they exceed MAX_WIND_KT.
    outlier_ratio = greatest(col("wind_kt") / MAX_WIND_KT, lit(1.0))
    train_df = examples.filter(~needs_prediction).withColumn("trust", outlier_ratio**-2)
    if train_df.isEmpty():
        predictions = train_df.withColumn("prediction", lit(0.0))
    else:
        predictions = fit_linear(train_df, "wind_kt", "trust").transform(
            examples.filter(needs_prediction)
        )
    return predictions.select(
        "storm_id",
        "observed_at",
        when(is_wind_missing, "filled").otherwise("held_out").alias("point_role"),
        "pressure_mbar",
        "wind_kt",
        greatest("prediction", lit(0.0)).alias("estimated_wind_kt"),
    )
