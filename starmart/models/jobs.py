"""Modelling jobs that read from a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics.names import aggregate_yearly_births
from starmart.analytics.storms import storm_summary
from starmart.models import (
    clusters,
    counterfactual,
    forecast,
    hurricanes,
    panel,
    positions,
    wind,
)
from starmart.quality.names import load_base_births
from starmart.quality.storms import load_base_points


def _load_storms_and_yearly_births(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    storms = storm_summary(load_base_points(spark, data_dir))
    return storms, aggregate_yearly_births(load_base_births(spark, data_dir))


def wind_from_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wind speed from pressure and position, so more observations can be classified."""
    return wind.estimate_winds(load_base_points(spark, data_dir))


def hurricane_early_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a storm will become a hurricane from its first day of observations."""
    return hurricanes.predict_hurricane_probability(load_base_points(spark, data_dir))


def storm_position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast storm positions one day ahead from past tracks, evaluated on held-out seasons."""
    return positions.forecast_positions(load_base_points(spark, data_dir))


def storm_track_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster storm tracks by their start and end positions."""
    return clusters.cluster_routes(load_base_points(spark, data_dir))


def name_trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names by popularity per decade to find those with similar trends."""
    return clusters.cluster_name_trends(load_base_births(spark, data_dir))


def name_births_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each name's births one year ahead, evaluated on the last five years."""
    return forecast.forecast_births(*_load_storms_and_yearly_births(spark, data_dir))


def storm_effect_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean storm effect on a name's next-year births, net of name and year effects."""
    return panel.estimate_exposure_effects(
        *_load_storms_and_yearly_births(spark, data_dir)
    )


def storm_name_counterfactual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each storm's effect on births with its name, with bounds, from matched controls."""
    return counterfactual.estimate_counterfactual_births(
        *_load_storms_and_yearly_births(spark, data_dir)
    )
