"""Jobs that backfill a stream from a directory of landed tables and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.streaming import deliveries, updates
from starmart.streaming.launch import run_backfill


def stream_name_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain national totals per name and year as name files arrive."""
    return run_backfill(deliveries.NameTotals, spark, data_dir, output_dir)


def stream_severity_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the severity dimension as storm CSV files arrive, preserving surrogate keys."""
    return run_backfill(deliveries.SeverityDimension, spark, data_dir, output_dir)


def stream_namesake_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join incoming name lines to storms of the same name in the birth year or the year before."""
    return run_backfill(deliveries.NamesakeLines, spark, data_dir, output_dir)


def stream_storm_name_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain namesake totals per storm as storm rows and name lines arrive."""
    return run_backfill(deliveries.StormNamesakes, spark, data_dir, output_dir)


def stream_track_updates_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and clean the storm update feed, storing each update exactly once."""
    return run_backfill(updates.CleanUpdates, spark, data_dir, output_dir)


def stream_storm_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each storm's latest position and peak wind, applying corrections and deletes."""
    return run_backfill(updates.StormStatus, spark, data_dir, output_dir)


def stream_basin_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily storm activity and late report counts per basin."""
    return run_backfill(updates.BasinDays, spark, data_dir, output_dir)


def stream_hurricane_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each storm's hurricane-strength reports as they arrive."""
    return run_backfill(updates.HurricaneSpells, spark, data_dir, output_dir)


def stream_category_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per storm and category, for the first report at or above that category."""
    return run_backfill(updates.CategoryAlerts, spark, data_dir, output_dir)
