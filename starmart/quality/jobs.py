"""Validation and audit jobs that run on a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.checks import profile_text_columns
from starmart.plans.build import build_warehouse
from starmart.plans.warehouse import Warehouse
from starmart.quality import names, storms
from starmart.quality.audit import audit_warehouse
from starmart.sources.landing import read_landed
from starmart.sources.parquet import write_parquet
from starmart.sources.raw_files import stage_all
from starmart.workspace import resolve_output_dir, resolve_table_dir


def _read_lines_and_states(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_landed(spark, data_dir, table) for table in ("name_lines", "state_list")
    ]


def name_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write birth counts per state, gender, year and name, aggregated from valid name lines."""
    counts_df = names.name_counts(names.load_landed_births(spark, data_dir))
    return write_parquet(counts_df, resolve_table_dir(spark, "name_counts", output_dir))


def name_lines_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid name lines with a rejection reason, so they can be fixed at the source."""
    rejected_df = names.get_rejected_lines(*_read_lines_and_states(spark, data_dir))
    return write_parquet(
        rejected_df, resolve_table_dir(spark, "name_lines_quarantine", output_dir)
    )


def name_files_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals per name file, to verify it loaded fully and its lines match its state."""
    return names.compute_file_control_totals(*_read_lines_and_states(spark, data_dir))


def storm_track_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid storm rows as typed track points, one per storm and timestamp."""
    points_df = storms.load_landed_points(spark, data_dir)
    return write_parquet(
        points_df, resolve_table_dir(spark, "storm_track_points", output_dir)
    )


def storm_rows_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine storm rows with an unparseable id, time or position, writing all their columns."""
    rejected_df = storms.get_rejected_rows(read_landed(spark, data_dir, "storm_tracks"))
    quarantine_df = write_parquet(
        rejected_df, resolve_table_dir(spark, "storm_rows_quarantine", output_dir)
    )
    return quarantine_df.select(
        "storm_id", "storm_date", "storm_time", "latitude", "longitude", "reasons"
    )


def storm_record_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find storms with missing or extra rows compared with their declared observation count."""
    return storms.check_record_counts(read_landed(spark, data_dir, "storm_tracks"))


def track_state_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count track points per state whose code matches the borders, contradicts them or is missing."""
    borders_df = read_landed(spark, data_dir, "state_borders")
    return storms.check_state_codes(
        storms.load_landed_points(spark, data_dir), borders_df
    )


def storm_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw storm column: missing values, padding, distinct values and min/max."""
    return profile_text_columns(read_landed(spark, data_dir, "storm_tracks"))


def warehouse_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, then audit the surrogate and foreign keys in the published files."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir))
    build_warehouse(stage_all(spark, data_dir), warehouse)
    return audit_warehouse(warehouse)
