"""Warehouse jobs that run on a directory of landed tables.

Ingestion jobs first stage their source in its raw file format, so they read it exactly as they
would a real delivery. Jobs that publish a table return it as read back from the published files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, length, lit

from starmart.plans import names, namesakes, states, storms
from starmart.plans.build import build_warehouse
from starmart.plans.warehouse import Warehouse
from starmart.plans.wind_scale import (
    with_wind_category,
    wind_scale_ref,
    join_wind_scale,
)
from starmart.sources import raw_files
from starmart.sources.landing import read_landed
from starmart.sources.parquet import write_partitioned_parquet
from starmart.workspace import resolve_output_dir, run_concurrently

PREVIEW_ROWS = 10

_OBSERVATION_COLUMNS = (
    "storm_id",
    "storm_name",
    "storm_date",
    "storm_time",
    "storm_type",
)


def _read_staged_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_files.read_name_files(
        spark, raw_files.stage_table(spark, data_dir, "name_lines")
    )


def _read_staged_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_files.read_storm_csv(
        spark, raw_files.stage_table(spark, data_dir, "storm_tracks")
    )


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return storms.storms_by_name_dim(read_landed(spark, data_dir, "storm_tracks"))


def _publish_and_read(table: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    spark = df.sparkSession
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir))
    warehouse.publish(table, df)
    return warehouse.read(table)


def state_ref(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the state list from its JSON array and publish it with dense ids."""
    states_df = raw_files.read_state_json(
        spark, raw_files.stage_table(spark, data_dir, "state_list")
    )
    return _publish_and_read("state_ref", states.state_ref(states_df), output_dir)


def baby_names_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all name files and publish one cleaned row per line, with dense ids in sorted order."""
    fact_df = names.baby_names_fact(_read_staged_name_lines(spark, data_dir))
    return _publish_and_read("baby_names_fact", fact_df, output_dir)


def storms_by_name_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the storm CSV and publish the cleaned observations of named storms."""
    observations_df = storms.storms_by_name_dim(_read_staged_tracks(spark, data_dir))
    return _publish_and_read("storms_by_name_dim", observations_df, output_dir)


def storms_location_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the states that each named storm passed over, by storm type."""
    dim_df = storms.storms_location_dim(_load_observations(spark, data_dir))
    return _publish_and_read("storms_location_dim", dim_df, output_dir)


def storms_severity_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each named storm's peak wind speed per year and hurricane category."""
    dim_df = storms.storms_severity_dim(
        with_wind_category(_load_observations(spark, data_dir), storms.WIND_COLUMN)
    )
    return _publish_and_read("storms_severity_dim", dim_df, output_dir)


def storms_metadata_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the storm fact table, linking named storms to the severity and location dimensions."""
    fact_df = storms.build_storm_fact_from_tracks(
        read_landed(spark, data_dir, "storm_tracks")
    )
    return _publish_and_read("storms_metadata_fact", fact_df, output_dir)


def storms_baby_names_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the main fact table: a many-to-many join of storm and baby-name records on name."""
    fact_dfs = run_concurrently(
        spark,
        lambda: names.baby_names_fact(read_landed(spark, data_dir, "name_lines")),
        lambda: storms.build_storm_fact_from_tracks(
            read_landed(spark, data_dir, "storm_tracks")
        ),
    )
    pairs_df = namesakes.storms_baby_names_fact(*fact_dfs)
    return _publish_and_read("storms_baby_names_fact", pairs_df, output_dir)


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all eight tables from raw files and return their row counts and id ranges."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir))
    build_warehouse(raw_files.stage_all(spark, data_dir), warehouse)
    return warehouse.inventory()


def storm_observation_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named-storm observation with its category and wind range, null if uncategorized."""
    classified_df = join_wind_scale(
        _load_observations(spark, data_dir), storms.WIND_COLUMN, wind_scale_ref(spark)
    )
    return classified_df.select(
        *_OBSERVATION_COLUMNS, storms.WIND_COLUMN, "category", "sustained_wind_kt"
    )


def storm_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the severity and location ids to each named-storm observation, for drill-down queries."""
    keyed_df = storms.add_observation_dimension_ids(_load_observations(spark, data_dir))
    return keyed_df.select(
        *_OBSERVATION_COLUMNS, "storm_state_code", "severity_id", "location_id"
    )


def storm_rows_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate named-storm observations on all cleaned columns and count their occurrences."""
    observations_df = _load_observations(spark, data_dir)
    return observations_df.groupBy(*observations_df.columns).agg(
        count("*").alias("copies")
    )


def severity_dim_fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity dimension with numeric nulls set to 0, for tools that mishandle null."""
    classified_df = with_wind_category(
        _load_observations(spark, data_dir), storms.WIND_COLUMN
    )
    return storms.storms_severity_dim(classified_df).fillna(0)


def baby_names_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign name-line ids in lexicographic order, for consumers that rely on untyped-load ids."""
    return names.build_baby_names_as_text(read_landed(spark, data_dir, "name_lines"))


def storm_date_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten raw storm dates, for inspecting their format before a load."""
    return (
        read_landed(spark, data_dir, "storm_tracks")
        .select("storm_date")
        .limit(PREVIEW_ROWS)
    )


def storms_dim_to_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the published observations to Parquet partitioned by year and return control totals.

    The CSV is published twice, so the totals also verify that publishing overwrites, not appends.
    """
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir))
    observations_df = _load_observations(spark, data_dir)
    warehouse.publish("storms_by_name_dim", observations_df)
    warehouse.publish("storms_by_name_dim", observations_df)
    parquet_df = write_partitioned_parquet(
        warehouse.read("storms_by_name_dim"),
        f"{warehouse.folder}/storms_by_year",
        "storm_year",
    )
    return parquet_df.groupBy("storm_year").agg(
        count("*").alias("row_count"),
        count_distinct("storm_id").alias("storm_count"),
        count("storm_state_code").alias("rows_with_state"),
        F.sum(length("storm_name")).alias("name_length"),
        coalesce(F.sum(col(storms.WIND_COLUMN).cast("bigint")), lit(0)).alias(
            "wind_sum"
        ),
    )
