"""Jobs that ingest the track archive and change feeds from a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starmart.feeds import name_revisions, severity, track_updates
from starmart.feeds.archive import build_archive_points, flatten_archive
from starmart.feeds.pair_loads import IncrementalPairTable
from starmart.plans import storms
from starmart.plans.names import baby_names_fact
from starmart.plans.wind_scale import with_wind_category
from starmart.quality.names import load_landed_births
from starmart.quality.storms import load_landed_points
from starmart.sources.csv import read_csv
from starmart.sources.landing import read_landed
from starmart.sources.parquet import write_parquet
from starmart.sources.raw_files import STORM_HEADER, write_storm_csv
from starmart.workspace import run_concurrently, resolve_table_dir

SECOND_LOAD_START_YEAR = 2000


def _load_births_and_revisions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    valid_revisions = name_revisions.get_valid_revisions(
        read_landed(spark, data_dir, "name_revisions"),
        read_landed(spark, data_dir, "state_list"),
    )
    return load_landed_births(spark, data_dir), valid_revisions


def track_archive_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the archived track text into the storm CSV's columns and write it as CSV."""
    flattened = flatten_archive(read_landed(spark, data_dir, "track_archive_lines"))
    path = resolve_table_dir(spark, "track_archive", output_dir)
    write_storm_csv(flattened, path)
    csv_schema = flattened.withColumnsRenamed(STORM_HEADER).schema
    return read_csv(spark, path, csv_schema, header=True, line_breaks=True).toDF(
        *flattened.columns
    )


def archive_track_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive as typed, geocoded track points so analyses can include older storms."""
    tables = ("track_archive_lines", "state_borders", "state_list")
    points = build_archive_points(
        *[read_landed(spark, data_dir, name) for name in tables]
    )
    return write_parquet(
        points, resolve_table_dir(spark, "archive_track_points", output_dir)
    )


def track_state_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each position in the update feed to a state."""
    tables = ("track_updates", "state_borders", "state_list")
    return track_updates.geocode_updates(
        *[read_landed(spark, data_dir, name) for name in tables]
    )


def name_counts_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the name counts by year and merge the revision feed into them."""
    births, valid_revisions = _load_births_and_revisions(spark, data_dir)
    table = name_revisions.NameCountTable(
        spark, resolve_table_dir(spark, "revised_counts", output_dir)
    )
    table.load(births)
    table.merge(valid_revisions)
    return table.read()


def name_count_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of name counts so earlier analyses can be reproduced."""
    history = name_revisions.build_count_history(
        *_load_births_and_revisions(spark, data_dir)
    )
    return write_parquet(
        history, resolve_table_dir(spark, "name_count_history", output_dir)
    )


def name_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview, per birth year, how many counts and births the revision feed would change."""
    return name_revisions.compute_revision_impact(
        *_load_births_and_revisions(spark, data_dir)
    )


def track_points_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the track points and merge the feed's inserts, updates and deletes into them."""
    table = track_updates.TrackPointTable(
        spark, resolve_table_dir(spark, "updated_points", output_dir)
    )
    table.load(load_landed_points(spark, data_dir))
    table.merge(read_landed(spark, data_dir, "track_updates"))
    return table.read()


def storm_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which storms the update feed adds, removes, upgrades, downgrades or revises."""
    updates = read_landed(spark, data_dir, "track_updates")
    return track_updates.find_changed_storms(
        load_landed_points(spark, data_dir), updates
    )


def severity_dim_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the severity dimension and upsert the feed's reports, preserving existing ids."""
    observations = storms.storms_by_name_dim(
        read_landed(spark, data_dir, "storm_tracks")
    )
    valid_updates = track_updates.get_valid_updates(
        read_landed(spark, data_dir, "track_updates")
    )
    table = severity.open_severity_table(
        spark, resolve_table_dir(spark, "updated_severity", output_dir)
    )
    dimension = storms.storms_severity_dim(
        with_wind_category(observations, storms.WIND_COLUMN)
    )
    table.replace(dimension, next_id=dimension.count())
    first_new_id = severity.upsert_severity(
        table, severity.updates_to_observations(valid_updates)
    )
    return table.read().withColumn("is_new", col("severity_id") >= first_new_id)


def storm_names_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: int = SECOND_LOAD_START_YEAR,
) -> DataFrame:
    """Load the storm-name pairs for the early years, then incrementally load the later years.

    The second load is submitted twice to simulate a retry. Loads are idempotent, so the retry is
    a no-op.
    """

    def with_load_no(fact: DataFrame, year_column: str) -> DataFrame:
        return fact.withColumn(
            "load_no", when(col(year_column) >= second_load_from, 2).otherwise(1)
        )

    name_fact, storm_fact = run_concurrently(
        spark,
        lambda: baby_names_fact(read_landed(spark, data_dir, "name_lines")),
        lambda: storms.build_storm_fact_from_tracks(
            read_landed(spark, data_dir, "storm_tracks")
        ),
    )
    pair_table = IncrementalPairTable(
        spark, resolve_table_dir(spark, "storm_name_pairs", output_dir)
    )
    for load_no in (1, 2, 2):
        pair_table.add(
            load_no,
            with_load_no(name_fact, "birth_year"),
            with_load_no(storm_fact, "storm_year"),
        )
    return pair_table.read()
