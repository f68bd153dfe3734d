"""Upserts into the severity dimension that preserve the surrogate keys used by fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, year

from starmart.feeds.track_updates import is_upsert
from starmart.operators.joins import lookup_join
from starmart.operators.keys import add_surrogate_key
from starmart.plans.storms import SEVERITY_KEY, WIND_COLUMN, get_peak_winds
from starmart.plans.warehouse import TABLE_SCHEMAS
from starmart.plans.wind_scale import with_wind_category
from starmart.sources.keyed_table import KeyedTable
from starmart.workspace import materialize


def open_severity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the severity dimension table."""
    return KeyedTable(spark, path, TABLE_SCHEMAS["storms_severity_dim"], SEVERITY_KEY)


def updates_to_observations(valid_updates: DataFrame) -> DataFrame:
    """Convert upserts for named storms to observations, including superseded upserts."""
    named_upserts = valid_updates.filter(is_upsert() & col("storm_name").isNotNull())
    return named_upserts.withColumns(
        {"storm_year": year("observed_at"), WIND_COLUMN: col("wind_kt").cast("float")}
    )


def upsert_severity(
    table: KeyedTable, observations: DataFrame, version: int | None = None
) -> int:
    """Upsert named-storm observations and return the next available id from before the upsert.

    Existing keys keep their id and take the higher wind speed. New keys get sequential ids in key
    order. Only changed rows are written, so replaying the same observations writes no rows.
    """
    peak_winds = materialize(
        get_peak_winds(with_wind_category(observations, WIND_COLUMN)), "peak_winds"
    )
    existing = table.read(among=peak_winds.select(*SEVERITY_KEY)).withColumnRenamed(
        WIND_COLUMN, "stored_wind"
    )
    joined = materialize(
        lookup_join(peak_winds, existing, SEVERITY_KEY), "severity_changes"
    )
    next_id = table.next_id()
    is_matched = col("severity_id").isNotNull()
    has_higher_wind = ~greatest(WIND_COLUMN, "stored_wind").eqNullSafe(
        col("stored_wind")
    )
    updates = joined.filter(is_matched & has_higher_wind).drop("stored_wind")
    unmatched = joined.filter(~is_matched).select(*SEVERITY_KEY, WIND_COLUMN)
    inserts = add_surrogate_key(unmatched, SEVERITY_KEY, "severity_id", start=next_id)
    table.commit(
        inserts.unionByName(updates), version=version, next_id=next_id + inserts.count()
    )
    return next_id
