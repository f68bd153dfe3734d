"""Change feed of inserted, updated and deleted storm observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, trim, when

from starmart.functions.geo import is_valid_coordinate
from starmart.functions.storm_ids import is_storm_id
from starmart.operators.aggregates import get_max_row_per_key
from starmart.operators.polygons import with_containing_ring
from starmart.plans.states import with_state_name
from starmart.plans.wind_scale import with_wind_category
from starmart.quality.storms import POINT_KEY, REPORTED_COLUMNS, clean_measurements
from starmart.sources.keyed_table import KeyedTable
from starmart.workspace import materialize

UPDATE_COLUMNS = (
    "update_id",
    "issued_at",
    "change_type",
    *POINT_KEY,
    *REPORTED_COLUMNS,
)
ISSUE_ORDER = ("issued_at", "update_id")

_STORED_SCHEMA = (
    "storm_id string, observed_at timestamp_ntz, storm_name string, storm_type string, "
    "latitude double, longitude double, wind_kt int, pressure_mbar int, storm_state_code string, "
    "category int, update_id bigint, issued_at timestamp_ntz, change_type string"
)


def is_upsert() -> Column:
    """Check whether a change is an upsert rather than a delete."""
    return col("change_type") == "upsert"


def update_rejection_reason() -> Column:
    """Return the first validation failure for a raw update, or null if it is valid."""
    has_valid_position = is_valid_coordinate(
        col("latitude"), col("longitude")
    ).eqNullSafe(True)
    return (
        when(col("update_id").isNull(), "missing_update_id")
        .when(~is_storm_id(trim("storm_id")).eqNullSafe(True), "bad_id")
        .when(col("observed_at").isNull(), "missing_time")
        .when(
            ~col("change_type").isin("upsert", "delete").eqNullSafe(True),
            "bad_change_type",
        )
        .when(is_upsert() & ~has_valid_position, "bad_position")
    )


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return cleaned, valid updates. Duplicate deliveries are not removed."""
    valid_updates = updates.filter(update_rejection_reason().isNull()).withColumn(
        "storm_id", trim("storm_id")
    )
    return clean_measurements(valid_updates).select(*UPDATE_COLUMNS)


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return invalid updates in their raw form, with a rejection `reason` column."""
    return updates.withColumn("reason", update_rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_latest_updates(valid_updates: DataFrame) -> DataFrame:
    """Return the most recently issued update for each observation."""
    return get_max_row_per_key(valid_updates, POINT_KEY, ISSUE_ORDER)


def geocode_updates(
    updates: DataFrame, borders: DataFrame, states: DataFrame
) -> DataFrame:
    """Reverse geocode each update's position to a state, which the feed does not provide."""
    positions = (
        updates.filter(is_valid_coordinate(col("latitude"), col("longitude")))
        .select("update_id", "latitude", "longitude")
        .dropDuplicates(["update_id"])
    )
    geocoded = with_containing_ring(
        positions, borders, "state_code", "storm_state_code"
    )
    return with_state_name(geocoded, "storm_state_code", states)


class TrackPointTable:
    """Track points table that supports merging the feed in any number of batches, in any order.

    Each point stores its latest update, including delete tombstones, so late-arriving older
    updates are ignored. A merge writes only changed points, and an interrupted merge leaves the
    table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _STORED_SCHEMA, POINT_KEY)

    def load(self, points: DataFrame) -> None:
        """Replace the table contents with validated track points."""
        default_metadata = {
            "update_id": lit(None).cast("bigint"),
            "issued_at": lit(None).cast("timestamp_ntz"),
            "change_type": lit("upsert"),
        }
        self._table.replace(points.withColumns(default_metadata))

    def merge(self, updates: DataFrame) -> None:
        """Merge raw updates. Existing state codes are preserved, since the feed has none."""
        join_keys = list(POINT_KEY)
        latest_updates = materialize(
            get_latest_updates(get_valid_updates(updates)), "decided_updates"
        )
        issue_order = struct(*ISSUE_ORDER)
        existing = self._table.read(among=latest_updates.select(*join_keys))
        newer_updates = latest_updates.join(
            existing.select(
                *join_keys, "storm_state_code", issue_order.alias("stored_issue")
            ),
            join_keys,
            "left",
        ).filter(col("stored_issue").isNull() | (issue_order > col("stored_issue")))
        self._table.commit(with_wind_category(newer_updates, "wind_kt"))

    def read(self) -> DataFrame:
        """Return the current, non-deleted points, each with its latest update id, if any."""
        return self._table.read().filter(is_upsert()).drop("issued_at", "change_type")


def find_changed_storms(points: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the storms whose point count, peak wind or category the raw `updates` would change."""
    latest_updates = with_wind_category(
        get_latest_updates(get_valid_updates(updates)), "wind_kt"
    )
    intensity = struct("wind_kt", coalesce("category", lit(0)).alias("category"))
    joined = points.select(*POINT_KEY, intensity.alias("before")).join(
        latest_updates.select(*POINT_KEY, "change_type", intensity.alias("reported")),
        list(POINT_KEY),
        "full",
    )
    has_no_update = col("change_type").isNull()
    snapshots = {
        "before": col("before"),
        "after": when(has_no_update, col("before")).when(is_upsert(), col("reported")),
    }
    storm_stats = joined.groupBy("storm_id").agg(
        *[
            count(point).alias(f"points_{suffix}")
            for suffix, point in snapshots.items()
        ],
        *[
            F.max(point["wind_kt"]).alias(f"wind_{suffix}")
            for suffix, point in snapshots.items()
        ],
        *[
            F.max(point["category"]).alias(f"category_{suffix}")
            for suffix, point in snapshots.items()
        ],
    )

    def has_changed(metric: str) -> Column:
        return ~col(f"{metric}_before").eqNullSafe(col(f"{metric}_after"))

    change_kind = (
        when(col("points_before") == 0, "added")
        .when(col("points_after") == 0, "removed")
        .when(col("category_after") > col("category_before"), "upgraded")
        .when(col("category_after") < col("category_before"), "downgraded")
        .otherwise("revised")
    )
    changed = storm_stats.filter(
        has_changed("points") | has_changed("wind") | has_changed("category")
    )
    return changed.select(
        "storm_id", change_kind.alias("change_kind"), *changed.columns[1:]
    )
