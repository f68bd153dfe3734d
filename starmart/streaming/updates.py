"""Streaming pipelines for the storm update feed. Each `start` takes the stream of raw updates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    size,
    struct,
    substring,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.feeds.track_updates import (
    ISSUE_ORDER,
    get_latest_updates,
    is_upsert,
    get_rejected_updates,
    get_valid_updates,
)
from starmart.functions.storm_ids import extract_basin
from starmart.functions.time import HOUR, clock, hours_interval
from starmart.plans.wind_scale import with_wind_category
from starmart.quality.storms import POINT_KEY
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.landing import LANDED_SCHEMAS
from starmart.streaming.copies import deduplicate_by_id
from starmart.streaming.stored import CheckpointedStream, commit_batch

LATE_AFTER_HOURS = 48
SPELL_GAP_HOURS = 12

_UPDATE_SCHEMA = (
    "update_id bigint, issued_at timestamp_ntz, change_type string, storm_id string, "
    "observed_at timestamp_ntz, storm_name string, storm_type string, latitude double, "
    "longitude double, wind_kt int, pressure_mbar int"
)


def _filter_hurricane_reports(updates: DataFrame) -> DataFrame:
    """Return the valid upserts that have a hurricane `category`."""
    reports = with_wind_category(
        get_valid_updates(updates).filter(is_upsert()), "wind_kt"
    )
    return reports.filter(col("category").isNotNull())


class CleanUpdates(CheckpointedStream):
    """Cleaned and deduplicated valid updates, with invalid records in a quarantine table."""

    SOURCES = ("track_updates",)
    TABLE = "clean_updates"

    def start(self, updates: DataFrame) -> list[StreamingQuery]:
        """Route updates to the clean table or the quarantine table."""
        return [
            self._append(
                deduplicate_by_id(get_valid_updates(updates), "update_id"), "updates"
            ),
            self._append(get_rejected_updates(updates), "quarantine"),
        ]

    def read(self) -> DataFrame:
        """Return the valid updates written so far."""
        return self._appended("updates", _UPDATE_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the raw records rejected so far, each with its rejection `reason`."""
        return self._appended(
            "quarantine", f"{LANDED_SCHEMAS['track_updates']}, reason string"
        )


class BasinDays(CheckpointedStream):
    """Report, storm and late report counts and peak wind per basin and observation date."""

    SOURCES = ("track_updates",)
    TABLE = "basin_days"

    @cached_property
    def _days(self) -> KeyedTable:
        schema = (
            "basin string, observed_on date, report_count bigint, storm_count bigint, "
            "max_wind_kt int, late_count bigint"
        )
        return self._table("days", schema, "observed_on", "basin")

    def start(self, updates: DataFrame) -> list[StreamingQuery]:
        """Deduplicate the feed's reports and aggregate them by basin and date."""
        upserts = get_valid_updates(updates).filter(is_upsert())
        projected = upserts.select(*ISSUE_ORDER, *POINT_KEY, "wind_kt")
        reports = deduplicate_by_id(projected, "update_id")
        # Six digits identify a storm within a basin, which bounds the set kept in each day's state.
        storm_number = substring("storm_id", 3, 6).cast("int")
        is_late = col("issued_at") > col("observed_at") + hours_interval(
            LATE_AFTER_HOURS
        )
        daily_metrics = reports.groupBy(
            extract_basin("storm_id").alias("basin"),
            col("observed_at").cast("date").alias("observed_on"),
        ).agg(
            count("*").alias("report_count"),
            size(collect_set(storm_number)).cast("bigint").alias("storm_count"),
            F.max("wind_kt").alias("max_wind_kt"),
            count_if(is_late).alias("late_count"),
        )
        return [self._each_batch(daily_metrics, partial(commit_batch, self._days))]

    def read(self) -> DataFrame:
        """Return the current daily metrics."""
        return self._days.read()


class CategoryAlerts(CheckpointedStream):
    """For each storm and category, the earliest issued report at or above that category."""

    SOURCES = ("track_updates",)
    TABLE = "category_alerts"

    @cached_property
    def _alerts(self) -> KeyedTable:
        schema = (
            "storm_id string, alert_level int, update_id bigint, issued_at timestamp_ntz, "
            "observed_at timestamp_ntz, wind_kt int"
        )
        return self._table("alerts", schema, "storm_id", "alert_level")

    def start(self, updates: DataFrame) -> list[StreamingQuery]:
        """Track each alert's first report with `min`, unaffected by duplicates or arrival order."""
        alerts = (
            _filter_hurricane_reports(updates)
            .withColumn("alert_level", explode(sequence(lit(1), "category")))
            .groupBy(*self._alerts.keys)
            .agg(F.min(struct(*ISSUE_ORDER, "observed_at", "wind_kt")).alias("first"))
            .select(*self._alerts.keys, "first.*")
        )
        return [self._each_batch(alerts, partial(commit_batch, self._alerts))]

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self._alerts.read()


class _StormView(CheckpointedStream, ABC):
    """A per-storm materialized view that supports retractions, unlike a streaming aggregation.

    Updates are stored in a history table, and each micro-batch recomputes the view for the affected
    storms. This is a regular distributed query, so no storm has to fit in one task's state.
    """

    SOURCES = ("track_updates",)

    @property
    @abstractmethod
    def _view(self) -> KeyedTable:
        """The table backing the view. Its first key column is `storm_id`."""

    @abstractmethod
    def _relevant(self, updates: DataFrame) -> DataFrame:
        """Filter and clean the raw updates that the view depends on."""

    @abstractmethod
    def _derive(self, history: DataFrame) -> DataFrame:
        """Compute the view's rows from the full, deduplicated history of the affected storms."""

    @cached_property
    def _history(self) -> KeyedTable:
        return self._table("history", _UPDATE_SCHEMA, "storm_id", "update_id")

    def start(self, updates: DataFrame) -> list[StreamingQuery]:
        """Refresh the view incrementally on each micro-batch."""
        return [self._each_batch(self._relevant(updates), self._refresh)]

    def read(self) -> DataFrame:
        """Return the current view."""
        return self._view.read()

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.commit(batch_df.distinct(), version=batch_id)
        affected_storms = self._history.written_in(batch_id).select("storm_id")
        recomputed = self._derive(self._history.read(among=affected_storms))
        self._view.commit(
            recomputed, deletes=self._view.read(among=affected_storms), version=batch_id
        )


class StormStatus(_StormView):
    """Latest track point, point count and peak wind per storm, after corrections and deletes."""

    TABLE = "storm_status"

    @cached_property
    def _view(self) -> KeyedTable:
        schema = (
            "storm_id string, point_count bigint, peak_wind_kt int, observed_at timestamp_ntz, "
            "storm_name string, storm_type string, latitude double, longitude double, wind_kt int"
        )
        return self._table("status", schema, "storm_id")

    def _relevant(self, updates: DataFrame) -> DataFrame:
        return get_valid_updates(updates)

    def _derive(self, history: DataFrame) -> DataFrame:
        status_cols = ("storm_name", "storm_type", "latitude", "longitude", "wind_kt")
        return (
            get_latest_updates(history)
            .filter(is_upsert())
            .groupBy("storm_id")
            .agg(
                count("*").alias("point_count"),
                F.max("wind_kt").alias("peak_wind_kt"),
                F.max(struct("observed_at", *status_cols)).alias("latest"),
            )
            .select("storm_id", "point_count", "peak_wind_kt", "latest.*")
        )


class HurricaneSpells(_StormView):
    """Sessions of hurricane-strength reports per storm. A late report can merge two sessions."""

    TABLE = "hurricane_spells"

    @cached_property
    def _view(self) -> KeyedTable:
        schema = (
            "storm_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "report_count bigint, peak_wind_kt int"
        )
        return self._table("spells", schema, "storm_id", "started_at")

    def _relevant(self, updates: DataFrame) -> DataFrame:
        return _filter_hurricane_reports(updates)

    def _derive(self, history: DataFrame) -> DataFrame:
        # Reports in a time bucket as wide as the session gap always share a session. Pre-aggregate
        # them so that a storm's window sorts two buckets per day instead of every report.
        time_bucket = clock(col("observed_at"), SPELL_GAP_HOURS * HOUR)
        buckets = history.groupBy("storm_id", time_bucket).agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            count("*").alias("report_count"),
            F.max("wind_kt").alias("peak_wind_kt"),
        )
        storm_window = Window.partitionBy("storm_id").orderBy("started_at")
        is_after_gap = col("started_at") > lag("ended_at").over(
            storm_window
        ) + hours_interval(SPELL_GAP_HOURS)
        return (
            buckets.withColumn("after_gap", is_after_gap)
            .withColumn("spell", count_if("after_gap").over(storm_window))
            .groupBy("storm_id", "spell")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("report_count").alias("report_count"),
                F.max("peak_wind_kt").alias("peak_wind_kt"),
            )
        )
