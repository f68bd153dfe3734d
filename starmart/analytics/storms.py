"""Storm-level analytics: summaries by storm, season and state, overlaps and name reuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    size,
    struct,
    when,
)

from starmart.functions.storm_ids import extract_basin, extract_season
from starmart.functions.time import MINUTE, REPORT_INTERVAL, clock
from starmart.operators.intervals import interval_join
from starmart.operators.joins import lookup_join
from starmart.operators.sequences import (
    running_last,
    running_max,
    running_sum,
    with_preceding_aggregates,
)
from starmart.plans.states import with_state_name
from starmart.plans.wind_scale import MAJOR_CATEGORY, WIND_SCALE, wind_scale_ref
from starmart.workspace import materialize

# Accumulated cyclone energy (ACE) includes six-hourly reports of these storm types at or above
# this wind speed.
_ENERGY_TYPES = ("TS", "SS", "HU")
_ENERGY_MIN_WIND_KT = 34
_ENERGY_UNIT = 10_000


def storm_summary(points: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate points to one row per storm, including `hit_states` and any `extra_aggregates`."""
    named_at = when(col("storm_name").isNotNull(), col("observed_at"))
    hit_states = collect_set("storm_state_code")
    return points.groupBy("storm_id").agg(
        extract_basin("storm_id").alias("basin"),
        extract_season("storm_id").alias("season"),
        max_by("storm_name", named_at).alias("storm_name"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        count("*").alias("point_count"),
        F.max("wind_kt").alias("peak_wind_kt"),
        F.min("pressure_mbar").alias("min_pressure_mbar"),
        coalesce(F.max("category"), lit(0)).alias("peak_category"),
        size(hit_states).cast("bigint").alias("states_hit"),
        hit_states.alias("hit_states"),
        *extra_aggregates,
    )


def filter_named_storms(storms: DataFrame) -> DataFrame:
    """Return storms with a non-null name."""
    return storms.filter(col("storm_name").isNotNull())


def get_max_category_by_name_and_year(storms: DataFrame, lags: list[int]) -> DataFrame:
    """Return the max `storm_category` per name and birth year among storms `lags` years earlier."""
    lagged_storms = filter_named_storms(storms).withColumn("lag", explode(lit(lags)))
    return lagged_storms.groupBy(
        col("storm_name").alias("birth_name"),
        (col("season") + col("lag")).alias("birth_year"),
    ).agg(F.max("peak_category").alias("storm_category"))


def summarize_seasons(points: DataFrame) -> DataFrame:
    """Compute storm, hurricane and landfall counts and total ACE per basin and season."""
    is_ace_eligible = (
        (clock(col("observed_at")) % REPORT_INTERVAL == 0)
        & col("storm_type").isin(*_ENERGY_TYPES)
        & (col("wind_kt") >= _ENERGY_MIN_WIND_KT)
    )
    squared_wind_sum = F.sum(
        when(is_ace_eligible, F.pow("wind_kt", 2)).otherwise(0.0)
    ).alias("squares")
    return (
        storm_summary(points, squared_wind_sum)
        .groupBy("basin", "season")
        .agg(
            count("*").alias("storm_count"),
            count("storm_name").alias("named_count"),
            count_if(col("peak_category") >= 1).alias("hurricane_count"),
            count_if(col("peak_category") >= MAJOR_CATEGORY).alias("major_count"),
            count_if(col("states_hit") > 0).alias("landfall_count"),
            (F.sum("squares") / _ENERGY_UNIT).alias("cyclone_energy"),
        )
    )


def pivot_state_categories(points: DataFrame, states: DataFrame) -> DataFrame:
    """Count storms for every state, pivoted by each storm's highest category in that state."""
    category_columns = {0: "below_hurricane"} | {
        band[0]: f"category_{band[0]}" for band in WIND_SCALE
    }
    state_storms = points.groupBy(
        col("storm_state_code").alias("state_code"), "storm_id"
    ).agg(
        coalesce(F.max("category"), lit(0)).alias("strength"),
        F.max(when(col("category").isNotNull(), col("observed_at"))).alias(
            "hurricane_at"
        ),
    )
    category_counts = state_storms.groupBy("state_code").agg(
        *[
            count_if(col("strength") == category).alias(name)
            for category, name in category_columns.items()
        ],
        F.max("hurricane_at").alias("last_hurricane_at"),
    )
    all_states = states.select(
        col("code").alias("state_code"), col("state").alias("state_name")
    )
    return all_states.join(category_counts, "state_code", "left").fillna(
        0, list(category_columns.values())
    )


def build_damage_outlook(points: DataFrame, states: DataFrame) -> DataFrame:
    """Summarize each hurricane per state, with the expected damage for its peak category there."""
    state_hurricanes = (
        points.dropna(subset=["storm_state_code", "category"])
        .groupBy("storm_id", col("storm_state_code").alias("state_code"))
        .agg(
            F.min("observed_at").alias("arrived_at"),
            F.max("wind_kt").alias("peak_wind_kt"),
            F.max("category").alias("category"),
        )
    )
    wind_scale = wind_scale_ref(points.sparkSession).select(
        "category", "brief_damage_description"
    )
    enriched = with_state_name(state_hurricanes, "state_code", states).join(
        broadcast(wind_scale), "category"
    )
    return enriched.select(
        "storm_id",
        "state_code",
        "state_name",
        "arrived_at",
        "peak_wind_kt",
        *wind_scale.columns,
    )


def find_concurrent_storms(storms: DataFrame) -> DataFrame:
    """Return the unique pairs of storms that were active in the same basin at the same time.

    Two storms overlap if and only if the later one starts within the earlier one's active
    interval, so the join only produces overlapping pairs, however many storms a basin has.
    """
    active_interval = struct(
        clock(col("first_seen"), MINUTE).alias("start"),
        "storm_id",
        clock(col("last_seen"), MINUTE).alias("end"),
        "first_seen",
        "last_seen",
        "peak_category",
    )
    intervals = materialize(
        storms.select("basin", active_interval.alias("life")), "storm_lives"
    )
    pairs = interval_join(
        intervals.select(
            "basin", col("life").alias("later"), col("life.start").alias("began")
        ),
        intervals.select(
            "basin", col("life").alias("earlier"), "life.start", "life.end"
        ),
        keys=["basin"],
        point="began",
        low="start",
        high="end",
    )

    def get_pair_columns(field: str) -> list[Column]:
        return [col(side)[field] for side in ("earlier", "later")]

    return pairs.filter(col("earlier") < col("later")).select(
        least(*get_pair_columns("storm_id")).alias("storm_id_a"),
        greatest(*get_pair_columns("storm_id")).alias("storm_id_b"),
        col("later.first_seen").alias("overlap_start"),
        least(*get_pair_columns("last_seen")).alias("overlap_end"),
        (least(*get_pair_columns("end")) - col("began")).alias("overlap_minutes"),
        (least(*get_pair_columns("peak_category")) >= 1).alias("both_hurricanes"),
    )


def compute_name_reuse(storms: DataFrame) -> DataFrame:
    """Number each name's storms chronologically and add statistics on the name's earlier uses."""
    order_columns = ["season", "first_seen", "storm_id"]
    named_storms = materialize(
        filter_named_storms(storms).select(
            "storm_name", *order_columns, "peak_category"
        ),
        "name_uses",
    )
    name_history = with_preceding_aggregates(
        named_storms,
        keys=["storm_name"],
        block=struct("season", col("first_seen").cast("date").alias("day")),
        order=order_columns,
        earlier_uses=running_sum(lit(1)),
        previous=running_last(struct("storm_id", "season")),
        strongest_earlier_category=running_max(col("peak_category")),
    )
    use_no = (coalesce("earlier_uses", lit(0)) + 1).cast("int")
    return lookup_join(
        name_history, named_storms.groupBy("storm_name").count(), ["storm_name"]
    ).select(
        "storm_id",
        "storm_name",
        "season",
        use_no.alias("use_no"),
        col("previous.storm_id").alias("previous_storm_id"),
        (col("season") - col("previous.season")).alias("years_since"),
        "strongest_earlier_category",
        (use_no == col("count")).alias("is_last_use"),
    )
