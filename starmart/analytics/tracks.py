"""Time-series analytics over each storm's track points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    make_dt_interval,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.arrays import array_literal
from starmart.functions.geo import great_circle_km, wrap_longitude
from starmart.functions.time import DAY, HOUR, REPORT_INTERVAL, clock, seconds_between
from starmart.operators.sequences import (
    RunningAggregate,
    running_last,
    running_sum,
    with_preceding_aggregates,
)
from starmart.workspace import materialize

RAPID_GAIN_KT = 30
LANDFALL_HORIZON = 20
MAX_FILL_GAP_HOURS = 24

# Tracks are sorted in time buckets of this length to limit skew. With at most one point per minute,
# a bucket has at most 43,200 points, even if one storm id accounts for most of the table.
_TIME_BUCKET_SECONDS = 30 * DAY

# Two-degree grid indexed in row-major order from (-90, -180), plus one extra index for all land.
_CELL_DEGREES = 2
_GRID_ROWS, _GRID_COLUMNS = 91, 181
_LAND_CELL = _GRID_ROWS * _GRID_COLUMNS


def _with_track_history(points: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
    materialized = materialize(points, "track")
    time_bucket = clock(col("observed_at"), _TIME_BUCKET_SECONDS)
    return with_preceding_aggregates(
        materialized, ["storm_id"], time_bucket, ["observed_at"], **aggregates
    )


def find_state_passages(points: DataFrame) -> DataFrame:
    """Sessionize each track into numbered passages of consecutive points over the same state."""
    state = col("storm_state_code")
    previous_state = col("previous.storm_state_code")
    with_previous = _with_track_history(
        points.select("storm_id", "observed_at", state, "wind_kt", "category"),
        previous=running_last(struct(state)),
    )
    land_points = with_previous.filter(state.isNotNull()).withColumns(
        {
            "enters": (~state.eqNullSafe(previous_state)).cast("int"),
            "from_sea": col("previous").isNotNull() & previous_state.isNull(),
        }
    )
    with_entry_counts = _with_track_history(
        land_points.drop("previous"), entries=running_sum(col("enters"))
    )
    passage_no = (coalesce("entries", lit(0)) + col("enters")).cast("int")
    return with_entry_counts.groupBy(
        "storm_id", passage_no.alias("passage_no"), state
    ).agg(
        F.min("observed_at").alias("entered_at"),
        F.max("observed_at").alias("last_at"),
        count("*").alias("point_count"),
        min_by("wind_kt", "observed_at").alias("entry_wind_kt"),
        coalesce(F.max("category"), lit(0)).alias("max_category"),
        bool_or("from_sea").alias("from_sea"),
    )


def build_track_legs(points: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the previous point to each row as a `start` struct, dropping each storm's first point."""
    point_columns = ("observed_at", "latitude", "longitude", *extra_columns)
    with_previous = _with_track_history(
        points.select("storm_id", *point_columns),
        start=running_last(struct(*point_columns)),
    )
    return with_previous.filter(col("start").isNotNull())


def compute_track_motion(points: DataFrame) -> DataFrame:
    """Compute each storm's distance, speed and time over land from the legs between its points."""
    start = col("start")
    legs = build_track_legs(points, "storm_state_code").select(
        "storm_id",
        great_circle_km(start, struct("latitude", "longitude")).alias("km"),
        seconds_between(start["observed_at"], col("observed_at")).alias("seconds"),
        start["storm_state_code"].isNotNull().alias("on_land"),
    )
    seconds = col("seconds")
    return legs.groupBy("storm_id").agg(
        count("*").alias("leg_count"),
        F.sum("km").alias("distance_km"),
        (F.sum("km") / (F.sum(seconds) / HOUR)).alias("mean_speed_kmh"),
        F.max(col("km") / (seconds / HOUR)).alias("max_speed_kmh"),
        (F.sum(when(col("on_land"), seconds).otherwise(0)) / HOUR).alias("land_hours"),
    )


def interpolate_gaps(
    points: DataFrame, max_gap_hours: int = MAX_FILL_GAP_HOURS
) -> DataFrame:
    """Interpolate position and wind for the six-hourly reports that are missing between points.

    Gaps longer than `max_gap_hours` are not filled, as linear interpolation is unreliable there.
    """
    start = col("start")
    start_seconds = clock(start["observed_at"])
    end_seconds = clock(col("observed_at"))
    first_report = floor(start_seconds / REPORT_INTERVAL) + 1
    last_report = ceil(end_seconds / REPORT_INTERVAL) - 1
    gaps = build_track_legs(points, "wind_kt").filter(
        (first_report <= last_report)
        & (end_seconds - start_seconds <= max_gap_hours * HOUR)
    )
    elapsed = col("report") * REPORT_INTERVAL - start_seconds
    fraction = elapsed / (end_seconds - start_seconds)

    def compute_delta(column: str) -> Column:
        return col(column).cast("double") - start[column]

    longitude = start["longitude"] + fraction * wrap_longitude(
        compute_delta("longitude")
    )
    return gaps.withColumn(
        "report", explode(sequence(first_report, last_report))
    ).select(
        "storm_id",
        (start["observed_at"] + make_dt_interval(secs=elapsed)).alias("observed_at"),
        (start["latitude"] + fraction * compute_delta("latitude")).alias("latitude"),
        wrap_longitude(longitude).alias("longitude"),
        (start["wind_kt"] + fraction * compute_delta("wind_kt")).alias("wind_kt"),
    )


def detect_rapid_intensification(
    points: DataFrame, min_gain_kt: int = RAPID_GAIN_KT
) -> DataFrame:
    """Find points whose wind is at least `min_gain_kt` above the storm's prior 24-hour minimum."""
    observed_seconds = col("second")
    source_bucket = floor(observed_seconds / _TIME_BUCKET_SECONDS)
    # Replicate points from a bucket's last day into the next bucket as candidate baselines.
    buckets = sequence(
        source_bucket, floor((observed_seconds + DAY) / _TIME_BUCKET_SECONDS)
    )
    lookback_window = (
        Window.partitionBy("storm_id", "stretch")
        .orderBy(observed_seconds)
        .rangeBetween(-DAY, -1)
    )
    baseline = F.min(
        struct("wind_kt", (-observed_seconds).alias("age"), "observed_at")
    ).over(lookback_window)
    gain = col("wind_kt") - col("base.wind_kt")
    return (
        points.filter(col("wind_kt").isNotNull())
        .withColumn("second", clock(col("observed_at")))
        .withColumn("stretch", explode(buckets))
        .withColumn("base", baseline)
        .filter((col("stretch") == source_bucket) & (gain >= min_gain_kt))
        .select(
            "storm_id",
            "observed_at",
            "wind_kt",
            col("base.observed_at").alias("base_at"),
            col("base.wind_kt").alias("base_wind_kt"),
            gain.alias("gain_kt"),
            "category",
        )
    )


def compute_landfall_probabilities(
    points: DataFrame, horizon: int = LANDFALL_HORIZON
) -> DataFrame:
    """Estimate, per sea grid cell, the probability of reaching a state within `horizon` reports.

    Tracks are modeled as a Markov chain over grid cells, where land is an absorbing state and a
    track that ends at sea counts as no landfall. Each step multiplies the distributed transition
    matrix by the probability vector, which the grid size limits to 16,472 entries.
    """
    grid_row = floor(col("latitude") / _CELL_DEGREES) + _GRID_ROWS // 2
    grid_column = floor(col("longitude") / _CELL_DEGREES) + _GRID_COLUMNS // 2
    cell = when(
        col("storm_state_code").isNull(), grid_row * _GRID_COLUMNS + grid_column
    ).otherwise(_LAND_CELL)
    gridded_points = points.select(
        "storm_id", "observed_at", cell.cast("int").alias("cell")
    )
    # Sort in reverse chronological order so that the preceding row is the next point on the track.
    with_successor = with_preceding_aggregates(
        materialize(gridded_points, "track").withColumn(
            "age", -clock(col("observed_at"))
        ),
        keys=["storm_id"],
        block=floor(col("age") / _TIME_BUCKET_SECONDS),
        order=["age"],
        successor=running_last(col("cell")),
    )
    transitions = materialize(
        with_successor.filter(col("cell") != _LAND_CELL)
        .groupBy("cell", "successor")
        .count()
        .groupBy("cell")
        .agg(
            F.sum("count").alias("point_count"),
            sort_array(collect_list(struct("successor", "count"))).alias("moves"),
        ),
        "cell_moves",
    )

    def apply_transitions(probabilities: np.ndarray) -> DataFrame:
        probability_array = array_literal(probabilities.tolist(), "double")

        def add_transition(acc: Column, transition: Column) -> Column:
            return acc + transition["count"] * zeroifnull(
                get(probability_array, transition["successor"])
            )

        weighted_sum = aggregate("moves", lit(0.0), add_transition)
        return transitions.withColumn(
            "landfall_chance", weighted_sum / col("point_count")
        )

    probabilities = np.zeros(_LAND_CELL + 1)
    probabilities[_LAND_CELL] = 1.0
    for _ in range(horizon - 1):
        step_result = (
            apply_transitions(probabilities).select("cell", "landfall_chance").toArrow()
        )
        probabilities[step_result["cell"].to_numpy()] = step_result[
            "landfall_chance"
        ].to_numpy()
    return apply_transitions(probabilities).select(
        ((col("cell") / _GRID_COLUMNS).cast("int") * _CELL_DEGREES - 90).alias(
            "cell_latitude"
        ),
        (col("cell") % _GRID_COLUMNS * _CELL_DEGREES - 180).alias("cell_longitude"),
        "point_count",
        "landfall_chance",
    )
