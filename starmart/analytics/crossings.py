"""Time each storm spends over each state, interpolated between track points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_prepend,
    ceil,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    floor,
    least,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from starmart.analytics.tracks import build_track_legs
from starmart.functions.time import HOUR, clock
from starmart.operators.joins import broadcast_if_small, lookup_join
from starmart.operators.polygons import get_ring_edges, contains_point
from starmart.operators.projection import prevent_filter_pushdown
from starmart.workspace import materialize

_COORDINATE_COLUMNS = ("latitude", "longitude")
_CELL_DEGREES = 5

# Floating-point tolerance for degrees and for fractions of a leg or edge.
_EPSILON = 1e-9


def compute_state_crossings(points: DataFrame, borders: DataFrame) -> DataFrame:
    """Compute `entry_hours` and `hours_inside` for each state a storm is over for at least 1 second.

    Positions between points are linearly interpolated in degrees, taking the shorter way around
    the globe. `is_reported` is true if any of the storm's points has the state's code.
    """
    points = materialize(
        points.select(
            "storm_id", "observed_at", *_COORDINATE_COLUMNS, "storm_state_code"
        ),
        "path",
    )
    segments = _clip_legs_to_states(
        _join_candidate_states(_build_linear_legs(points), borders)
    )
    leg_fraction = col("stretch.end") - col("stretch.start")
    entry_offset = (col("stretch.start") * col("seconds")).alias("later")
    crossings = segments.groupBy("storm_id", "state_code").agg(
        F.min(struct("began", entry_offset)).alias("entry"),
        F.sum(leg_fraction * col("seconds")).alias("inside"),
    )
    storms = points.groupBy("storm_id").agg(
        clock(F.min("observed_at")).alias("first_seen"),
        collect_set("storm_state_code").alias("codes"),
    )
    entry_seconds = col("entry.began") - col("first_seen") + col("entry.later")
    return lookup_join(
        crossings.filter(col("inside") >= 1), storms, ["storm_id"]
    ).select(
        "storm_id",
        "state_code",
        (entry_seconds / HOUR).alias("entry_hours"),
        (col("inside") / HOUR).alias("hours_inside"),
        array_contains("codes", col("state_code")).alias("is_reported"),
    )


def _build_linear_legs(points: DataFrame) -> DataFrame:
    """Represent each leg as an origin `y, x` and a displacement `dy, dx`.

    A leg that crosses the antimeridian gets a second row, shifted by 360 degrees.
    """
    start = col("start")
    longitude_delta = col("longitude") - start["longitude"]
    legs = build_track_legs(points).select(
        "storm_id",
        clock(start["observed_at"]).alias("began"),
        (clock(col("observed_at")) - clock(start["observed_at"])).alias("seconds"),
        start["latitude"].alias("y"),
        start["longitude"].alias("x"),
        (col("latitude") - start["latitude"]).alias("dy"),
        (longitude_delta - 360 * ceil((longitude_delta - 180 - _EPSILON) / 360)).alias(
            "dx"
        ),
    )
    x, end_x = col("x"), col("x") + col("dx")
    wrapped_x = when(end_x > 180, x - 360).when(end_x < -180, x + 360)
    return legs.withColumn("x", explode(array_compact(array(x, wrapped_x))))


def _join_candidate_states(legs: DataFrame, borders: DataFrame) -> DataFrame:
    """Join legs to state `rings` where their bounding boxes share a grid cell, once per pair."""

    def explode_bbox_to_cells(
        df: DataFrame, prefix: str, **coordinates: Column
    ) -> DataFrame:
        for axis, degrees in coordinates.items():
            first_cell, last_cell = (
                floor(bound_fn(degrees) / _CELL_DEGREES)
                for bound_fn in (array_min, array_max)
            )
            cells = posexplode(sequence(first_cell, last_cell)).alias(
                f"{prefix}_{axis}", axis
            )
            df = df.select("*", cells)
        return df

    states = borders.groupBy("state_code").agg(
        collect_list(get_ring_edges(col("vertices"))).alias("rings")
    )
    vertices = flatten("rings")["start"]
    states = explode_bbox_to_cells(
        states, "state", row=vertices["latitude"], column=vertices["longitude"]
    )
    endpoints = {axis: array(axis, col(axis) + col(f"d{axis}")) for axis in "yx"}
    candidates = explode_bbox_to_cells(
        legs, "leg", row=endpoints["y"], column=endpoints["x"]
    ).join(broadcast_if_small(materialize(states, "state_cells")), ["row", "column"])
    # Deduplicate pairs by keeping only their first shared cell: on each axis, it is the first
    # cell of at least one of the two bounding boxes.
    return candidates.filter(
        (least("leg_row", "state_row") == 0)
        & (least("leg_column", "state_column") == 0)
    )


def _clip_legs_to_states(candidates: DataFrame) -> DataFrame:
    """Split legs at border intersections and keep the segments whose midpoint is inside a ring."""
    y, x, dy, dx = map(col, ("y", "x", "dy", "dx"))

    def find_intersection(edge: Column) -> Column:
        (y1, x1), (y2, x2) = (
            [edge[endpoint][axis] for axis in _COORDINATE_COLUMNS]
            for endpoint in ("start", "end")
        )
        cross_product = dx * (y2 - y1) - dy * (x2 - x1)
        leg_fraction = try_divide(
            (x1 - x) * (y2 - y1) - (y1 - y) * (x2 - x1), cross_product
        )
        edge_fraction = try_divide((x1 - x) * dy - (y1 - y) * dx, cross_product)
        return when(
            leg_fraction.between(0, 1) & edge_fraction.between(-_EPSILON, 1 + _EPSILON),
            leg_fraction,
        )

    intersections = sort_array(
        array_compact(transform(flatten("rings"), find_intersection))
    )
    segments = zip_with(
        array_prepend("cuts", 0.0),
        array_append("cuts", 1.0),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    start = col("stretch.start")
    end = col("stretch.end")
    midpoint = y + dy * (start + end) / 2, x + dx * (start + end) / 2
    return (
        prevent_filter_pushdown(candidates.withColumn("cuts", intersections), ["cuts"])
        .withColumn("stretch", explode(segments))
        .filter(
            (end - start > _EPSILON)
            & exists("rings", lambda edges: contains_point(edges, *midpoint))
        )
    )
