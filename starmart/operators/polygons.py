"""Point-in-polygon lookup as an equi-join on grid cells. Coordinates are treated as planar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    sequence,
    size,
    struct,
    transform,
    try_divide,
)

from starmart.operators.joins import broadcast_if_small
from starmart.workspace import materialize

_CELL_KEY = ["_cell_row", "_cell_column"]


def with_containing_ring(
    points: DataFrame, rings: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the lowest `label_col` of the rings containing each point, or null.

    Points have `latitude` and `longitude`, and rings have a `vertices` array of structs with those
    fields. Containment uses ray casting: a point is inside if an eastward ray crosses an odd number
    of the ring's edges. Each point joins to at most one row, that of its one-degree grid cell, so
    there is no fan-out or re-aggregation.
    """
    grid_index = broadcast_if_small(
        materialize(_index_rings_by_cell(rings, label_col), "ring_cells")
    )
    point_cells = points.withColumns(
        dict(zip(_CELL_KEY, [floor("latitude"), floor("longitude")]))
    )
    position = col("latitude"), col("longitude")
    containing_rings = F.filter(
        "_rings", lambda ring: contains_point(ring["edges"], *position)
    )
    return point_cells.join(grid_index, _CELL_KEY, "left").select(
        *points.columns, array_min(containing_rings[label_col]).alias(output_col)
    )


def get_ring_edges(vertices: Column) -> Column:
    """Return a ring's edges as an array of structs with `start` and `end` vertices."""

    def build_edge(start: Column, index: Column) -> Column:
        end = get(vertices, (index + 1) % size(vertices))
        return struct(start.alias("start"), end.alias("end"))

    return transform(vertices, build_edge)


def contains_point(edges: Column, y: Column, x: Column) -> Column:
    """Check if an eastward ray from latitude `y`, longitude `x` crosses an odd number of edges."""

    def intersects_ray(edge: Column) -> Column:
        y1 = edge["start"]["latitude"]
        x1 = edge["start"]["longitude"]
        y2 = edge["end"]["latitude"]
        x2 = edge["end"]["longitude"]
        return ((y1 > y) != (y2 > y)) & (
            x < x1 + (x2 - x1) * try_divide(y - y1, y2 - y1)
        )

    return size(F.filter(edges, intersects_ray)) % 2 == 1


def _index_rings_by_cell(rings: DataFrame, label_col: str) -> DataFrame:
    """Index rings by bounding box cells, keeping the edges that a ray from each cell can cross."""
    vertices = col("vertices")

    def get_cell_range(axis: str) -> Column:
        coordinates = vertices[axis]
        return sequence(floor(array_min(coordinates)), floor(array_max(coordinates)))

    def overlaps_cell_row(edge: Column) -> Column:
        latitudes = edge["start"]["latitude"], edge["end"]["latitude"]
        return col("_cell_row").between(
            floor(least(*latitudes)), floor(greatest(*latitudes))
        )

    def reaches_cell_column(edge: Column) -> Column:
        max_longitude = greatest(edge["start"]["longitude"], edge["end"]["longitude"])
        return max_longitude >= col("_cell_column")

    return (
        rings.withColumns(
            {"edges": get_ring_edges(vertices), "columns": get_cell_range("longitude")}
        )
        .withColumn("_cell_row", explode(get_cell_range("latitude")))
        .withColumn("edges", F.filter("edges", overlaps_cell_row))
        .withColumn("_cell_column", explode("columns"))
        .withColumn("edges", F.filter("edges", reaches_cell_column))
        .groupBy(*_CELL_KEY)
        .agg(collect_list(struct(label_col, "edges")).alias("_rings"))
    )
