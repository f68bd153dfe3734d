"""Point-in-interval range joins, implemented as equi-joins with no false positives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from starmart.operators.aggregates import get_max_row_per_key
from starmart.operators.joins import salted_lookup_join
from starmart.operators.pairs import fan_out_join
from starmart.workspace import materialize

CELL_KEY = ("_level", "_cell")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    point: str,
    low: str,
    high: str,
) -> DataFrame:
    """Join on `keys` where `low <= point <= high`. All three columns must be integers.

    Each interval is decomposed into aligned cells with power-of-two widths (dyadic intervals), at
    most two per width, and each point falls in one cell per width. Joining on the cell therefore
    yields every match exactly once with no false positives, at a cost logarithmic in the interval's
    length.

    Both sides are scanned several times, so pass materialized DataFrames.
    """
    max_level = get_max_cell_level(intervals, low, high)
    point_cells = explode_points_to_cells(points, point, max_level)
    interval_cells = explode_intervals_to_cells(intervals, low, high, max_level)
    return fan_out_join(point_cells, interval_cells, [*keys, *CELL_KEY]).drop(*CELL_KEY)


def range_lookup(
    df: DataFrame, value: Column, ranges: DataFrame, low: str, high: str
) -> DataFrame:
    """Left-join each row to the range containing the integer `value`, omitting the bound columns.

    Bounds are inclusive, a null bound is unbounded, and unmatched rows get nulls. If ranges overlap,
    the one with the highest lower bound is used. There may be any number of ranges, since only the
    distinct values are joined to them. `df` is scanned several times.
    """
    with_value = df.withColumn("_value", value.cast("bigint"))
    values = materialize(with_value.select("_value").dropna().distinct(), "values")
    min_value, max_value = (
        lit(bound or 0)
        for bound in values.agg(F.min("_value"), F.max("_value")).first()
    )
    clamped_ranges = ranges.withColumns(
        {"_low": greatest(low, min_value), "_high": least(high, max_value)}
    )
    matches = interval_join(values, clamped_ranges, [], "_value", "_low", "_high")
    matches = get_max_row_per_key(matches, ["_value"], [low]).drop(
        low, high, "_low", "_high"
    )
    return salted_lookup_join(
        with_value, materialize(matches, "value_ranges"), ["_value"]
    ).drop("_value")


def get_max_cell_level(intervals: DataFrame, low: str, high: str) -> int:
    """Return the highest cell level needed: floor(log2) of the longest interval's length."""
    max_length = intervals.agg(F.max(col(high) - col(low) + 1)).first()[0]
    return max(max_length or 1, 1).bit_length() - 1


def explode_points_to_cells(points: DataFrame, point: str, max_level: int) -> DataFrame:
    """Explode each point to one row per level, with the `CELL_KEY` of the cell containing it."""
    return _explode_levels(points, max_level).withColumn(
        "_cell", _cell_index(col(point))
    )


def explode_intervals_to_cells(
    intervals: DataFrame, low: str, high: str, max_level: int
) -> DataFrame:
    """Explode each interval to one row per `CELL_KEY` in its minimal exact cover."""
    start_cell = _cell_index(col(low) - 1) + 1
    stop_cell = _cell_index(col(high) + 1)
    # Sibling cells that merge into a parent cell are handled at the next level.
    boundary_cells = array(
        when(_is_odd(start_cell), start_cell),
        when(_is_odd(stop_cell), stop_cell - 1),
    )
    levels = _explode_levels(intervals, max_level).filter(start_cell < stop_cell)
    return levels.withColumn("_cell", explode(array_compact(boundary_cells)))


def _explode_levels(df: DataFrame, max_level: int) -> DataFrame:
    return df.withColumn("_level", explode(sequence(lit(0), lit(max_level))))


def _cell_index(position: Column) -> Column:
    return call_function("shiftright", position.cast("bigint"), col("_level"))


def _is_odd(cell: Column) -> Column:
    return cell.bitwiseAND(1) == 1
