"""Placebo test for a storm's effect on its name, using names never given to a storm as controls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    shiftright,
    when,
    zeroifnull,
)

from starmart.analytics.effects import COMPARISON_YEAR_OFFSETS, sum_before_and_after
from starmart.analytics.storms import filter_named_storms
from starmart.operators.intervals import (
    CELL_KEY,
    explode_intervals_to_cells,
    explode_points_to_cells,
    get_max_cell_level,
)
from starmart.operators.joins import materialize_distinct_keys, semi_join, lookup_join
from starmart.operators.sequences import running_sum, with_preceding_aggregates
from starmart.workspace import materialize

_COMPARISON_COLUMNS = ("season", "births_before", "births_after")
_CELL_KEY = ("season", *CELL_KEY)

# Change ratios are bucketed on a log2 scale with this many blocks per doubling, so no single task
# sorts a whole cell.
_BLOCKS_PER_DOUBLING = 64


def compute_effect_significance(
    storms: DataFrame, yearly_births: DataFrame
) -> DataFrame:
    """Rank each storm name's change ratio among its placebos and compute a two-sided p-value.

    The change ratio is a name's births in the three years after the season divided by its births
    in the three years before. Placebos are all names never given to a storm that had between half
    and twice as many births in the earlier period. Ties count as neither lower nor higher.
    """
    storms = filter_named_storms(storms).select(
        "storm_id", col("storm_name").alias("birth_name"), "season"
    )
    storms = materialize(storms, "storms")
    offset_births = yearly_births.withColumn(
        "year_offset", explode(lit(list(COMPARISON_YEAR_OFFSETS)))
    )
    offset_births = offset_births.withColumn(
        "season", col("birth_year") - col("year_offset")
    )
    birth_totals = (
        semi_join(offset_births, materialize_distinct_keys(storms, ["season"]))
        .groupBy("birth_name", "season")
        .agg(*sum_before_and_after(col("births"), "births"))
    )
    birth_totals = materialize(
        birth_totals.filter(col("births_before") > 0), "name_changes"
    )
    tested_storms = materialize(
        lookup_join(storms, birth_totals, ["birth_name", "season"], "inner"),
        "tested_storms",
    )
    ranks = _rank_among_placebos(
        tested_storms.select(*_COMPARISON_COLUMNS).distinct(),
        birth_totals.join(storms, "birth_name", "left_anti"),
    )

    placebo_count, lower_count, higher_count = (
        col(f"{kind}_count") for kind in ("placebo", "lower", "higher")
    )
    p_value = least(
        2
        * (1 + placebo_count - greatest(lower_count, higher_count))
        / (1 + placebo_count),
        lit(1.0),
    )
    return lookup_join(tested_storms, ranks, _COMPARISON_COLUMNS).select(
        "storm_id",
        col("birth_name").alias("storm_name"),
        *_COMPARISON_COLUMNS,
        placebo_count,
        lower_count,
        higher_count,
        p_value.alias("p_value"),
    )


def _rank_among_placebos(tested_storms: DataFrame, placebos: DataFrame) -> DataFrame:
    """Compute total, lower and higher placebo counts without a pairwise storm-placebo join.

    Each storm's range of comparable birth counts is split into a few aligned cells. Within each
    cell, storms and placebos are sorted together by change ratio, and a running count gives the
    number of placebos below each storm.
    """
    births_before = col("births_before")
    ranges = tested_storms.withColumns(
        {"low": shiftright(births_before + 1, 1), "high": 2 * births_before}
    )
    max_level = get_max_cell_level(ranges, "low", "high")
    storm_cells = explode_intervals_to_cells(ranges, "low", "high", max_level).drop(
        "low", "high"
    )
    placebo_cells = explode_points_to_cells(
        placebos.groupBy(*_COMPARISON_COLUMNS).count(), "births_before", max_level
    )
    placebo_cells = semi_join(
        placebo_cells.filter(col("_cell") > 0),
        materialize_distinct_keys(storm_cells, _CELL_KEY),
    )

    # Each storm gets three probe rows that read the running count: before tied placebos (0),
    # after tied placebos (2), and after all placebos (3).
    tie_breaker = col("turn")
    cell_rows = storm_cells.withColumn("turn", explode(lit([0, 2, 3]))).unionByName(
        placebo_cells.withColumn("turn", lit(1)), allowMissingColumns=True
    )
    cell_rows = materialize(
        cell_rows.withColumn("change", _high_precision_change_ratio()), "placebo_cells"
    )
    approx_ratio = col("change")[0] + col("change")[1].cast("double") / 10**13
    block = when(tie_breaker == 3, 2**31 - 1).otherwise(
        floor(_BLOCKS_PER_DOUBLING * log2(1 + approx_ratio))
    )
    order_columns = ["change", "turn", "births_before"]
    running_counts = with_preceding_aggregates(
        cell_rows, _CELL_KEY, block, order_columns, passed=running_sum(col("count"))
    )

    lower_count, lower_or_equal_count, total_count = (
        zeroifnull(F.sum(when(tie_breaker == n, col("passed")))) for n in (0, 2, 3)
    )
    return (
        running_counts.filter(tie_breaker != 1)
        .groupBy(*_COMPARISON_COLUMNS)
        .agg(
            total_count.alias("placebo_count"),
            lower_count.alias("lower_count"),
            (total_count - lower_or_equal_count).alias("higher_count"),
        )
    )


def _high_precision_change_ratio() -> Column:
    """Return births_after / births_before as an array: the integer part and three 13-digit chunks.

    The 39 decimal places are enough to distinguish any two unequal ratios.
    """
    dividend, divisor = (
        col(f"births_{period}").cast("decimal(20)") for period in ("after", "before")
    )
    chunks = []
    for _ in range(4):
        chunks.append(call_function("div", dividend, divisor))
        dividend = (dividend % divisor) * lit(10**13).cast("decimal(14)")
    return array(*chunks)
