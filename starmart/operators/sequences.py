"""Running aggregates over ordered rows, for skewed keys too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, max_by, struct, when


@dataclass(frozen=True)
class RunningAggregate:
    """An input column and an associative aggregate function, in both window and group-by form."""

    value: Column
    over_window: Callable[[Column], Column]
    over_group: Callable[[Column, Column], Column]


def running_last(value: Column) -> RunningAggregate:
    """Define a running last non-null value. Wrap `value` in a struct to get the previous row's."""
    return RunningAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        lambda column, order: max_by(column, when(column.isNotNull(), order)),
    )


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of `value`."""
    return RunningAggregate(value, F.sum, lambda column, _: F.sum(column))


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of `value`."""
    return RunningAggregate(value, F.max, lambda column, _: F.max(column))


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each aggregate over the preceding rows with the same key, or null if there are none.

    Rows within a key are ordered by `block`, a coarse bucket such as a month, and then by `order`,
    which must break all ties. Each block is pre-aggregated, and the partial aggregates are
    accumulated into one seed row per block that represents all earlier blocks. Each block is then
    windowed independently, starting from its seed row. For any key, a sort therefore covers at most
    one block, or one partial aggregate per block.

    `df` is scanned twice, so pass a materialized DataFrame.
    """
    value_columns = {name: agg.value for name, agg in aggregates.items()}
    bucketed_df = df.withColumns({"_block": block, **value_columns})
    sort_key = struct(*order)
    block_aggs_df = bucketed_df.groupBy(*keys, "_block").agg(
        *[
            agg.over_group(col(name), sort_key).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    seeds_df = _aggregate_preceding_rows(block_aggs_df, keys, ["_block"], aggregates)
    seeded_df = bucketed_df.withColumn("_is_row", lit(True)).unionByName(
        seeds_df.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )
    result_df = _aggregate_preceding_rows(
        seeded_df, [*keys, "_block"], ["_is_row", *order], aggregates
    )
    return result_df.filter("_is_row").drop("_block", "_is_row")


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg.over_window(col(name)).over(window)
            for name, agg in aggregates.items()
        }
    )
