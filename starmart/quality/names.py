"""Validation, aggregation and reject reporting for name lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    size,
    split,
    substring,
    trim,
    when,
)

from starmart.operators.aggregates import aggregate_high_cardinality
from starmart.operators.projection import prevent_filter_pushdown
from starmart.plans.names import LINE_FIELDS, parse_name_lines
from starmart.plans.states import with_state_name
from starmart.sources.landing import read_derived, read_landed

COUNT_KEY = ("birth_state_code", "gender", "birth_year", "birth_name")

# Valid years have four digits, which limits a name to 9,000 distinct years. A window over one
# name's years therefore stays small regardless of the name's popularity.
FIRST_YEAR, LAST_YEAR = 1000, 9999
MAX_POPULARITY = 2**31 - 1


def _error_unless(condition: Column, error_code: str) -> Column:
    return when(condition, None).otherwise(error_code)


def get_key_error() -> Column:
    """Return the error code for the first invalid `COUNT_KEY` field, or null if all are valid.

    Requires the `state_name` column.
    """
    return coalesce(
        _error_unless(col("state_name").isNotNull(), "unknown_state"),
        _error_unless(col("gender").isin("F", "M"), "bad_gender"),
        _error_unless(col("birth_year").between(FIRST_YEAR, LAST_YEAR), "bad_year"),
        _error_unless(col("birth_name").isNotNull(), "missing_name"),
    )


def get_count_error() -> Column:
    """Return an error code if `popularity` is missing or out of range, otherwise null."""
    return _error_unless(col("popularity").between(1, MAX_POPULARITY), "bad_count")


def validate_name_lines(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Add the parsed fields and a `fault` column with the first error code, null if valid."""
    parsed = prevent_filter_pushdown(parse_name_lines(lines), LINE_FIELDS)
    enriched = with_state_name(parsed, "birth_state_code", states)
    return enriched.withColumn(
        "fault", coalesce(get_key_error(), get_count_error())
    ).drop("state_name")


def get_valid_births(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Return `COUNT_KEY` and `births` for each valid line. Rows with the same key are additive.

    Analyses accept either this result or the stored `name_counts` table. They aggregate this
    result directly to the grain they need, in a single shuffle.
    """
    valid_lines = validate_name_lines(lines, states).filter(col("fault").isNull())
    return valid_lines.select(*COUNT_KEY, col("popularity").alias("births"))


def load_landed_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed name lines and return their valid birth records."""
    lines = read_landed(spark, data_dir, "name_lines")
    return get_valid_births(lines, read_landed(spark, data_dir, "state_list"))


def load_base_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load births for analysis from `name_counts`, falling back to `load_landed_births`."""
    counts = read_derived(spark, data_dir, "name_counts", "name_lines")
    return (
        load_landed_births(spark, data_dir)
        if counts is None
        else counts.select(*COUNT_KEY, "births")
    )


def sum_births_by(births: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum `births` grouped by `keys`."""
    return births.groupBy(*keys).agg(F.sum("births").alias("births"))


def sum_births_high_cardinality(
    births: DataFrame, keys: Sequence[str] = COUNT_KEY
) -> DataFrame:
    """Sum `births` grouped by high-cardinality `keys`, where each group has few rows."""
    return aggregate_high_cardinality(births, keys, F.sum("births").alias("births"))


def name_counts(births: DataFrame, keys: Sequence[str] = COUNT_KEY) -> DataFrame:
    """Sum births and count valid lines per key."""
    aggregations = F.sum("births").alias("births"), count("*").alias("line_count")
    if set(COUNT_KEY).issubset(keys):
        return aggregate_high_cardinality(births, keys, *aggregations)
    return births.groupBy(*keys).agg(*aggregations)


def get_rejected_lines(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Return each file's distinct invalid lines with the rejection reason and occurrence count."""
    reason = (
        when(trim("raw_line") == "", "blank_line")
        .when(size(split("raw_line", ",")) < len(LINE_FIELDS), "short_line")
        .otherwise(col("fault"))
    )
    return (
        validate_name_lines(lines, states)
        .filter(col("fault").isNotNull())
        .groupBy("source_file", "raw_line", reason.alias("reason"))
        .agg(count("*").alias("copies"))
    )


def compute_file_control_totals(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Compute per-file line counts (total, duplicate, valid, misfiled), births and year range."""
    distinct_lines = lines.groupBy("source_file", "raw_line").agg(
        count("*").alias("copies")
    )
    copies = col("copies")
    is_valid = col("fault").isNull()
    is_misfiled = is_valid & (col("birth_state_code") != substring("source_file", 1, 2))
    return (
        validate_name_lines(distinct_lines, states)
        .groupBy("source_file")
        .agg(
            F.sum(copies).alias("line_count"),
            F.sum(copies - 1).alias("repeated_lines"),
            F.sum(when(is_valid, copies).otherwise(0)).alias("valid_lines"),
            F.sum(when(is_misfiled, copies).otherwise(0)).alias("misfiled_lines"),
            F.sum(when(is_valid, copies * col("popularity")).otherwise(0)).alias(
                "births"
            ),
            F.min(when(is_valid, col("birth_year"))).alias("first_year"),
            F.max(when(is_valid, col("birth_year"))).alias("last_year"),
        )
    )
