"""Parse the text archive of historical tracks, where a header precedes each storm's observations."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
)

from starmart.functions.storm_ids import is_storm_id
from starmart.functions.text import clean_text, split_comma_fields, is_full_match
from starmart.operators.polygons import with_containing_ring
from starmart.operators.sequences import running_last, with_preceding_aggregates
from starmart.quality.storms import parse_required_fields, build_track_points

HEADER_FIELDS = ("storm_id", "storm_name", "associated_records")
OBSERVATION_FIELDS = (
    "storm_date",
    "storm_time",
    "rec_identifier",
    "storm_type",
    "latitude",
    "longitude",
    "max_sustained_wind_kt",
    "minimum_pressure_mbar",
)

LINES_PER_BLOCK = 10_000


def flatten_archive(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Forward-fill header fields onto the observation lines that follow them in the same file.

    Files are processed in blocks of lines, so a large file is split across many tasks. Lines that
    are neither headers nor observations are skipped. All fields remain unvalidated strings.
    """
    first_field = trim(substring_index("raw_line", ",", 1))
    is_header = when(is_full_match(first_field, "[0-9]{8}"), False).when(
        is_storm_id(first_field), True
    )
    lines_with_header = with_preceding_aggregates(
        lines.withColumn("is_header", is_header).filter(col("is_header").isNotNull()),
        keys=["source_file"],
        block=floor(col("line_no") / lines_per_block),
        order=["line_no"],
        header=running_last(when(col("is_header"), col("raw_line"))),
    )
    fields = split_comma_fields("header", HEADER_FIELDS) | split_comma_fields(
        "raw_line", OBSERVATION_FIELDS
    )
    flattened = lines_with_header.filter(~col("is_header")).select(
        "source_file",
        "line_no",
        *[clean_text(field).alias(name) for name, field in fields.items()],
    )
    return flattened.withColumn(
        "storm_date", regexp_replace("storm_date", "(....)(..)", "$1-$2-")
    )


def build_archive_storm_rows(lines: DataFrame, borders: DataFrame) -> DataFrame:
    """Convert all observations to raw storm rows, reverse geocoding the valid ones to a state."""
    required_fields = parse_required_fields()
    is_valid = reduce(and_, [field.isNotNull() for field in required_fields.values()])
    positions = flatten_archive(lines).select(
        struct(*HEADER_FIELDS, *OBSERVATION_FIELDS).alias("row"),
        *[
            when(is_valid, required_fields[axis]).alias(axis)
            for axis in ("latitude", "longitude")
        ],
    )
    geocoded = with_containing_ring(
        positions, borders, "state_code", "storm_state_code"
    )
    return geocoded.select("row.*", "storm_state_code")


def build_archive_points(
    lines: DataFrame, borders: DataFrame, states: DataFrame
) -> DataFrame:
    """Build track points from the archive, applying the same validation as for the storm CSV.

    The archive has no state codes, so they are derived from the border polygons.
    """
    raw_rows = flatten_archive(lines).withColumn(
        "storm_state_code", lit(None).cast("string")
    )
    points = build_track_points(raw_rows, states)
    positions = points.drop("storm_state_code")
    geocoded = with_containing_ring(
        positions, borders, "state_code", "storm_state_code"
    )
    return geocoded.select(*points.columns)
