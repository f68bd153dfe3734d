"""Geospatial functions for coordinates in signed decimal degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, left, length, radians, sin, sqrt, when

from starmart.functions.text import is_full_match

EARTH_RADIUS_KM = 6371.0


def parse_coordinate(
    text: Column, positive_suffix: str, negative_suffix: str, max_degrees: int
) -> Column:
    """Parse a coordinate like `24.3N` to signed degrees; null if invalid or over `max_degrees`."""
    degrees = left(text, length(text) - 1).try_cast("double")
    is_valid = is_full_match(
        text, rf"[0-9]+(\.[0-9]+)?[{positive_suffix}{negative_suffix}]"
    ) & (degrees <= max_degrees)
    # Subtract from zero instead of negating to avoid negative zero.
    return when(
        is_valid, when(text.endswith(negative_suffix), 0.0 - degrees).otherwise(degrees)
    )


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are in range. NaN is out of range, and nulls propagate."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude or longitude difference to the range [-180, 180]."""
    return degrees + when(degrees > 180, -360).when(degrees < -180, 360).otherwise(0)


def great_circle_km(start: Column, end: Column) -> Column:
    """Compute the haversine distance in km between two structs with `latitude` and `longitude`."""

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(end[axis] - start[axis]) / 2), 2)

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def unit_vector(position: Column) -> list[Column]:
    """Convert a struct with `latitude` and `longitude` to x, y and z on the unit sphere."""
    latitude = radians(position["latitude"])
    longitude = radians(position["longitude"])
    return [
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    ]
