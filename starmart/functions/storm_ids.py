"""Storm id parsing: a two-letter basin, a two-digit cyclone number and a four-digit season."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring

from starmart.functions.text import is_full_match


def is_storm_id(text: Column | str) -> Column:
    """Check whether `text` is a well-formed storm id."""
    return is_full_match(text, "[A-Z]{2}[0-9]{6}")


def extract_basin(storm_id: Column | str) -> Column:
    """Return the ocean basin code."""
    return substring(storm_id, 1, 2)


def extract_cyclone_number(storm_id: Column | str) -> Column:
    """Return the storm's number within its basin and season, as a string."""
    return substring(storm_id, 3, 2)


def extract_season(storm_id: Column | str) -> Column:
    """Return the storm's season year. The storm itself may continue into the next year."""
    return substring(storm_id, 5, 4).try_cast("int")
