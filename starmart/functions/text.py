"""Text cleaning and parsing. Invalid values become null regardless of ANSI mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, lower, rlike, split, trim, when


def clean_text(text: Column | str) -> Column:
    """Trim spaces (U+0020 only, not tabs or non-breaking spaces); empty strings become null."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def clean_name(text: Column | str) -> Column:
    """Normalize a name for comparison by cleaning and lowercasing it."""
    return lower(clean_text(text))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether `text` fully matches the regular expression `pattern`."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as an integer; null on invalid input or overflow."""
    return when(is_full_match(text, "[+-]?[0-9]+"), text.try_cast(data_type))


def split_comma_fields(
    line: Column | str, field_names: Sequence[str]
) -> dict[str, Column]:
    """Split a line on every comma. Missing fields are null and extra fields are ignored."""
    fields = split(line, ",")
    return {name: get(fields, position) for position, name in enumerate(field_names)}
