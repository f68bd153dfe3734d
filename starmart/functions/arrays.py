"""Array literal helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, split


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build an array literal from one or more numbers.

    The values are sent to the JVM as a single string and constant-folded by the optimizer; `lit`
    would make one JVM call per element.
    """
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")


def lookup_by_index(index: Column, values: dict[int, int]) -> Column:
    """Look up `index` in `values`, whose keys must be small and non-negative. Gaps default to 0."""
    dense_values = (values.get(key, 0) for key in range(max(values, default=0) + 1))
    return get(array_literal(dense_values, "bigint"), index.cast("int"))
