"""Bitsets stored as 64-bit words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def single_bit(position: Column) -> Column:
    """Return a bitmask with only the bit at `position` modulo 64 set."""
    one = lit(1).cast("bigint")
    return call_function("shiftleft", one, position.bitwiseAND(63).cast("int"))
