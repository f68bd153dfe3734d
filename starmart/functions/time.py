"""Date and time arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, make_dt_interval, pmod

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Storm observations are reported at 00:00, 06:00, 12:00 and 18:00.
REPORT_INTERVAL = 6 * HOUR


def hours_interval(hours: int) -> Column:
    """Return a day-time interval of the given number of hours."""
    return make_dt_interval(hours=lit(hours))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def clock(moment: Column, unit: int = 1) -> Column:
    """Return the index of the `unit`-second bucket containing `moment`, counted from 0001-01-01."""
    epoch = lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    return floor(seconds_between(epoch, moment) / unit)


def decade_of(year: Column) -> Column:
    """Round `year` down to the start of its decade."""
    return year - pmod(year, lit(10))
