"""Time arithmetic on timestamps without zone (UTC wall time)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_instant(ts: Column) -> Column:
    """The instant of a zone-less timestamp read as UTC wall time, whatever
    the session's time zone (event time for watermarks and windows)."""
    secs = F.date_format(ts, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                            F.minute(ts), secs, F.lit("UTC"))


def ntz(text: str) -> Column:
    """A zone-less timestamp literal from ``yyyy-mm-dd hh:mm:ss`` text."""
    return F.lit(text).cast("timestamp_ntz")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from start to end, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_up(start: Column, end: Column) -> Column:
    """Elapsed whole seconds, rounded up; null if either end is null."""
    return F.ceil(elapsed_micros(start, end) / F.lit(MICROS_PER_SECOND)).cast("long")


def whole_days(start: Column, end: Column) -> Column:
    """Complete 24-hour periods between two timestamps (47 hours gives 1)."""
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("long")


def at_time(day: Column, hours: int, minutes: int = 0) -> Column:
    """The zone-less timestamp of a date at a wall-clock time."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.lit(hours), F.lit(minutes), F.lit(0))


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")
