"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Durations in seconds.
SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def floor_time(timestamp: Column | str, seconds: int | Column) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned window of length `seconds`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, _seconds_to_micros(seconds)))


def add_seconds(timestamp: Column | str, seconds: int | Column) -> Column:
    """Add `seconds` to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + _seconds_to_micros(seconds))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since UTC midnight."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def _seconds_to_micros(seconds: int | Column) -> Column:
    return F.lit(seconds).cast("long") * MICROS_PER_SECOND
