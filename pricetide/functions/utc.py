"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
_MICROS = 1_000_000


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round `time` down to the start of its epoch-aligned interval of length `seconds`."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(seconds * _MICROS)))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to `time`."""
    return timestamp_micros(unix_micros(time) + lit(seconds).cast("bigint") * _MICROS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / float(_MICROS)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / float(DAY)).cast("int"))


def month_start(time: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(time), "month")


def week_start(time: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(time), "week")


def day_start(day: Column | date) -> Column:
    """Return the timestamp of midnight UTC at the start of `day`."""
    return timestamp_seconds(unix_date(lit(day)).cast("bigint") * DAY)
