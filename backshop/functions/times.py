"""UTC timestamp arithmetic based on epoch time, so results are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)


def micros(duration: timedelta) -> int:
    """Convert a duration to an integer number of microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward positive infinity."""
    return -floor_div(-dividend, divisor)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros(duration))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_seconds(timestamp), 86_400).cast("int"))


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(floor_div(unix_seconds(timestamp), 3_600) * 3_600)


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(floor_div(unix_seconds(timestamp), 3_600), lit(24))


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of the given day in UTC."""
    return lit(datetime.combine(day, time(), UTC))
