"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)


def day_literal(day: date) -> Column:
    """Build a DATE literal. ``lit`` fails on years below 1000, which can result from a typo."""
    return F.expr(f"DATE '{day.isoformat()}'")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal from a wall-clock time."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def calendar_day(timestamp: Column) -> Column:
    """Return the wall-clock date of the timestamp."""
    return timestamp.cast("date")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(day, F.weekday(day))


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Return the whole minutes from start to end, truncated toward zero.

    ``timestampdiff`` would convert through the session time zone and be an hour off across a DST transition.
    """
    return _floor_to_units_toward_zero(end - start, MINUTE)


def micros_since_midnight(day: Column, timestamp: Column) -> Column:
    """Return the microseconds from the start of ``day`` to the timestamp, which may fall on a later day."""
    return _floor_to_units_toward_zero(
        timestamp - day.cast("timestamp_ntz"), timedelta(microseconds=1)
    )


def time_slot(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the timestamp's fixed-size time bucket. Indexes are non-decreasing over time."""
    return _floor_to_units_toward_zero(
        timestamp - timestamp_ntz_literal(datetime.min), bucket_size
    )


def _floor_to_units_toward_zero(interval: Column, unit: timedelta) -> Column:
    return F.call_function("div", interval, F.lit(unit))
