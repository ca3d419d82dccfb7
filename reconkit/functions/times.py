"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, minute, substring_index
from pyspark.sql.types import DecimalType


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal via a string to avoid system or session time zone conversion."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast(DecimalType(18, 6))


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``minutes`` since midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def format_year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``, avoiding ``date_format``'s session time zone conversion."""
    return substring_index(date_col.cast("string"), "-", 2)
