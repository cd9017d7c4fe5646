"""Truncate timestamps to UTC hours, days and weeks, independently of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing the timestamp, with windows aligned to the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_microseconds(duration))))


def utc_day(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / timedelta(days=1).total_seconds()).cast(
            "int"
        )
    )


def utc_week(timestamp: Column) -> Column:
    """Return the Monday of the UTC week containing the timestamp."""
    return F.trunc(utc_day(timestamp), "week")
