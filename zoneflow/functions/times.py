"""Time helpers: epoch conversion, durations and the day key of stored tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
# Last second of the year 9999; larger numbers are no times.
LAST_SECOND = 253_402_300_799


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(ts)


def floor_seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, floored (negative when reversed)."""
    return F.floor((micros(later) - micros(earlier)) / F.lit(MICROS)).cast("bigint")


def event_time_or(seconds: Column, fallback: Column) -> Column:
    """Epoch seconds as a timestamp; null, 0 or no possible time falls back to ``fallback``."""
    return F.coalesce(
        F.when((seconds != 0) & (F.abs(seconds) <= LAST_SECOND), F.timestamp_seconds(seconds)),
        fallback)


def day_key(ts: Column) -> Column:
    """UTC day of a timestamp as ``yyyyMMdd`` text (the table partition value)."""
    return F.date_format(ts, "yyyyMMdd")
