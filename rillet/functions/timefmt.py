"""Epoch-millisecond formatting that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def utc_day(ms: Column) -> Column:
    """UTC calendar day of an epoch-ms value as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int")).cast("string")


def utc_text(ms: Column) -> Column:
    """An epoch-ms value as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC."""
    in_day = F.pmod(ms, F.lit(MS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d.%03d",
        (in_day / 3_600_000).cast("int"),
        ((in_day % 3_600_000) / 60_000).cast("int"),
        ((in_day % 60_000) / 1_000).cast("int"),
        (in_day % 1_000).cast("int"))
    return F.concat_ws(" ", utc_day(ms), clock)


def seconds_to_ms(seconds: Column) -> Column:
    """Epoch seconds as epoch milliseconds; null instead of an overflow."""
    return F.try_multiply(seconds, F.lit(1000).cast("bigint"))


def floor_to(ms: Column, step_ms: int) -> Column:
    """Start of the ``step_ms`` slot holding ``ms`` (aligned to the epoch)."""
    return ms - F.pmod(ms, F.lit(step_ms).cast("bigint"))


def event_time(value: Column, unit: str = "ms") -> Column:
    """Event-time timestamp from epoch milliseconds (``ms``) or seconds (``s``).

    Streams need a timestamp column for ``withWatermark`` and ``window``.
    """
    if unit == "ms":
        return F.timestamp_millis(value)
    if unit == "s":
        return F.timestamp_seconds(value)
    raise ValueError(f"unknown time unit {unit!r}")
