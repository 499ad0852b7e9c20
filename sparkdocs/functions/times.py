"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exceeds the supported date range, but is small enough to add to any timestamp without overflow.
_MAX_TTL_MS = 20_000 * 366 * 24 * 3_600_000


def timestamp(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from a string such as ``'2025-01-01 00:00:00'``."""
    return F.lit(text).cast("timestamp_ntz")


def expiry_time(start: Column, ttl_ms: Column) -> Column:
    """Return ``start`` plus the TTL, or null (never expires) if either is null or the result is after year 9999."""
    clamped_ttl_ms = F.greatest(
        F.least(ttl_ms, F.lit(_MAX_TTL_MS)), F.lit(-_MAX_TTL_MS)
    )
    expires_at = start + F.expr("INTERVAL '0.001' SECOND") * clamped_ttl_ms
    has_expiry = ttl_ms.isNotNull() & (
        expires_at <= timestamp("9999-12-31 23:59:59.999999")
    )
    return F.when(has_expiry, F.greatest(expires_at, timestamp("0001-01-01 00:00:00")))


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def as_instant(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the equivalent ``timestamp_ltz``, the type that watermarks require."""
    return F.timestamp_seconds(
        (ts - timestamp("1970-01-01 00:00:00")).cast("decimal(20,6)")
    )


def to_timer_ticks(ts: Column) -> Column:
    """Map a timestamp to a positive, monotonic tick count to use as milliseconds in watermarks and timers.

    Watermarks and timers use epoch milliseconds, so they cannot distinguish sub-millisecond or pre-1970 times.
    Ticks have microsecond resolution from 1950 to 2200 and millisecond resolution outside that range.
    """

    def micros_since(end: Column, start: str) -> Column:
        return ((end - timestamp(start)).cast("decimal(20,6)") * 1_000_000).cast("long")

    def clamped_micros(start: str, end: str) -> Column:
        return micros_since(
            F.least(F.greatest(ts, timestamp(start)), timestamp(end)), start
        )

    millis = F.call_function(
        "div", clamped_micros("0001-01-01", "9999-12-31 23:59:59.999"), F.lit(1_000)
    )
    return F.when(
        ts.isNotNull(), 1 + millis + clamped_micros("1950-01-01", "2200-01-01")
    )
