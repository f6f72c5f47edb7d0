"""Event-time window arithmetic on epoch milliseconds.

Windows are half-open ``[end - size, end)`` with ends on multiples of the
slide since 1970-01-01 UTC. All arithmetic is on longs with a floor toward
minus infinity, so times before 1970 work too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.readings import MAX_TIMESTAMP_MS

# Event times are never judged by range or unit, so nanoseconds may arrive as milliseconds. Beyond
# this distance from 1970 no timestamp can name a reading's windows (with room for sizes and delays).
FARTHEST_MS = MAX_TIMESTAMP_MS - 2**40


def floor_to(ms: Column, unit_ms: int) -> Column:
    """Greatest multiple of ``unit_ms`` not above ``ms``."""
    return ms - F.pmod(ms, F.lit(unit_ms).cast("bigint"))


def floor_units(ms: Column, unit_ms: int) -> Column:
    """floor(ms / unit_ms) as a long, for any 64-bit ``ms``."""
    unit = F.lit(unit_ms).cast("bigint")
    return F.call_function("div", ms, unit) - (ms % unit < 0).cast("bigint")


def with_windows(readings: DataFrame) -> DataFrame:
    """The readings whose windows a timestamp can name; the others move M, but appear in no window."""
    return readings.where(F.col("event_ms").between(-FARTHEST_MS, FARTHEST_MS))


def first_window_end(ms: Column, slide_ms: int) -> Column:
    """End of the earliest window holding a reading at ``ms``."""
    return floor_to(ms, slide_ms) + F.lit(slide_ms)
