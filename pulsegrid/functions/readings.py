"""Checks on typed readings and the arrival order of records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_VALID = "valid"
STATUS_DEVICE = "device"
STATUS_TIME = "time"
STATUS_USAGE = "usage"

# Arrival order of records: broker time, then partition, then offset.
ARRIVAL_ORDER = ("broker_ts", "kafka_partition", "kafka_offset")
# Timestamps count microseconds in 64 bits.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000
RECORD_KEY = ("kafka_partition", "kafka_offset")


def finite(x: Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def reading_status(device_id: Column, event_ms: Column, cpu_usage: Column) -> Column:
    """'valid' or the first failing check: 'device', 'time', 'usage'.

    Range and unit are never checked: -1.0, values above 100 and event times
    in 1970 are valid readings.
    """
    return (
        F.when(device_id.isNull(), F.lit(STATUS_DEVICE))
        .when(event_ms.isNull(), F.lit(STATUS_TIME))
        .when(~finite(cpu_usage), F.lit(STATUS_USAGE))
        .otherwise(F.lit(STATUS_VALID))
    )


def event_timestamp(event_ms: Column) -> Column:
    """Event time as a timestamp; null where it lies beyond what a timestamp holds.

    Units are never checked, so microseconds or nanoseconds may arrive as
    milliseconds. Such readings stay valid.
    """
    return F.when(F.abs(event_ms.cast("decimal(20,0)")) <= MAX_TIMESTAMP_MS, F.timestamp_millis(event_ms))


def is_valid_reading(device_id: Column, event_ms: Column, cpu_usage: Column) -> Column:
    return device_id.isNotNull() & event_ms.isNotNull() & finite(cpu_usage)
