"""JSON encoding of readings and metric rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def reading_json(device_id: Column, event_ms: Column, cpu_usage: Column) -> Column:
    """Compact wire JSON of a reading: deviceId, timestamp (epoch ms), cpuUsage, in that order."""
    return F.to_json(
        F.struct(
            device_id.alias("deviceId"),
            event_ms.cast("bigint").alias("timestamp"),
            cpu_usage.cast("double").alias("cpuUsage"),
        )
    )


def iso_utc_millis(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in UTC with millisecond precision.

    Seconds are counted from 1970 on a clock without a time zone, so neither
    the session's zone nor its clock changes matter.
    """
    ms = F.unix_millis(ts)
    part = F.pmod(ms, F.lit(1000))
    seconds = F.call_function("div", ms - part, F.lit(1000))
    clock = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.concat(
        F.replace(clock.cast("string"), F.lit(" "), F.lit("T")),
        F.lit("."), F.lpad(part.cast("string"), 3, "0"), F.lit("Z"),
    )


def metric_json(
    device_id: Column,
    window_start: Column,
    window_end: Column,
    percentile95: Column,
    last_updated: Column,
) -> Column:
    """The API's JSON object of one metric row (null percentile kept as JSON null)."""
    body = F.to_json(
        F.struct(
            device_id.alias("deviceId"),
            iso_utc_millis(window_start).alias("windowStart"),
            iso_utc_millis(window_end).alias("windowEnd"),
            percentile95.alias("percentile95"),
            iso_utc_millis(last_updated).alias("lastUpdated"),
        ),
        {"ignoreNullFields": "false"},
    )
    return body
