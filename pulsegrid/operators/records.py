"""Record-level operators: de-duplication, validation, decoding, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.encode import reading_json
from pulsegrid.functions.payloads import decode_payloads_frame
from pulsegrid.functions.readings import (
    RECORD_KEY,
    STATUS_VALID,
    event_timestamp,
    is_valid_reading,
    reading_status,
)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset).

    Rows sharing partition and offset are one record delivered more than once
    (identical copies), so any one of them stands for the record. The shuffle
    is on the nearly unique record key, so it cannot skew.
    """
    return df.dropDuplicates(list(RECORD_KEY))


def with_status(readings: DataFrame) -> DataFrame:
    """Add ``status`` ('valid' or the first failing check) and ``event_time``."""
    return readings.withColumn(
        "status",
        reading_status(F.col("device_id"), F.col("event_ms"), F.col("cpu_usage")),
    ).withColumn("event_time", event_timestamp(F.col("event_ms")))


def valid_readings(reading_log: DataFrame) -> DataFrame:
    """Valid readings of the archive, each record once.

    The validity filter runs before the de-duplicating shuffle so invalid
    rows never cross the network.
    """
    checked = reading_log.where(
        is_valid_reading(F.col("device_id"), F.col("event_ms"), F.col("cpu_usage"))
    )
    return distinct_records(checked).withColumn(
        "event_time", event_timestamp(F.col("event_ms"))
    )


def validated_readings(reading_log: DataFrame) -> DataFrame:
    """Every record once, with its status."""
    return with_status(distinct_records(reading_log))


def decoded_payloads(payloads: DataFrame) -> DataFrame:
    """Every record once with its decoded fields and reject ``reason`` (null if valid)."""
    base = payloads.select("kafka_partition", "kafka_offset", "broker_ts", "record_key", "record_value")
    return decode_payloads_frame(base).select(
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        "record_key",
        "record_value",
        "device_id",
        "event_ms",
        "cpu_usage",
        "reason",
    )


def accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Rows of :func:`decoded_payloads` that became readings, in reading shape."""
    return decoded.where(F.col("reason").isNull()).select(
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        "device_id",
        "event_ms",
        event_timestamp(F.col("event_ms")).alias("event_time"),
        "cpu_usage",
    )


def rejected_payloads(decoded: DataFrame) -> DataFrame:
    """Rows of :func:`decoded_payloads` that were set aside, with the reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "broker_ts", "record_value", "reason"
    )


def encode_readings(readings: DataFrame, keyed: bool = True) -> DataFrame:
    """Readings -> topic records: key is the device id (or null), value the wire JSON."""
    key = F.col("device_id") if keyed else F.lit(None).cast("string")
    return readings.select(
        "kafka_partition",
        "kafka_offset",
        key.alias("record_key"),
        reading_json(F.col("device_id"), F.col("event_ms"), F.col("cpu_usage")).alias(
            "record_value"
        ),
    )


__all__ = [
    "STATUS_VALID",
    "accepted_payloads",
    "decoded_payloads",
    "distinct_records",
    "encode_readings",
    "rejected_payloads",
    "valid_readings",
    "validated_readings",
    "with_status",
]
