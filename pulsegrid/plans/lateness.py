"""Lateness jobs: the arrival-order replay of the streaming job's watermark rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, JobConfig
from pulsegrid.operators import lateness
from pulsegrid.operators.records import accepted_payloads, decoded_payloads, distinct_records, encode_readings
from pulsegrid.operators.triggers import trigger_figures
from pulsegrid.plans.common import raw_valid, traced
from pulsegrid.sources import tables
from pulsegrid.sources.topics import KafkaTopic, write_records_folder, write_records_kafka


def stream_job_lag_report(
    spark: SparkSession, tables_dir: str, trigger_minutes: int = 1, cfg: JobConfig = DEFAULT
) -> DataFrame:
    """What the streaming job would do in each micro-batch of ``trigger_minutes``, to choose its trigger interval."""
    payloads = tables.payload_log(spark, tables_dir)
    found = accepted_payloads(decoded_payloads(distinct_records(payloads)))
    return trigger_figures(payloads, lateness.arrival_trace(found, cfg), trigger_minutes, cfg)


def watermark_trace(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each valid reading with the greatest event time seen before it and the watermark."""
    return traced(spark, tables_dir, cfg).select(
        "kafka_partition", "kafka_offset", "event_ms", "prior_max_ms", "watermark_ms"
    )


def classified(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    return lateness.classify(traced(spark, tables_dir, cfg), cfg)


def classify_lateness(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each reading's lag, class and how many windows it joined and revised."""
    return classified(spark, tables_dir, cfg).select(
        "kafka_partition",
        "kafka_offset",
        "device_id",
        "lag_minutes",
        "class",
        "windows_joined",
        "windows_revised",
    )


def too_late_events(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Readings that arrived after all their windows expired (the dead letters)."""
    return (
        classified(spark, tables_dir, cfg)
        .where(F.col("class") == lateness.TOO_LATE)
        .select(
            "kafka_partition", "kafka_offset", "broker_ts", "device_id", "event_ms", "cpu_usage"
        )
    )


def dead_letter_records(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Too-late readings as keyless JSON records of the dead-letter topic."""
    return encode_readings(too_late_events(spark, tables_dir, cfg), keyed=False)


def write_dead_letters(spark: SparkSession, tables_dir: str, sink, cfg: JobConfig = DEFAULT) -> None:
    """Send :func:`dead_letter_records` to a Kafka topic or a folder (at least once)."""
    out = dead_letter_records(spark, tables_dir, cfg)
    if isinstance(sink, KafkaTopic):
        write_records_kafka(out, sink)
    else:
        write_records_folder(out, sink)


def missed_windows(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per device and window, readings that belonged to it but arrived after it expired."""
    return lateness.missed_window_counts(traced(spark, tables_dir, cfg), cfg)


def lateness_profile(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per device, how many readings were on time, revising, partial or too late."""
    rows = classified(spark, tables_dir, cfg)
    counts = [
        F.count(F.when(F.col("class") == c, 1)).alias(c) for c in lateness.CLASSES
    ]
    return rows.groupBy("device_id").agg(*counts)


def allowed_lateness_what_if(
    spark: SparkSession,
    tables_dir: str,
    lateness_minutes=(0, 5, 10, 15, 30, 60),
    cfg: JobConfig = DEFAULT,
) -> DataFrame:
    """Readings partly or wholly lost under other allowed-lateness settings."""
    return lateness.lateness_what_if(traced(spark, tables_dir, cfg), lateness_minutes, cfg)


def watermark_lag_by_minute(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per arrival minute, the watermark and how far it trails arrival time."""
    return lateness.watermark_by_minute(raw_valid(spark, tables_dir), cfg)
