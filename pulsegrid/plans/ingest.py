"""Ingest jobs: decoding, validation, de-duplication and publishing of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.readings import event_timestamp
from pulsegrid.operators import records
from pulsegrid.plans.common import final_max_ms, raw_valid, readings
from pulsegrid.sources import tables
from pulsegrid.sources.topics import KafkaTopic, write_records_folder, write_records_kafka

READING_COLUMNS = (
    "kafka_partition",
    "kafka_offset",
    "broker_ts",
    "device_id",
    "event_ms",
    "event_time",
    "cpu_usage",
)


def decoded_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the input topic once, decoded, with its reject reason."""
    payloads = records.distinct_records(tables.payload_log(spark, tables_dir))
    return records.decoded_payloads(payloads)


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from the input topic's JSON records that pass validation."""
    return records.accepted_payloads(decoded_input(spark, tables_dir)).select(*READING_COLUMNS)


def quarantine_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot become readings, with the first failing check."""
    return records.rejected_payloads(decoded_input(spark, tables_dir))


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived record once, marked 'valid' or with the reason it is unusable."""
    checked = records.validated_readings(tables.reading_log(spark, tables_dir))
    return checked.select(*READING_COLUMNS, "status")


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with records re-delivered after a consumer restart counted once."""
    return records.distinct_records(tables.reading_log(spark, tables_dir))


def encode_events_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings as keyed wire-format JSON records of the input topic."""
    return records.encode_readings(readings(spark, tables_dir), keyed=True)


def publish_events(spark: SparkSession, tables_dir: str, sink) -> None:
    """Publish :func:`encode_events_json` to a Kafka topic (acks=all) or a folder."""
    encoded = encode_events_json(spark, tables_dir)
    if isinstance(sink, KafkaTopic):
        write_records_kafka(encoded, sink)
    else:
        write_records_folder(encoded, sink)


def dead_letter_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter topic decoded back into typed readings (valid records only).

    Copies of a payload under other offsets stay separate rows.
    """
    decoded = records.decoded_payloads(tables.late_payloads(spark, tables_dir))
    return records.accepted_payloads(decoded).select(*READING_COLUMNS)


def dedupe_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct late reading, with its copy count and first broker time."""
    decoded = dead_letter_decode(spark, tables_dir)
    return decoded.groupBy("device_id", "event_ms", "cpu_usage").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("broker_ts").alias("first_broker_ts"),
    )


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose partitioning key differs from the payload's device id."""
    log = records.distinct_records(tables.reading_log(spark, tables_dir))
    return log.where(
        F.col("record_key").isNotNull()
        & F.col("device_id").isNotNull()
        & (F.col("record_key") != F.col("device_id"))
    ).select("kafka_partition", "kafka_offset", "record_key", "device_id")


def partition_event_time_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far event time has advanced in each source partition, and its lag behind the lead."""
    per = readings(spark, tables_dir).groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("readings"), F.max("event_ms").alias("_max_ms")
    )
    # The lead is a scalar subquery over a table with one row per partition.
    lead = per.agg(F.max("_max_ms")).scalar()
    return per.select(
        "kafka_partition",
        "readings",
        event_timestamp(F.col("_max_ms")).alias("max_event_time"),
        F.try_subtract(lead, F.col("_max_ms")).alias("lag_ms"),
    )


def future_clock_readings(
    spark: SparkSession, tables_dir: str, ahead_limit_ms: int = 300_000
) -> DataFrame:
    """Readings stamped more than ``ahead_limit_ms`` ahead of their arrival."""
    ahead = F.try_subtract("event_ms", F.unix_millis("broker_ts"))
    return (
        readings(spark, tables_dir)
        .where(ahead > F.lit(int(ahead_limit_ms)))
        .select(
            "kafka_partition",
            "kafka_offset",
            "device_id",
            "event_time",
            "broker_ts",
            ahead.alias("ahead_ms"),
        )
    )


def retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings published more than once under different offsets."""
    return (
        readings(spark, tables_dir)
        .groupBy("device_id", "event_ms", "cpu_usage")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .where(F.col("copies") >= 2)
    )


def device_silence_gaps(spark: SparkSession, tables_dir: str, gap_minutes: int = 5) -> DataFrame:
    """Stretches of event time longer than ``gap_minutes`` in which a device sent no reading.

    A stretch still open at the greatest event time of all devices has no
    ``next_ms``. Two readings within one block of ``gap_minutes`` are never too
    far apart, so only each block's first and last event time are compared.
    """
    valid = raw_valid(spark, tables_dir)
    gap_ms = int(gap_minutes) * 60_000
    block = F.expr(f"event_ms div {gap_ms} - int(event_ms % {gap_ms} < 0)")
    blocks = valid.groupBy("device_id", block.alias("block")).agg(
        F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms")
    )
    following = F.lead("first_ms").over(Window.partitionBy("device_id").orderBy("block"))
    until = F.coalesce("next_ms", F.lit(final_max_ms(valid)).cast("bigint")).cast("decimal(20,0)")
    return (
        blocks.select("device_id", "last_ms", following.alias("next_ms"))
        .withColumn("silent_ms", until - F.col("last_ms").cast("decimal(20,0)"))
        .where(F.col("silent_ms") > gap_ms)
        .select("device_id", "last_ms", "next_ms", (F.col("silent_ms").cast("double") / 60_000).alias("silent_minutes"))
    )
