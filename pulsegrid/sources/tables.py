"""Readers for the telemetry tables, always with an explicit schema.

Passing the schema avoids inference and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Typed archive of readings, one row per delivery of a record.
READING_LOG = (
    "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, "
    "record_key STRING, device_id STRING, event_ms BIGINT, cpu_usage DOUBLE"
)
# Raw records of an input topic (also the dead-letter topic).
PAYLOAD_LOG = (
    "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, "
    "record_key STRING, record_value STRING"
)
# Revision log of stored metric rows, one row per upsert.
METRIC_LOG = (
    "batch_id BIGINT, device_id STRING, window_start TIMESTAMP, "
    "window_end TIMESTAMP, percentile95 DOUBLE, last_updated TIMESTAMP"
)
# Access log of the metrics API.
API_REQUESTS = (
    "request_id BIGINT, received_at TIMESTAMP, http_method STRING, "
    "request_path STRING, client_addr STRING"
)

SCHEMAS = {
    "reading_log": READING_LOG,
    "payload_log": PAYLOAD_LOG,
    "late_payloads": PAYLOAD_LOG,
    "metric_log": METRIC_LOG,
    "api_requests": API_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def reading_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_log")


def payload_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payload_log")


def late_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "late_payloads")


def metric_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_log")


def api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_requests")
