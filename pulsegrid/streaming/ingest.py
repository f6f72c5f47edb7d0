"""Streaming ingest: decode the input topic into an event table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import records
from pulsegrid.session import new_work_dir
from pulsegrid.streaming.runner import BatchTables, run_until_drained, table_stream

EVENT_SCHEMA = (
    "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, device_id STRING, "
    "event_ms BIGINT, event_time TIMESTAMP, cpu_usage DOUBLE"
)
QUARANTINE_SCHEMA = (
    "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, record_value STRING, reason STRING"
)

def ingest_batches(tables: BatchTables):
    """foreachBatch handler: decode one micro-batch into events and quarantine."""

    def process(batch: DataFrame, batch_id: int, keep) -> None:
        decoded = keep(records.decoded_payloads(tables.new_records(batch, batch_id, keep)))
        tables.write(records.accepted_payloads(decoded), "events", batch_id)
        tables.write(records.rejected_payloads(decoded), "quarantine", batch_id)
        tables.commit(batch_id)

    return tables.handler(process)


def run_ingest(
    spark: SparkSession, source: DataFrame, work_dir: str
) -> BatchTables:
    """Run the ingest stream from ``source`` (payload-log shape) into ``work_dir``.

    Restarting with the same ``work_dir`` resumes from the checkpoint: no
    record is lost or written twice.
    """
    tables = BatchTables(spark, work_dir)
    run_until_drained(source, ingest_batches(tables), tables.path("_checkpoint"))
    return tables


def ingest_stream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the input topic's records into an event table; return the final event table."""
    work_dir = new_work_dir(spark, "ingest_stream_decode")
    tables = run_ingest(spark, table_stream(spark, tables_dir, "payload_log"), work_dir)
    return tables.read("events", EVENT_SCHEMA)


def final_quarantine(tables: BatchTables) -> DataFrame:
    return tables.read("quarantine", QUARANTINE_SCHEMA)
