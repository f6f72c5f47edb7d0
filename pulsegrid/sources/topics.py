"""Topic sources and sinks.

In production the input and dead-letter topics are Kafka topics; the same
key/value frames can also go to a folder of JSON lines, which is what tests
and air-gapped runs use. The Kafka connector is not bundled with Spark, so
the Kafka paths only build reader and writer options here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



INPUT_TOPIC = "iot.device.events.dev"
DEAD_LETTER_TOPIC = "iot.cpu.metrics.tooLate"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with its connection options."""

    bootstrap_servers: str
    topic: str = INPUT_TOPIC
    options: dict = field(default_factory=dict)


def kafka_stream_reader(spark: SparkSession, topic: KafkaTopic, starting_offsets="latest"):
    """Stream reader for one topic; a cold start begins at the latest offset."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", topic.bootstrap_servers)
        .option("subscribe", topic.topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in topic.options.items():
        reader = reader.option(key, value)
    return reader


def kafka_records(df: DataFrame) -> DataFrame:
    """Kafka source rows -> the payload-log shape used by the decoders."""
    return df.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
    )


def kafka_source(spark: SparkSession, topic: KafkaTopic) -> DataFrame:
    """The records of a live topic, from the latest offset on a cold start."""
    return kafka_records(kafka_stream_reader(spark, topic).load())


def write_records_kafka(records: DataFrame, topic: KafkaTopic) -> None:
    """Write ``record_key``/``record_value`` rows to Kafka, waiting for all replicas."""
    writer = (
        records.select(
            F.col("record_key").alias("key"), F.col("record_value").alias("value")
        )
        .write.format("kafka")
        .option("kafka.bootstrap.servers", topic.bootstrap_servers)
        .option("topic", topic.topic)
        .option("kafka.acks", "all")
    )
    for key, value in topic.options.items():
        writer = writer.option(key, value)
    writer.save()


def write_records_folder(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write topic records as JSON lines into a folder (the file stand-in for a topic).

    Null keys are written as JSON nulls, so keyless records keep the field.
    """
    records.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_records_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read records written by :func:`write_records_folder`."""
    return spark.read.schema(
        "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, "
        "record_key STRING, record_value STRING"
    ).json(path)
