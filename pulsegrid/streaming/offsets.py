"""Sets of records, kept as intervals of offsets in each source partition.

Offsets mostly follow each other, so a few intervals stand for any number of
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFSETS_SCHEMA = "kafka_partition INT, first BIGINT, last BIGINT"
# Offsets whose intervals are found together, so that no task orders a whole partition.
BLOCK = 1 << 16


def merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Join intervals of equal ``keys`` that overlap or touch."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.withColumn("gap", F.coalesce(F.col("first") > reached + 1, F.lit(True)))
    run = F.count_if("gap").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        marked.withColumn("run", run).groupBy(*keys, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")
    )


def record_intervals(records: DataFrame) -> DataFrame:
    """The intervals that cover exactly the records' offsets."""
    single = records.select(
        "kafka_partition", F.shiftright("kafka_offset", BLOCK.bit_length() - 1).alias("block"),
        F.col("kafka_offset").alias("first"), F.col("kafka_offset").alias("last"),
    )
    return merge_intervals(merge_intervals(single, "kafka_partition", "block").drop("block"), "kafka_partition")


def without_offsets(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The records whose offsets lie in no interval of ``seen``."""
    reach = records.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"))
    near = seen.join(reach, "kafka_partition").where("last >= low AND first <= high").select(
        F.col("kafka_partition").alias("seen_partition"), "first", "last"
    )
    inside = (F.col("kafka_partition") == F.col("seen_partition")) & F.col("kafka_offset").between(F.col("first"), F.col("last"))
    return records.join(near, inside, "left_anti")
