"""Change feed of the stored metrics for a search store.

The revision log repeats itself: replays, equal values and nulls over values
change nothing. The feed holds only real changes, so a store that applies them
in order always equals the resolved metric table. It is also its own memory:
the last change of a key tells its value before the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.encode import iso_utc_millis
from pulsegrid.session import new_work_dir
from pulsegrid.sources.tables import METRIC_LOG
from pulsegrid.streaming.runner import BatchTables, run_until_drained, table_stream

KEY = ("device_id", "window_end")
FEED_SCHEMA = (
    "batch_id BIGINT, device_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, change STRING, percentile95 DOUBLE"
)


def metric_changes(log: DataFrame, earlier: DataFrame) -> DataFrame:
    """The changes that the writes of ``log`` make to a table that the feed ``earlier`` has built.

    Each ``batch_id`` applies whole: its greatest non-null value counts, and a null
    never overwrites. ``earlier`` may hold other keys too.
    """
    writes = log.groupBy("batch_id", *KEY).agg(F.max("percentile95").alias("value"), F.max("window_start").alias("window_start"))
    span = log.agg(F.min("window_end").alias("low"), F.max("window_end").alias("high")).first()
    known = (
        # The literal bounds let the scan skip the files of other times.
        earlier.where(F.col("window_end").between(F.lit(span["low"]), F.lit(span["high"])))
        .join(writes.select(*KEY).distinct(), list(KEY), "left_semi").groupBy(*KEY)
        .agg(F.max_by("percentile95", "batch_id").alias("value"))
        .select(F.lit(None).cast("bigint").alias("batch_id"), *KEY, "value", F.lit(None).cast("timestamp").alias("window_start"))
    )
    in_order = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("batch_id"))
    resolved = known.unionByName(writes).withColumn(
        "percentile95", F.last("value", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    compared = resolved.withColumn("before", F.lag("percentile95").over(in_order)).withColumn("nth", F.row_number().over(in_order))
    change = F.when(F.col("nth") == 1, "insert").when(~F.col("before").eqNullSafe(F.col("percentile95")), "update")
    return compared.withColumn("change", change).where("batch_id IS NOT NULL AND change IS NOT NULL").select(
        "batch_id", "device_id", "window_start", "window_end", "change", "percentile95"
    )


def search_documents(changes: DataFrame) -> DataFrame:
    """Changes as documents to load into a search store: a stable id, a version that grows, and the fields."""
    end = iso_utc_millis(F.col("window_end"))
    return changes.select(
        F.concat_ws("|", "device_id", end).alias("id"), F.col("batch_id").alias("version"), F.col("device_id").alias("deviceId"),
        iso_utc_millis(F.col("window_start")).alias("windowStart"), end.alias("windowEnd"), F.col("percentile95"),
    )


def change_batches(tables: BatchTables):
    """foreachBatch handler that adds the changes of every complete ``batch_id`` to the feed.

    A micro-batch may end inside a ``batch_id``, so the writes of the greatest one
    wait for the next micro-batch. ``complete_feed`` takes them as whole.
    """

    def process(batch: DataFrame, batch_id: int, keep) -> None:
        last = tables.last_commit()
        held = tables.read_batch("waiting", METRIC_LOG, last["batch"]) if last else tables.spark.createDataFrame([], METRIC_LOG)
        log = keep(held.unionByName(batch.select(*held.columns)))
        newest = log.agg(F.max("batch_id")).first()[0]
        _add_changes(tables, log.where(F.col("batch_id") < newest), batch_id)
        tables.write(log.where(F.col("batch_id") == newest), "waiting", batch_id)
        tables.commit(batch_id)

    return tables.handler(process)


def _add_changes(tables: BatchTables, log: DataFrame, batch_id: int) -> None:
    tables.write(metric_changes(log, tables.read("feed", FEED_SCHEMA)), "feed", batch_id)
    documents = search_documents(tables.read_batch("feed", FEED_SCHEMA, batch_id))
    documents.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{tables.path('documents')}/batch={batch_id}")


def run_change_feed(spark: SparkSession, source: DataFrame, work_dir: str) -> BatchTables:
    """Add the changes of ``source``, a revision log in ``batch_id`` order, to the feed in ``work_dir``.

    ``feed`` holds the changes, and ``documents`` the same as JSON lines. Started
    again with the same ``work_dir``, the feed goes on without loss or repetition.
    """
    tables = BatchTables(spark, work_dir)
    run_until_drained(source, change_batches(tables), tables.path("_checkpoint"))
    return tables


def complete_feed(tables: BatchTables) -> DataFrame:
    """The feed with the changes of the newest ``batch_id``, taken as complete."""
    feed, last = tables.read("feed", FEED_SCHEMA), tables.last_commit()
    if last is None:
        return feed
    return feed.unionByName(metric_changes(tables.read_batch("waiting", METRIC_LOG, last["batch"]), feed))


def metric_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every real change of the stored metrics, from the revision log read as a stream."""
    work_dir = new_work_dir(spark, "metric_change_feed")
    return complete_feed(run_change_feed(spark, table_stream(spark, tables_dir, "metric_log"), work_dir))
