"""Streams of metric upserts: the stored layouts, each device's newest row, the leaderboard.

Each job reads the revision log as a stream and folds every micro-batch into
a stored state of mergeable partial rows (see
:func:`pulsegrid.operators.metrics.upsert_partials`). The state and the
outputs of batch ``b`` are written under ``batch=<b>`` and then committed;
the next batch starts from the newest committed state, so a retried or
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import metrics
from pulsegrid.session import default_segments, new_work_dir
from pulsegrid.streaming.metric_store import METRIC_SCHEMA, PARTIAL_SCHEMA, MetricStore
from pulsegrid.streaming.runner import BatchTables, run_until_drained, table_stream

LEADERBOARD_SCHEMA = (
    "rank INT, device_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "percentile95 DOUBLE, last_updated TIMESTAMP"
)


def _previous_state(tables: BatchTables) -> DataFrame:
    last = tables.last_commit()
    spark = tables.spark
    if last is None:
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    return tables.read_batch("state", PARTIAL_SCHEMA, last["batch"])


def _folding_handler(tables: BatchTables, fold, outputs):
    """Generic handler: state' = fold(state, batch partials); write state and outputs; commit."""

    def process(batch: DataFrame, batch_id: int, keep) -> None:
        state = _previous_state(tables)
        partial = metrics.upsert_partials(batch)
        new_state = fold(state, partial)
        tables.write(new_state, "state", batch_id)
        stored = tables.read_batch("state", PARTIAL_SCHEMA, batch_id)
        outputs(stored, batch_id)
        tables.commit(batch_id)

    return tables.handler(process)


def _merge(state: DataFrame, partial: DataFrame) -> DataFrame:
    return metrics.merge_partials(state.unionByName(partial))


def run_metric_upserts(spark: SparkSession, source: DataFrame, work_dir: str) -> BatchTables:
    """Keep both metric layouts current while upserts stream in.

    Each batch writes the window dates that it changes; readers take the newest
    committed files of every date.
    """
    tables = BatchTables(spark, work_dir)
    store = MetricStore(tables)

    def process(batch: DataFrame, batch_id: int, keep) -> None:
        store.upsert(batch, batch_id, keep)
        tables.commit(batch_id)

    run_until_drained(source, tables.handler(process), tables.path("_checkpoint"))
    return tables


def committed_layout(tables: BatchTables, layout: str) -> DataFrame:
    return MetricStore(tables).read(layout)


def metric_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the revision log into both layouts; return the final by-device layout."""
    work_dir = new_work_dir(spark, "metric_stream_upsert")
    tables = run_metric_upserts(spark, table_stream(spark, tables_dir, "metric_log"), work_dir)
    return committed_layout(tables, "by_device")


def _latest_per_device_fold(state: DataFrame, partial: DataFrame) -> DataFrame:
    """Keep, per device, only the partial row of its greatest window end."""
    merged = _merge(state, partial)
    newest = merged.groupBy("device_id").agg(F.max("window_end").alias("_newest"))
    return merged.join(newest, "device_id").where(F.col("window_end") == F.col("_newest")).drop(
        "_newest"
    )


def run_latest_per_device(spark: SparkSession, source: DataFrame, work_dir: str) -> BatchTables:
    """Keep each device's newest metric current; the state is one row per device."""
    tables = BatchTables(spark, work_dir)

    def outputs(state: DataFrame, batch_id: int) -> None:
        tables.write(metrics.finish_partials(state), "latest", batch_id)

    run_until_drained(
        source, _folding_handler(tables, _latest_per_device_fold, outputs), tables.path("_checkpoint")
    )
    return tables


def stream_latest_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's newest metric after streaming the whole revision log."""
    work_dir = new_work_dir(spark, "stream_latest_per_device")
    tables = run_latest_per_device(spark, table_stream(spark, tables_dir, "metric_log"), work_dir)
    last = tables.last_commit()
    if last is None:
        return spark.createDataFrame([], METRIC_SCHEMA)
    return tables.read_batch("latest", METRIC_SCHEMA, last["batch"])


def _latest_window_fold(state: DataFrame, partial: DataFrame) -> DataFrame:
    """Keep only the partial rows at the greatest window end seen so far."""
    merged = _merge(state, partial)
    latest = merged.agg(F.max("window_end").alias("window_end"))
    return merged.join(F.broadcast(latest), "window_end", "left_semi")


def run_top_devices(spark: SparkSession, source: DataFrame, work_dir: str, n: int = 10) -> BatchTables:
    """Replace the top-n leaderboard of the latest window end after each batch."""
    n = metrics.check_top_n(n)
    tables = BatchTables(spark, work_dir)

    def outputs(state: DataFrame, batch_id: int) -> None:
        rows = metrics.finish_partials(state).where(F.col("percentile95").isNotNull())
        board = metrics.top_n(rows, n, segments=default_segments(spark)).select(
            "rank", "device_id", "window_start", "window_end", "percentile95", "last_updated"
        )
        tables.write(board, "leaderboard", batch_id)

    run_until_drained(
        source, _folding_handler(tables, _latest_window_fold, outputs), tables.path("_checkpoint")
    )
    return tables


def stream_top_devices(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top-n leaderboard of the latest window end after streaming the whole log."""
    work_dir = new_work_dir(spark, "stream_top_devices")
    tables = run_top_devices(spark, table_stream(spark, tables_dir, "metric_log"), work_dir, n)
    last = tables.last_commit()
    if last is None:
        return spark.createDataFrame([], LEADERBOARD_SCHEMA)
    return tables.read_batch("leaderboard", LEADERBOARD_SCHEMA, last["batch"])
