"""Jobs over the stored metric table: upsert resolution, the API's queries, exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.encode import metric_json
from pulsegrid.operators import api, metrics
from pulsegrid.plans.common import resolved_metrics
from pulsegrid.session import default_segments
from pulsegrid.sources import tables

DEFAULT_DEVICE = "device-7"
DEFAULT_SNAPSHOT_END = dt.datetime(2026, 3, 2, 11, 0, tzinfo=dt.timezone.utc)


def metric_upsert_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision log with last-write-wins applied per device and window end."""
    return resolved_metrics(spark, tables_dir)


def write_metric_layouts(
    resolved: DataFrame, by_device_path: str, by_window_path: str, mode: str = "errorifexists"
) -> None:
    """Write the two stored layouts of the metric table.

    By device: rows range-partitioned and sorted by device, newest window
    first, so a device lookup reads few row groups. By window end:
    partitioned into folders by the window's UTC date, each file sorted by
    window end then device descending, so the latest window lies in one
    folder. Range partitioning on the whole sort key keeps files balanced
    even when one device or one day holds most rows. Both hold the same
    rows. Existing folders are left alone unless ``mode`` says otherwise;
    the streaming jobs pass ``overwrite`` for their own per-batch folders, so
    re-applying a batch rewrites the same rows.
    """
    cols = list(metrics.METRIC_COLUMNS)
    by_device = [F.col("device_id"), F.col("window_end").desc()]
    (
        resolved.select(*cols)
        .repartitionByRange(*by_device)
        .sortWithinPartitions(*by_device)
        .write.mode(mode)
        .parquet(by_device_path)
    )
    # The second layout copies the first: computing the rows again could give
    # them another write time.
    resolved = resolved.sparkSession.read.schema(resolved.select(*cols).schema).parquet(by_device_path)
    utc_day = F.to_date(F.to_utc_timestamp(F.col("window_end"), F.current_timezone()))
    by_window = [F.col("window_end").desc(), F.col("device_id").desc()]
    (
        resolved.select(*cols)
        .withColumn("window_date", utc_day)
        .repartitionByRange(*by_window)
        # The date leads the sort so the partitioned writer keeps this order
        # instead of re-sorting by date alone.
        .sortWithinPartitions(F.col("window_date"), *by_window)
        .write.mode(mode)
        .partitionBy("window_date")
        .parquet(by_window_path)
    )


def device_latest_metric(spark: SparkSession, tables_dir: str, device_id: str = DEFAULT_DEVICE) -> DataFrame:
    """The most recent stored metric of one device, as the device lookup endpoint returns it.

    The device filter sits on the aggregation's grouping key, so Catalyst
    pushes it below the resolution and into the Parquet scan.
    """
    return metrics.device_latest(resolved_metrics(spark, tables_dir), device_id)


def latest_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's most recent stored metric in one pass."""
    return metrics.latest_per_device(resolved_metrics(spark, tables_dir))


def latest_window_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent window end in the metric table.

    Resolution keeps exactly the keys of the log, so the maximum is read from
    the log directly with a partial aggregate and no key shuffle.
    """
    return metrics.latest_window_end(tables.metric_log(spark, tables_dir))


def window_snapshot(
    spark: SparkSession, tables_dir: str, window_end: dt.datetime = DEFAULT_SNAPSHOT_END
) -> DataFrame:
    """Every device's stored metric for one window end (filter pushed into the scan)."""
    log = tables.metric_log(spark, tables_dir).where(
        F.col("window_end") == F.lit(window_end).cast("timestamp")
    )
    return metrics.resolve_upserts(log).select(*metrics.METRIC_COLUMNS)


def _latest_window_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows at the latest window end, selected before resolving."""
    return metrics.rows_at_latest_window(tables.metric_log(spark, tables_dir))


def latest_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored metrics of the globally latest window end."""
    return metrics.resolve_upserts(_latest_window_log(spark, tables_dir)).select(
        *metrics.METRIC_COLUMNS
    )


def top_devices_latest_window(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` devices by stored percentile in the latest window end."""
    n = metrics.check_top_n(n)
    resolved = metrics.resolve_upserts(_latest_window_log(spark, tables_dir))
    return metrics.top_devices_latest(resolved, n, default_segments(spark))


def top_devices_per_window(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Leaderboard of the top ``n`` devices for every stored window end."""
    return metrics.top_per_window(resolved_metrics(spark, tables_dir), n)


def device_history(
    spark: SparkSession,
    tables_dir: str,
    device_id: str = DEFAULT_DEVICE,
    from_end: dt.datetime | None = None,
    to_end: dt.datetime | None = None,
) -> DataFrame:
    """One device's stored metrics, newest first, optionally within a range of window ends."""
    return metrics.device_history(resolved_metrics(spark, tables_dir), device_id, from_end, to_end)


def devices_absent_latest_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices with stored metrics but none at the latest window end."""
    return metrics.devices_missing_latest(resolved_metrics(spark, tables_dir))


def metrics_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored metric rows as the API's JSON objects."""
    resolved = resolved_metrics(spark, tables_dir)
    body = metric_json(
        F.col("device_id"),
        F.col("window_start"),
        F.col("window_end"),
        F.col("percentile95"),
        F.col("last_updated"),
    )
    return resolved.select("device_id", "window_end", body.alias("json"))


def write_metrics_json(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write :func:`metrics_json_export` as JSON lines into a new folder."""
    metrics_json_export(spark, tables_dir).select(F.col("json").alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def api_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged API request answered against the stored metric table."""
    parsed = api.parse_requests(tables.api_requests(spark, tables_dir))
    return api.answer_requests(parsed, resolved_metrics(spark, tables_dir), default_segments(spark))


def api_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour, API requests and how many were answered with an error."""
    parsed = api.parse_requests(tables.api_requests(spark, tables_dir))
    statuses = api.request_status(parsed, resolved_metrics(spark, tables_dir))
    return api.error_rate_by_hour(statuses)
