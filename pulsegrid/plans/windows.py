"""Windowed percentile jobs over all archived readings, and leaderboards from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, JobConfig
from pulsegrid.functions.windows import first_window_end, with_windows
from pulsegrid.operators import percentiles
from pulsegrid.operators.metrics import check_top_n, ranking_order, top_n
from pulsegrid.plans.common import final_max_ms, raw_valid, readings
from pulsegrid.session import default_segments

METRIC_KEY = ("device_id", "window_start", "window_end")


def window_assignment(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each valid reading placed into every window that contains it."""
    rows = with_windows(readings(spark, tables_dir)).select(
        "kafka_partition",
        "kafka_offset",
        "device_id",
        F.explode(percentiles.window_ends_of(F.col("event_ms"), cfg)).alias("window_end_ms"),
    )
    return percentiles.with_window_bounds(rows, cfg).select(
        "kafka_partition", "kafka_offset", "device_id", "window_start", "window_end"
    )


def sliding_quantile(
    spark: SparkSession,
    tables_dir: str,
    size_minutes: int = 30,
    slide_minutes: int = 1,
    q: float = 0.95,
) -> DataFrame:
    """Any quantile per device over windows of any size and slide (tumbling when equal)."""
    cfg = JobConfig(window_minutes=size_minutes, slide_minutes=slide_minutes, quantile=q)
    exact = percentiles.sliding_exact(raw_valid(spark, tables_dir), default_segments(spark), cfg, copies=True)
    return exact.select(*METRIC_KEY, "value")


def sliding_p95_exact(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Exact sliding 95th percentile per device over all readings, ignoring lateness."""
    exact = percentiles.sliding_exact(raw_valid(spark, tables_dir), default_segments(spark), cfg, copies=True)
    return exact.select(*METRIC_KEY, F.col("value").alias("percentile95"))


def sliding_p95_approx(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Sliding 95th percentile from mergeable per-minute sketches (bounded memory)."""
    approx = percentiles.sliding_approx(readings(spark, tables_dir), cfg)
    return approx.select(*METRIC_KEY, F.col("value").alias("percentile95"))


def minute_pane_sketches(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """One mergeable KLL summary per device and event minute."""
    panes = percentiles.pane_sketches(readings(spark, tables_dir), cfg)
    return panes.select(
        "device_id",
        F.timestamp_millis("pane_ms").alias("minute_start"),
        "readings",
        "sketch",
    )


def fired_windows(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Exact sliding results of windows the stream would already have emitted."""
    raw = raw_valid(spark, tables_dir)
    top = final_max_ms(raw)
    exact = percentiles.sliding_exact(raw, default_segments(spark), cfg, copies=True)
    if top is None:
        exact = exact.limit(0)
    else:
        exact = exact.where(
            F.col("window_end_ms") + F.lit(cfg.fire_delay_ms) <= F.lit(int(top))
        )
    return exact.select(*METRIC_KEY, F.col("value").alias("percentile95"))


def latest_fired_top_devices(
    spark: SparkSession, tables_dir: str, n: int = 10, cfg: JobConfig = DEFAULT
) -> DataFrame:
    """Top devices by 95th percentile in the most recent emitted window, from raw readings."""
    n = check_top_n(n)
    raw = raw_valid(spark, tables_dir)
    top, raw = final_max_ms(raw), with_windows(raw)
    if top is None:
        at_latest = fired_windows(spark, tables_dir, cfg)
    else:
        # Only the readings of the latest emitted window that holds any are needed.
        last_fired = (top - cfg.fire_delay_ms) // cfg.slide_ms * cfg.slide_ms
        first_end = first_window_end(F.col("event_ms"), cfg.slide_ms)
        end = raw.where(first_end <= last_fired).agg(
            F.max(F.least(first_end - cfg.slide_ms + cfg.window_ms, F.lit(last_fired)))
        ).first()[0]
        end = last_fired if end is None else end
        inside = (F.col("event_ms") >= end - cfg.window_ms) & (F.col("event_ms") < end)
        exact = percentiles.sliding_exact(raw.where(inside), default_segments(spark), cfg, copies=True)
        at_latest = exact.where(F.col("window_end_ms") == end).select(*METRIC_KEY, F.col("value").alias("percentile95"))
    return top_n(at_latest, n, ranking_order(), default_segments(spark)).select(
        "rank", "device_id", "window_end", "percentile95"
    )


def top_devices_every_window(
    spark: SparkSession, tables_dir: str, n: int = 10, cfg: JobConfig = DEFAULT
) -> DataFrame:
    """Leaderboard of the top devices for every emitted window, from raw readings."""
    n = check_top_n(n)
    fired = fired_windows(spark, tables_dir, cfg)
    rank = F.row_number().over(Window.partitionBy("window_end").orderBy(*ranking_order()))
    return (
        fired.withColumn("rank", rank)
        .where(F.col("rank") <= F.lit(n))
        .select("window_end", F.col("rank").cast("int").alias("rank"), "device_id", "percentile95")
    )


def window_coverage(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per device and sliding window: readings, minutes holding a reading, and their share.

    A percentile over a window with few readings, or with readings bunched
    in a few minutes, says little; this tells an idle or bursty device from
    a steady one before its percentile is trusted. Counted per pane first,
    then fanned out to the windows, so no reading is copied 30 times.
    """
    pane = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(cfg.pane_ms))
    panes = with_windows(readings(spark, tables_dir)).groupBy("device_id", pane.alias("pane_ms")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    per_window = (
        percentiles.fan_out_panes(panes, cfg)
        .groupBy("device_id", "window_end_ms")
        .agg(F.sum("readings").alias("readings"), F.count(F.lit(1)).alias("minutes_with_data"))
    )
    panes_per_window = cfg.window_ms // cfg.pane_ms
    return percentiles.with_window_bounds(per_window, cfg).select(
        *METRIC_KEY,
        "readings",
        F.col("minutes_with_data").cast("int").alias("minutes_with_data"),
        (F.col("minutes_with_data") / F.lit(panes_per_window)).alias("coverage"),
    )
