"""Batch backfill of the streaming job over the archive, and repairs of stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, JobConfig
from pulsegrid.functions.windows import with_windows
from pulsegrid.operators import lateness, metrics, revisions
from pulsegrid.operators.records import encode_readings, validated_readings
from pulsegrid.plans.common import final_max_ms, raw_valid, resolved_metrics, traced
from pulsegrid.plans.ingest import dedupe_dead_letters
from pulsegrid.plans.serving import write_metric_layouts
from pulsegrid.session import default_segments, write_clock
from pulsegrid.sources import tables
from pulsegrid.sources.topics import write_records_folder

METRIC_COLUMNS = list(metrics.METRIC_COLUMNS)
# Quantiles between which a stored 95th percentile agrees, and the tolerance for two decimals.
AUDIT_BAND = (0.94, 0.96)
ROUNDING = 0.0055


def _lagged_with_final(spark: SparkSession, tables_dir: str, cfg: JobConfig):
    """Valid archive rows, copies included, with their lag, and the greatest valid event time."""
    raw = raw_valid(spark, tables_dir)
    return lateness.arrival_lag(raw, cfg), final_max_ms(raw)


def backfill_values(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Final window results of the job replayed over the archive (without last_updated)."""
    lagged, top = _lagged_with_final(spark, tables_dir, cfg)
    if top is None:
        return spark.createDataFrame(
            [], "device_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, percentile95 DOUBLE"
        )
    values = revisions.final_window_values(
        lagged, int(top), default_segments(spark), cfg, bound=raw_valid(spark, tables_dir), copies=True
    )
    return values.select(
        "device_id", "window_start", "window_end", F.col("value").alias("percentile95")
    )


def cpu_p95_backfill(
    spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT, clock=None
) -> DataFrame:
    """The windowed 95th percentile job run as a batch over the archive with the stream's lateness rules.

    A reading joins only the windows that were still open when it arrived;
    a window is output when the final watermark has passed it. The value is
    the exact percentile of the joined readings, which equals the window's
    last emission in the stream.
    """
    return backfill_values(spark, tables_dir, cfg).withColumn(
        "last_updated", write_clock(clock)
    ).select(*METRIC_COLUMNS)


def run_backfill(
    spark: SparkSession, tables_dir: str, out_dir: str, cfg: JobConfig = DEFAULT, clock=None
) -> dict:
    """Run the backfill and write all of its outputs below ``out_dir``.

    Writes the by-device and by-window-end metric layouts, the dead letters
    (keyless JSON records) and the quarantined invalid readings into new
    folders; a rerun over the same tables writes the same rows elsewhere.
    """
    out = out_dir.rstrip("/")
    metrics_df = cpu_p95_backfill(spark, tables_dir, cfg, clock)
    write_metric_layouts(metrics_df, f"{out}/metrics_by_device", f"{out}/metrics_by_window_end")
    late = lateness.classify(traced(spark, tables_dir, cfg), cfg).where(F.col("class") == lateness.TOO_LATE)
    write_records_folder(encode_readings(late, keyed=False), f"{out}/dead_letters", mode="errorifexists")
    invalid = validated_readings(tables.reading_log(spark, tables_dir)).where(
        F.col("status") != F.lit("valid")
    )
    invalid.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return {
        "metrics_by_device": f"{out}/metrics_by_device",
        "metrics_by_window_end": f"{out}/metrics_by_window_end",
        "dead_letters": f"{out}/dead_letters",
        "quarantine": f"{out}/quarantine",
    }


def window_revisions(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Every emission of each window: the first firing and each late revision, in order."""
    lagged, top = _lagged_with_final(spark, tables_dir, cfg)
    if top is None:
        return spark.createDataFrame(
            [],
            "device_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
            "emission INT, percentile95 DOUBLE",
        )
    return revisions.emissions(
        lagged, int(top), default_segments(spark), cfg, bound=raw_valid(spark, tables_dir), copies=True
    )


def reconcile_late(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Windows that lost late readings, with the stored and the recomputed percentile.

    The recomputation counts every valid reading of the window whatever its
    lateness. A task has all readings of a window at hand, so it finds out
    whether one missed it and takes both percentiles at once.
    """
    raw = raw_valid(spark, tables_dir)
    repaired = revisions.repaired_window_values(
        lateness.arrival_lag(raw, cfg), default_segments(spark), cfg, bound=raw, copies=True
    )
    return repaired.select(
        "device_id", "window_start", "window_end", F.col("joined_value").alias("stored_p95"), F.col("value").alias("reconciled_p95")
    )


def apply_reconciliation(
    spark: SparkSession,
    tables_dir: str,
    metric_table: DataFrame,
    out_dir: str,
    cfg: JobConfig = DEFAULT,
    clock=None,
) -> None:
    """Upsert reconciled percentiles over ``metric_table``; write both layouts into new folders."""
    fixes = reconcile_late(spark, tables_dir, cfg).select(
        "device_id",
        "window_start",
        "window_end",
        F.col("reconciled_p95").alias("percentile95"),
        write_clock(clock).alias("last_updated"),
    )
    kept = metric_table.join(fixes.select("device_id", "window_end"), ["device_id", "window_end"], "left_anti")
    merged = kept.select(*METRIC_COLUMNS).unionByName(fixes.select(*METRIC_COLUMNS))
    out = out_dir.rstrip("/")
    write_metric_layouts(merged, f"{out}/metrics_by_device", f"{out}/metrics_by_window_end")


def backfill_merge_metrics(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Backfilled window results merged over the stored metric table; backfill wins."""
    return metrics.merge_with_source(
        resolved_metrics(spark, tables_dir), backfill_values(spark, tables_dir, cfg)
    )


def audit_metrics(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare stored percentiles with expected ones that carry a band of accepted values.

    ``status`` is ``unexpected`` where only the stored row exists, ``missing``
    where it is absent or null, and otherwise ``agrees`` or ``differs``. Stored
    values have two decimals, hence ``ROUNDING``.
    """
    both = stored.select("device_id", "window_end", F.col("percentile95").alias("stored_p95"), F.lit(True).alias("is_stored")).join(
        expected.select("device_id", "window_end", F.col("value").alias("expected_p95"), "low", "high"),
        ["device_id", "window_end"], "full_outer",
    )
    value = F.col("stored_p95")
    inside = ~F.isnan(value) & value.between(F.col("low") - ROUNDING, F.col("high") + ROUNDING)
    status = (
        F.when(F.col("expected_p95").isNull(), "unexpected").when(value.isNull(), "missing")
        .when(inside, "agrees").otherwise("differs")
    )
    return both.select("device_id", "window_end", "expected_p95", "stored_p95", status.alias("status"))


def stored_metrics_audit(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Name the stored windows that are missing, unexpected or wrong, judged by the archive.

    The archive is replayed with the stream's lateness rules. A stored percentile
    may be approximate: it agrees between the values one per cent of the ranks
    below and above.
    """
    lagged, top = _lagged_with_final(spark, tables_dir, cfg)
    if top is None:
        expected = spark.createDataFrame([], "device_id STRING, window_end TIMESTAMP, value DOUBLE, low DOUBLE, high DOUBLE")
    else:
        expected = revisions.final_window_values(
            lagged, int(top), default_segments(spark), cfg, bound=raw_valid(spark, tables_dir), band=AUDIT_BAND, copies=True
        )
    return audit_metrics(resolved_metrics(spark, tables_dir), expected)


def write_merged_layouts(
    spark: SparkSession, tables_dir: str, out_dir: str, cfg: JobConfig = DEFAULT, clock=None
) -> None:
    """Rewrite both metric layouts, in new folders below ``out_dir``, with the merged rows.

    Backfilled rows carry the write time; stored rows keep their own.
    """
    stored = resolved_metrics(spark, tables_dir)
    fresh = backfill_values(spark, tables_dir, cfg).withColumn("last_updated", write_clock(clock))
    kept = stored.join(fresh.select("device_id", "window_end"), ["device_id", "window_end"], "left_anti")
    merged = kept.select(*METRIC_COLUMNS).unionByName(fresh.select(*METRIC_COLUMNS))
    out = out_dir.rstrip("/")
    write_metric_layouts(merged, f"{out}/metrics_by_device", f"{out}/metrics_by_window_end")


def dead_letter_affected_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored metric rows whose window contains dead-lettered readings.

    A range condition (start <= t < end) per device: each metric row fans
    out to the minute buckets it covers and joins the late readings on
    (device, minute), then the exact condition is applied. The fan-out is the
    window length in minutes, whatever the stored windows' size.
    """
    minute = 60_000
    late = with_windows(dedupe_dead_letters(spark, tables_dir)).select(
        "device_id",
        "event_ms",
        (F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(minute))).alias("_minute"),
    )
    stored = resolved_metrics(spark, tables_dir)
    start_ms = F.unix_millis("window_start")
    end_ms = F.unix_millis("window_end")
    first = start_ms - F.pmod(start_ms, F.lit(minute))
    last = (end_ms - 1) - F.pmod(end_ms - 1, F.lit(minute))
    buckets = stored.where(end_ms > start_ms).select(
        "device_id",
        "window_end",
        "percentile95",
        start_ms.alias("_start_ms"),
        end_ms.alias("_end_ms"),
        F.explode(F.sequence(first, last, F.lit(minute).cast("bigint"))).alias("_minute"),
    )
    hits = buckets.join(late, ["device_id", "_minute"]).where(
        (F.col("event_ms") >= F.col("_start_ms")) & (F.col("event_ms") < F.col("_end_ms"))
    )
    return hits.groupBy("device_id", "window_end").agg(
        F.first("percentile95").alias("percentile95"),
        F.count(F.lit(1)).alias("dead_letters"),
    )
