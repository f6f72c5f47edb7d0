"""The stored metric table: resolving the upsert log and the API's read queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.operators.scan import global_rank

METRIC_COLUMNS = ("device_id", "window_start", "window_end", "percentile95", "last_updated")

# Top-N requests up to this size are ranked after a distributed top-k; larger
# ones rank every candidate with the segmented scan.
LOCAL_TOP_N = 100_000


def upsert_partials(log: DataFrame) -> DataFrame:
    """Revision-log rows -> one mergeable partial state per (device_id, window_end).

    The state holds ``(batch_id, value)`` structs whose maximum is the value
    of the latest write: the percentile of the greatest batch with a non-null
    value (the greatest value if that batch disagrees with itself), and the
    window start and update time of the greatest batch. Partial states of
    disjoint row sets merge with :func:`merge_partials`, so a stream can fold
    each micro-batch into stored state.
    """
    latest_value = F.max(
        F.when(
            F.col("percentile95").isNotNull(),
            F.struct(F.col("batch_id"), F.col("percentile95")),
        )
    )
    return log.groupBy("device_id", "window_end").agg(
        latest_value.alias("_value"),
        F.max(F.struct("batch_id", "window_start")).alias("_start"),
        F.max(F.struct("batch_id", "last_updated")).alias("_updated"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partial states of the same keys (from different row sets)."""
    return partials.groupBy("device_id", "window_end").agg(
        F.max("_value").alias("_value"),
        F.max("_start").alias("_start"),
        F.max("_updated").alias("_updated"),
    )


def finish_partials(partials: DataFrame) -> DataFrame:
    """Partial states -> metric rows."""
    return partials.select(
        "device_id",
        F.col("_start.window_start").alias("window_start"),
        "window_end",
        F.col("_value.percentile95").alias("percentile95"),
        F.col("_updated.last_updated").alias("last_updated"),
    )


def resolve_upserts(log: DataFrame) -> DataFrame:
    """Apply a revision log: last write wins per (device_id, window_end).

    Writes apply in ``batch_id`` order, never by clock, and a null never
    overwrites, so exact repeats and replayed batches change nothing. One
    aggregation with map-side partial results; the shuffle key is the metric
    key itself, so no device can skew it.
    """
    return finish_partials(upsert_partials(log))


def latest_per_device(resolved: DataFrame) -> DataFrame:
    """Each device's row with the greatest window_end (null percentile included).

    A max over a struct led by window_end: partial aggregation keeps one row
    per device per task, so a device with many windows costs no more than any
    other.
    """
    latest = F.max(
        F.struct("window_end", "window_start", "percentile95", "last_updated")
    ).alias("_latest")
    return resolved.groupBy("device_id").agg(latest).select(
        "device_id",
        F.col("_latest.window_start").alias("window_start"),
        F.col("_latest.window_end").alias("window_end"),
        F.col("_latest.percentile95").alias("percentile95"),
        F.col("_latest.last_updated").alias("last_updated"),
    )


def device_latest(resolved: DataFrame, device_id: str) -> DataFrame:
    """The newest row of one device (exact id match), or no rows."""
    one = resolved.where(F.col("device_id") == F.lit(device_id))
    return one.orderBy(F.col("window_end").desc()).limit(1).select(*METRIC_COLUMNS)


def latest_window_end(table: DataFrame) -> DataFrame:
    """One row with the greatest window_end; no rows for an empty table."""
    return table.agg(F.max("window_end").alias("latest_window_end")).where(
        F.col("latest_window_end").isNotNull()
    )


def rows_at_latest_window(table: DataFrame) -> DataFrame:
    """Rows of ``table`` at the globally latest window_end.

    The latest end is a one-row aggregate, so broadcasting it is safe.
    """
    latest = latest_window_end(table).select(F.col("latest_window_end").alias("window_end"))
    return table.join(F.broadcast(latest), "window_end", "left_semi")


def ranking_order():
    """Percentile descending, then device id descending in code-point order."""
    return [F.col("percentile95").desc(), F.col("device_id").desc()]


def check_top_n(n: int) -> int:
    if isinstance(n, bool) or int(n) != n:
        raise ValueError("n must be an integer")
    if n < 0:
        raise ValueError("n must not be negative")
    return int(n)


def top_n(rows: DataFrame, n: int, order=None, segments: int | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    Up to :data:`LOCAL_TOP_N` this is a distributed top-k (each task keeps
    its best n, then n rows are ranked); beyond it every row is ranked with a
    range-segmented scan so no task holds all candidates.
    """
    n = check_top_n(n)
    order = order or ranking_order()
    if n == 0:
        return rows.withColumn("rank", F.lit(None).cast("int")).limit(0)
    if n <= LOCAL_TOP_N:
        best = rows.orderBy(*order).limit(n)
        ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        return ranked.withColumn("rank", F.col("rank").cast("int"))
    ranked = global_rank(rows, order, segments, "rank")
    return ranked.where(F.col("rank") <= F.lit(n)).withColumn("rank", F.col("rank").cast("int"))


def top_devices_latest(resolved: DataFrame, n: int, segments: int | None = None) -> DataFrame:
    """Top ``n`` devices by percentile in the latest window end."""
    candidates = rows_at_latest_window(resolved).where(F.col("percentile95").isNotNull())
    return top_n(candidates, n, segments=segments).select(
        "rank", "device_id", "window_start", "window_end", "percentile95", "last_updated"
    )


def top_per_window(resolved: DataFrame, n: int) -> DataFrame:
    """Leaderboard of the top ``n`` devices for every window end.

    ``row_number() <= n`` per window lets Spark keep only n rows per window
    in each task before the shuffle (a window group limit).
    """
    n = check_top_n(n)
    scored = resolved.where(F.col("percentile95").isNotNull())
    ranked = scored.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("window_end").orderBy(*ranking_order())),
    )
    return ranked.where(F.col("rank") <= F.lit(n)).select(
        "window_end", F.col("rank").cast("int").alias("rank"), "device_id", "percentile95"
    )


def device_history(resolved: DataFrame, device_id: str, from_end=None, to_end=None) -> DataFrame:
    """One device's rows newest first, with ``from_end <= window_end < to_end``."""
    rows = resolved.where(F.col("device_id") == F.lit(device_id))
    if from_end is not None:
        rows = rows.where(F.col("window_end") >= F.lit(from_end).cast("timestamp"))
    if to_end is not None:
        rows = rows.where(F.col("window_end") < F.lit(to_end).cast("timestamp"))
    recency = F.row_number().over(
        Window.partitionBy("device_id").orderBy(F.col("window_end").desc())
    )
    return rows.select(
        "device_id",
        "window_start",
        "window_end",
        "percentile95",
        recency.cast("int").alias("recency"),
    )


def devices_missing_latest(resolved: DataFrame) -> DataFrame:
    """Devices whose newest row is older than the global latest window end."""
    latest = resolved.agg(F.max("window_end")).scalar()
    newest = latest_per_device(resolved)
    return newest.where(F.col("window_end") < latest).select(
        "device_id",
        F.col("window_end").alias("last_window_end"),
        "percentile95",
    )


def merge_with_source(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge recomputed rows over stored rows per (device_id, window_end).

    A full outer join on the metric key: fresh rows win ('backfill'), keys only
    stored keep their row ('stored').
    """
    s = stored.select(
        "device_id",
        "window_end",
        F.col("window_start").alias("_s_start"),
        F.col("percentile95").alias("_s_p95"),
    )
    f = fresh.select(
        "device_id",
        "window_end",
        F.col("window_start").alias("_f_start"),
        F.col("percentile95").alias("_f_p95"),
        F.lit(True).alias("_fresh"),
    )
    joined = s.join(f, ["device_id", "window_end"], "full_outer")
    is_fresh = F.col("_fresh").isNotNull()
    return joined.select(
        "device_id",
        F.when(is_fresh, F.col("_f_start")).otherwise(F.col("_s_start")).alias("window_start"),
        "window_end",
        F.when(is_fresh, F.col("_f_p95")).otherwise(F.col("_s_p95")).alias("percentile95"),
        F.when(is_fresh, F.lit("backfill")).otherwise(F.lit("stored")).alias("source"),
    )
