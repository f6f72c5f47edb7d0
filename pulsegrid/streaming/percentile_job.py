"""The streaming CPU percentile job.

Strict mode (``run_strict_job``) reproduces the job's lateness rules exactly,
whatever the micro-batch sizes: each micro-batch is replayed in arrival order
with M seeded from the value committed by the previous batch. Per batch:

1. decode the records (rejects go to quarantine) and drop re-deliveries;
2. compute each reading's M, classify it, and write too-late readings as
   keyless JSON dead letters;
3. fold the accepted readings into the window state -- the readings whose
   windows have not all expired, each with the first window it joined;
4. emit every window that fired in this batch or was joined by a late
   reading after it fired, with the exact percentile of its joined readings,
   into the metric revision log;
5. drop readings whose windows have all expired, write the state, commit M.

The state holds at most the last ``bound + lateness + size`` minutes of
readings, so it does not grow with the stream. Several late readings for one
window in one batch produce one revision; the stored result is the same.

Native mode (``run_native_job``) uses only Spark's event-time watermark with
a 10-minute delay and update output: late rows are dropped per window by the
engine, there is no dead-letter output, and unfired windows are emitted early
(readers apply the firing rule).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.config import DEFAULT, JobConfig
from pulsegrid.functions.encode import reading_json
from pulsegrid.functions.readings import ARRIVAL_ORDER, event_timestamp
from pulsegrid.functions.windows import first_window_end, floor_to, floor_units, with_windows
from pulsegrid.operators import lateness, metrics, records
from pulsegrid.operators.percentiles import (
    HOT_WINDOW_ROWS,
    exact_quantiles,
    pane_lists,
    pick_from_lists,
    split_hot,
    with_window_bounds,
)
from pulsegrid.operators.scan import running_max_before
from pulsegrid.session import default_segments, new_work_dir, write_clock
from pulsegrid.sources.topics import KafkaTopic, write_records_kafka
from pulsegrid.streaming.metric_store import MetricStore
from pulsegrid.streaming.runner import BatchTables, run_until_drained, table_stream

STATE_SCHEMA = "device_id STRING, event_ms BIGINT, cpu_usage DOUBLE, first_slot INT"
LOG_SCHEMA = (
    "batch_id BIGINT, device_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "percentile95 DOUBLE, last_updated TIMESTAMP"
)
FIGURES_SCHEMA = (
    "batch_id BIGINT, readings BIGINT, windows_fired BIGINT, windows_revised BIGINT, "
    "dead_letters BIGINT, open_windows BIGINT"
)
# Reject reason of readings stamped too far ahead of their arrival.
REASON_FUTURE = "future"
# Dead-letter records as written: the topic record plus its source position.
DEAD_LETTER_SCHEMA = (
    "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, record_key STRING, "
    "record_value STRING"
)


def seeded_trace(readings: DataFrame, prior_max, cfg: JobConfig) -> DataFrame:
    """Arrival trace of one micro-batch, continuing from the committed M."""
    traced = running_max_before(readings, "broker_ts", ARRIVAL_ORDER, "event_ms", "prior_max_ms")
    if prior_max is not None:
        traced = traced.withColumn(
            "prior_max_ms", F.greatest(F.col("prior_max_ms"), F.lit(int(prior_max)))
        )
    return traced.withColumn("watermark_ms", F.try_subtract("prior_max_ms", F.lit(cfg.watermark_offset_ms)))


def _batch_readings(
    tables: BatchTables, batch: DataFrame, batch_id: int, keep, ahead_limit_ms: int | None = None
) -> DataFrame:
    """Decode one micro-batch, write its rejects to quarantine and return its readings.

    With ``ahead_limit_ms`` a reading stamped further ahead of its arrival is
    rejected too: one fast clock would make every normal reading after it late.
    The decoded micro-batch is used by several writes, so it is kept until the
    batch ends; its size is bounded by the trigger.
    """
    decoded = records.decoded_payloads(tables.new_records(batch, batch_id, keep))
    if ahead_limit_ms is not None:
        ahead = F.try_subtract("event_ms", F.unix_millis("broker_ts")) > F.lit(int(ahead_limit_ms))
        decoded = decoded.withColumn("reason", F.coalesce("reason", F.when(ahead, F.lit(REASON_FUTURE))))
    decoded = keep(decoded)
    tables.write(records.rejected_payloads(decoded), "quarantine", batch_id)
    return records.accepted_payloads(decoded)


def _dead_letters(
    tables: BatchTables, classified: DataFrame, batch_id: int, topic: KafkaTopic | None = None
) -> None:
    """Write the batch's too-late readings as keyless JSON records, and to ``topic`` if given (at least once)."""
    late = classified.where(F.col("class") == lateness.TOO_LATE)
    letters = late.select(
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        F.lit(None).cast("string").alias("record_key"),
        reading_json(F.col("device_id"), F.col("event_ms"), F.col("cpu_usage")).alias(
            "record_value"
        ),
    )
    tables.write(letters, "dead_letters", batch_id)
    if topic is not None:
        write_records_kafka(tables.read_batch("dead_letters", DEAD_LETTER_SCHEMA, batch_id), topic)


def dead_letter_batches(tables: BatchTables, cfg: JobConfig = DEFAULT, topic: KafkaTopic | None = None):
    """foreachBatch handler that routes too-late readings to the dead-letter output."""

    def process(batch: DataFrame, batch_id: int, keep) -> None:
        last = tables.last_commit()
        prior = None if last is None else last["max_ms"]
        readings = _batch_readings(tables, batch, batch_id, keep)
        traced = seeded_trace(readings, prior, cfg)
        classified = lateness.classify(traced, cfg)
        _dead_letters(tables, classified, batch_id, topic)
        top = readings.agg(F.max("event_ms").alias("m")).first()["m"]
        new_max = top if prior is None else (prior if top is None else max(prior, top))
        tables.commit(batch_id, max_ms=new_max)

    return tables.handler(process)


def run_dead_letter_stream(
    spark: SparkSession, source: DataFrame, work_dir: str, cfg: JobConfig = DEFAULT, topic: KafkaTopic | None = None
) -> BatchTables:
    """Route too-late readings from ``source`` to the dead-letter output, and to ``topic`` if given."""
    tables = BatchTables(spark, work_dir)
    run_until_drained(source, dead_letter_batches(tables, cfg, topic), tables.path("_checkpoint"))
    return tables


def decoded_dead_letters(tables: BatchTables) -> DataFrame:
    """The committed dead-letter records decoded back into readings."""
    out = tables.read("dead_letters", DEAD_LETTER_SCHEMA)
    decoded = records.accepted_payloads(records.decoded_payloads(out))
    return decoded.select(
        "kafka_partition", "kafka_offset", "broker_ts", "device_id", "event_ms", "cpu_usage"
    )


def dead_letter_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route too-late readings of the input stream to the dead-letter output; return it decoded."""
    work_dir = new_work_dir(spark, "dead_letter_stream")
    tables = run_dead_letter_stream(spark, table_stream(spark, tables_dir, "payload_log"), work_dir)
    return decoded_dead_letters(tables)


def _pairs(state: DataFrame, cfg: JobConfig) -> DataFrame:
    """(device_id, window_end_ms, value) for each stored reading and window it joined."""
    base = first_window_end(F.col("event_ms"), cfg.slide_ms)
    return state.select(
        "device_id",
        F.explode(
            F.sequence(
                base + (F.col("first_slot") - 1).cast("bigint") * F.lit(cfg.slide_ms),
                base + F.lit((cfg.windows_per_event - 1) * cfg.slide_ms),
                F.lit(cfg.slide_ms).cast("bigint"),
            )
        ).alias("window_end_ms"),
        F.col("cpu_usage").alias("value"),
    )


def _window_values(
    state: DataFrame, revised: DataFrame, prior, new_max, segments: int | None, cfg: JobConfig
) -> DataFrame:
    """Exact percentile of the joined readings of every window due in this batch.

    A window is due when it fires in this batch (``prior < E + bound <=
    new_max``) or when a late reading joined it after it fired (``revised``).
    The state's readings are gathered per (device, pane, first joined slot)
    and fanned out to their joined windows; windows over the hot threshold
    use the histogram path instead.
    """
    keys = ["device_id", "window_end_ms"]
    hot, ordinary = split_hot(state, cfg, HOT_WINDOW_ROWS)
    panes = pane_lists(ordinary, cfg, extra_keys=["first_slot"])
    slide = F.lit(cfg.slide_ms).cast("bigint")
    ends = F.sequence(
        F.col("pane_ms") + F.col("first_slot").cast("bigint") * slide,
        F.col("pane_ms") + F.lit(cfg.windows_per_event).cast("bigint") * slide,
        slide,
    )
    fanned = panes.select(*panes.columns, F.explode(ends).alias("window_end_ms"))
    fire = F.col("window_end_ms") + F.lit(cfg.fire_delay_ms)
    newly = fire <= F.lit(int(new_max))
    if prior is not None:
        newly = newly & (fire > F.lit(int(prior)))
    flagged = revised.withColumn("_revised", F.lit(True))
    due = fanned.join(flagged, keys, "left").where(newly | F.col("_revised").isNotNull())
    if hot is not None:
        due = due.join(hot, keys, "left_anti")
    values = pick_from_lists(due.drop("_revised"), keys, cfg.quantile)
    if hot is not None:
        hot_pairs = _pairs(state, cfg).join(hot, keys, "left_semi")
        hot_pairs = hot_pairs.join(flagged, keys, "left").where(newly | F.col("_revised").isNotNull())
        values = values.unionByName(
            exact_quantiles(hot_pairs.drop("_revised"), keys, cfg.quantile, segments, 0)
        )
    return values


def strict_job_batches(
    tables: BatchTables, cfg: JobConfig = DEFAULT, clock=None, ahead_limit_ms: int | None = None,
    dead_letter_topic: KafkaTopic | None = None,
):
    """foreachBatch handler of the strict percentile job."""
    spark = tables.spark

    def process(batch: DataFrame, batch_id: int, keep) -> None:
        segments = default_segments(spark)
        last = tables.last_commit()
        prior = None if last is None else last["max_ms"]
        state = (
            spark.createDataFrame([], STATE_SCHEMA)
            if last is None
            else tables.read_batch("state", STATE_SCHEMA, last["batch"])
        )
        readings = _batch_readings(tables, batch, batch_id, keep, ahead_limit_ms)
        traced = seeded_trace(readings, prior, cfg)
        classified = keep(lateness.classify(traced, cfg))
        _dead_letters(tables, classified, batch_id, dead_letter_topic)
        top = classified.agg(F.max("event_ms").alias("m")).first()["m"]
        new_max = top if prior is None else (prior if top is None else max(prior, top))

        accepted = with_windows(classified.where(F.col("class") != lateness.TOO_LATE))
        joined_new = accepted.select(
            "device_id",
            "event_ms",
            "cpu_usage",
            lateness.first_joined_slot(cfg).alias("first_slot"),
        )
        # Windows that had fired when a late reading joined them: re-emit.
        revised = (
            accepted.select(
                "device_id",
                first_window_end(F.col("event_ms"), cfg.slide_ms).alias("_base"),
                lateness.first_joined_slot(cfg).alias("_lo"),
                F.least(lateness.first_fired_slot(cfg) - 1, F.lit(cfg.windows_per_event)).alias("_hi"),
            )
            .where(F.col("_lo") <= F.col("_hi"))
            .select(
                "device_id",
                F.explode(
                    F.sequence(
                        F.col("_base") + (F.col("_lo") - 1).cast("bigint") * F.lit(cfg.slide_ms),
                        F.col("_base") + (F.col("_hi") - 1).cast("bigint") * F.lit(cfg.slide_ms),
                        F.lit(cfg.slide_ms).cast("bigint"),
                    )
                ).alias("window_end_ms"),
            )
            .distinct()
        )
        all_state = keep(state.unionByName(joined_new))
        if new_max is None:
            values = spark.createDataFrame([], "device_id STRING, window_end_ms BIGINT, n BIGINT, value DOUBLE")
        else:
            values = _window_values(all_state, revised, prior, new_max, segments, cfg)
        emitted = with_window_bounds(values, cfg).select(
            F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
            "device_id",
            "window_start",
            "window_end",
            F.col("value").alias("percentile95"),
            write_clock(clock).alias("last_updated"),
        )
        tables.write(emitted, "metric_log", batch_id)

        if new_max is None:
            kept = all_state
        else:
            last_end = floor_to(F.col("event_ms"), cfg.slide_ms) + F.lit(cfg.window_ms)
            kept = all_state.where(last_end + F.lit(cfg.expiry_delay_ms) > F.lit(int(new_max)))
        tables.write(kept, "state", batch_id)
        written = tables.read_batch("metric_log", LOG_SCHEMA, batch_id)
        fired, again = MetricStore(tables).upsert(written, batch_id, keep)
        figures = classified.agg(
            F.lit(int(batch_id)).cast("bigint").alias("batch_id"), F.count("*").alias("readings"),
            F.lit(fired).cast("bigint").alias("windows_fired"),
            F.lit(again).cast("bigint").alias("windows_revised"),
            F.count_if(F.col("class") == lateness.TOO_LATE).alias("dead_letters"),
            F.lit(_open_windows(kept, new_max, cfg)).cast("bigint").alias("open_windows"),
        )
        tables.write(figures, "figures", batch_id)
        tables.commit(batch_id, max_ms=new_max)

    return tables.handler(process)


def _open_windows(state: DataFrame, new_max: int | None, cfg: JobConfig) -> int:
    """Windows that hold a reading and have not expired."""
    minutes = state.groupBy("device_id", floor_to(F.col("event_ms"), cfg.slide_ms).alias("event_ms")).agg(
        F.min("first_slot").alias("first_slot"), F.lit(0.0).alias("cpu_usage")
    )
    windows = _pairs(minutes, cfg)
    if new_max is not None:
        windows = windows.where(F.col("window_end_ms") + F.lit(cfg.expiry_delay_ms) > F.lit(int(new_max)))
    return windows.select("device_id", "window_end_ms").distinct().count()


def batch_figures(tables: BatchTables) -> DataFrame:
    """Per committed micro-batch its readings, windows fired and revised, dead letters and open windows."""
    return tables.read("figures", FIGURES_SCHEMA)


def start_live_job(
    spark: SparkSession, source: DataFrame, work_dir: str, trigger: str = "1 minute", cfg: JobConfig = DEFAULT,
    ahead_limit_ms: int | None = None, dead_letter_topic: KafkaTopic | None = None, clock=None,
) -> StreamingQuery:
    """Start the strict job on ``source`` with a micro-batch every ``trigger``; it runs until stopped.

    ``kafka_source`` gives the live topic's records. Readings stamped more than
    ``ahead_limit_ms`` ahead of their arrival go to quarantine as ``future``: they
    join no window, never move M and are no dead letters. Started again with the
    same ``work_dir``, the job resumes after the last committed batch.
    """
    tables = BatchTables(spark, work_dir)
    batches = strict_job_batches(tables, cfg, clock, ahead_limit_ms, dead_letter_topic)
    return (
        source.writeStream.foreachBatch(batches).option("checkpointLocation", tables.path("_checkpoint"))
        .trigger(processingTime=trigger).start()
    )


def stop_between_batches(query: StreamingQuery, timeout_s: float = 600) -> None:
    """Stop a running job once its current micro-batch has ended.

    After ``timeout_s`` it is stopped anyway; the unfinished batch is then
    repeated when the job starts again.
    """
    give_up = time.monotonic() + timeout_s
    while query.isActive and query.status["isTriggerActive"] and time.monotonic() < give_up:
        time.sleep(0.05)
    query.stop()


def cpu_p95_live_job(
    spark: SparkSession, tables_dir: str, trigger: str = "5 seconds", ahead_limit_ms: int = 300_000
) -> DataFrame:
    """Run the live job on the stored topic until it has caught up, stop it, and return the metric table."""
    work_dir = new_work_dir(spark, "cpu_p95_live_job")
    source = table_stream(spark, tables_dir, "payload_log")
    query = start_live_job(spark, source, work_dir, trigger, ahead_limit_ms=ahead_limit_ms)
    try:
        query.processAllAvailable()
    finally:
        stop_between_batches(query)
    return final_metrics(BatchTables(spark, work_dir))


def run_strict_job(
    spark: SparkSession, source: DataFrame, work_dir: str, cfg: JobConfig = DEFAULT, clock=None
) -> BatchTables:
    """Run the strict job from ``source`` (payload-log shape) until drained."""
    tables = BatchTables(spark, work_dir)
    run_until_drained(
        source,
        strict_job_batches(tables, cfg, clock),
        tables.path("_checkpoint"),
    )
    return tables


def final_metrics(tables: BatchTables) -> DataFrame:
    """The committed metric table, read from its by-device layout."""
    return MetricStore(tables).read()


def cpu_p95_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming job end to end over the input topic; return the final metric table."""
    work_dir = new_work_dir(spark, "cpu_p95_stream_job")
    tables = run_strict_job(spark, table_stream(spark, tables_dir, "payload_log"), work_dir)
    return final_metrics(tables)


def native_windows(decoded_stream: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Spark's own watermark and sliding windows over decoded readings (update output)."""
    readings = decoded_stream.where(F.col("reason").isNull()).withColumn(
        "event_time", event_timestamp(F.col("event_ms"))
    )
    delay = f"{cfg.out_of_order_minutes + cfg.allowed_lateness_minutes} minutes"
    window = F.window("event_time", f"{cfg.window_minutes} minutes", f"{cfg.slide_minutes} minutes")
    # Each reading is copied to all of its windows, so a few large files would keep as few tasks busy. A window
    # meets two stretches of its own length at most, so it is put together from two parts.
    stretch = floor_units(F.col("event_ms"), cfg.window_ms)
    return (
        readings.repartition("device_id", stretch).withWatermark("event_time", delay)
        .groupBy("device_id", window.alias("w"))
        .agg(F.percentile_approx("cpu_usage", cfg.quantile, 10_000).alias("percentile95"))
        .select(
            "device_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "percentile95",
        )
    )


def run_native_job(
    spark: SparkSession, source: DataFrame, work_dir: str, cfg: JobConfig = DEFAULT, clock=None
) -> BatchTables:
    """Native mode: engine watermark, update output folded into the metric revision log."""
    tables = BatchTables(spark, work_dir)
    windows = native_windows(records.decoded_payloads(source), cfg)

    def process(batch: DataFrame, batch_id: int, keep) -> None:
        rows = batch.select(
            F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
            "device_id",
            "window_start",
            "window_end",
            "percentile95",
            write_clock(clock).alias("last_updated"),
        )
        tables.write(rows, "metric_log", batch_id)
        tables.commit(batch_id)

    query = (
        windows.writeStream.outputMode("update")
        .foreachBatch(tables.handler(process))
        .option("checkpointLocation", tables.path("_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables


def cpu_p95_native_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The percentile job on the engine's own watermark; return the resolved metric table."""
    work_dir = new_work_dir(spark, "cpu_p95_native_watermark")
    tables = run_native_job(spark, table_stream(spark, tables_dir, "payload_log"), work_dir)
    return metrics.resolve_upserts(tables.read("metric_log", LOG_SCHEMA))
