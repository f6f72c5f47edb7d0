"""What the streaming job would do in micro-batches of a fixed length, found without running it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, MINUTE_MS, JobConfig
from pulsegrid.functions.windows import FARTHEST_MS, floor_to
from pulsegrid.operators.lateness import TOO_LATE, classify, first_fired_slot, first_joined_slot
from pulsegrid.operators.sliding import sliding_batches
from pulsegrid.session import new_work_dir


def _first_reaching(progress: DataFrame, values: DataFrame, delay_ms: int, name: str) -> DataFrame:
    """For each window end the first batch after which M is at least the end plus ``delay_ms``.

    Both tables hold a row per minute of the stream at most.
    """
    marks = progress.where("max_ms IS NOT NULL").select(F.col("max_ms").alias("at_ms"), "batch_ms").unionByName(
        values.select((F.col("window_end_ms") + delay_ms).alias("at_ms"), "window_end_ms"), allowMissingColumns=True
    )
    onward = Window.orderBy("at_ms").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return marks.withColumn(name, F.min("batch_ms").over(onward)).where("window_end_ms IS NOT NULL").select("window_end_ms", name)


def _device_minutes(classified: DataFrame, batch: Column, cfg: JobConfig) -> DataFrame:
    """The readings of each device, event minute and batch in one row, written once because several steps read it.

    ``event_ms`` is the start of the minute (of the slide, in general), null where
    no timestamp can name the windows.
    """
    named = F.col("event_ms").between(-FARTHEST_MS, FARTHEST_MS)
    found = classified.select(
        "device_id", F.when(named, floor_to(F.col("event_ms"), cfg.slide_ms)).alias("minute_ms"), batch, "event_ms", "class",
        first_joined_slot(cfg).alias("slot"), first_fired_slot(cfg).alias("fired_slot"),
    ).groupBy("device_id", "minute_ms", "batch_ms").agg(
        F.count("*").alias("readings"), F.count_if(F.col("class") == TOO_LATE).alias("dead_letters"),
        F.max("event_ms").alias("top_ms"), F.min("slot").alias("slot"), F.max("fired_slot").alias("fired_slot"),
    ).withColumnRenamed("minute_ms", "event_ms")
    path = new_work_dir(found.sparkSession, "device_minutes")
    found.write.parquet(path)
    return found.sparkSession.read.schema(found.schema).parquet(path)


def trigger_figures(records: DataFrame, traced: DataFrame, trigger_minutes: int = 1, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per interval of arrival time: readings, windows fired and revised, dead letters and open windows.

    ``records`` are all records of the topic, ``traced`` its readings with M before
    each. A window fires in the first batch after which it holds a reading and M
    has passed its end by the out-of-order bound; a reading that joins it in a
    later batch revises it. It is open from its first reading to its expiry. Each
    window thus adds to a batch when it opens, fires and expires, and the open
    ones are a running sum over the batches.
    """
    if int(trigger_minutes) != trigger_minutes or trigger_minutes < 1:
        raise ValueError("trigger_minutes must be a whole number, 1 at least")
    batch = floor_to(F.unix_millis("broker_ts"), int(trigger_minutes) * MINUTE_MS).alias("batch_ms")
    minutes = _device_minutes(classify(traced, cfg), batch, cfg)
    per_batch = minutes.groupBy("batch_ms").agg(
        F.sum("readings").alias("readings"), F.sum("dead_letters").alias("dead_letters"), F.max("top_ms").alias("top_ms")
    )
    in_order = Window.orderBy("batch_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    progress = records.select(batch).distinct().join(per_batch, "batch_ms", "left").withColumn("max_ms", F.max("top_ms").over(in_order))

    # Windows of all devices that open in the same batch and are touched in the same one are alike.
    touched = sliding_batches(minutes.where("event_ms IS NOT NULL"), cfg, "slot", "fired_slot", "batch_ms").groupBy(
        "window_end_ms", "opens", "batch_ms"
    ).agg(F.count("*").alias("windows"))
    every_end = touched.select("window_end_ms").distinct()
    lives = (
        touched.join(_first_reaching(progress, every_end, cfg.fire_delay_ms, "due"), "window_end_ms")
        .join(_first_reaching(progress, every_end, cfg.expiry_delay_ms, "expires"), "window_end_ms")
        .withColumn("fires", F.when(F.col("due").isNotNull(), F.greatest("due", "opens")))
    )

    def event(when, at, fired=0, revised=0, change=0):
        return F.when(when, F.struct(
            F.col(at).alias("batch_ms"), F.lit(fired).alias("fired"), F.lit(revised).alias("revised"), F.lit(change).alias("change")
        ))

    first = F.col("batch_ms") == F.col("opens")
    stays = first & (F.col("expires").isNull() | (F.col("expires") > F.col("opens")))
    events = F.array(
        event(F.col("batch_ms") > F.col("fires"), "batch_ms", revised=1), event(first & F.col("fires").isNotNull(), "fires", fired=1),
        event(stays, "opens", change=1), event(stays & F.col("expires").isNotNull(), "expires", change=-1),
    )
    sums = lives.select("windows", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e")).groupBy("e.batch_ms").agg(
        *[F.sum(F.col("windows") * F.col(f"e.{name}")).alias(name) for name in ("fired", "revised", "change")]
    )
    none = F.lit(0).cast("bigint")
    return progress.join(sums, "batch_ms", "left").select(
        F.timestamp_millis("batch_ms").alias("batch_start"), F.coalesce("readings", none).alias("readings"),
        F.coalesce("fired", none).alias("windows_fired"), F.coalesce("revised", none).alias("windows_revised"),
        F.coalesce("dead_letters", none).alias("dead_letters"), F.coalesce(F.sum("change").over(in_order), none).alias("open_windows"),
    )
