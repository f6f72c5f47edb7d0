"""The streaming job's lateness rules, replayed over readings in arrival order.

Let M be the greatest event time among valid readings that arrived strictly
before a reading. With the defaults (5-minute out-of-order bound, 5 minutes
of allowed lateness, 30-minute windows sliding by one minute):

* the watermark is ``M - 5 min - 1 ms``;
* a window ending at E fires once ``M >= E + 5 min`` and expires once
  ``M >= E + 10 min``;
* a reading joins window E when M is null or ``E + 10 min > M``.

With ``L = floor(M / slide) - floor(t / slide)`` a reading joins the windows
``j > L - 10`` of its 30, so it is on time (``L <= 5``), revising
(``6..10``), partial (``11..39``) or too late (``>= 40``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, MINUTE_MS, JobConfig
from pulsegrid.functions.readings import ARRIVAL_ORDER
from pulsegrid.functions.windows import first_window_end, floor_units, with_windows
from pulsegrid.operators.scan import exclusive_running, running_max_before, seconds_with_maxima

ON_TIME = "on_time"
REVISING = "revising"
PARTIAL = "partial"
TOO_LATE = "too_late"
CLASSES = (ON_TIME, REVISING, PARTIAL, TOO_LATE)


def _slides(cfg: JobConfig, ms: int) -> int:
    if ms % cfg.slide_ms:
        raise ValueError("lateness bounds must be multiples of the slide")
    return ms // cfg.slide_ms


def arrival_trace(readings: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Add ``prior_max_ms`` (M) and ``watermark_ms`` to valid, de-duplicated readings.

    M is a running maximum over the global arrival order (broker time,
    partition, offset), carried from second to second so that no task orders
    more than the readings of one second.
    """
    traced = running_max_before(readings, "broker_ts", ARRIVAL_ORDER, "event_ms", "prior_max_ms")
    return traced.withColumn("watermark_ms", F.try_subtract("prior_max_ms", F.lit(cfg.watermark_offset_ms)))


def with_lag(traced: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Add ``lag_minutes``, if missing: slides between the minute of M and the reading's own."""
    if "lag_minutes" in traced.columns:
        return traced
    lag = floor_units(F.col("prior_max_ms"), cfg.slide_ms) - floor_units(
        F.col("event_ms"), cfg.slide_ms
    )
    return traced.withColumn("lag_minutes", lag.cast("bigint"))


def arrival_lag(readings: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Add ``lag_minutes`` to valid readings without moving them; records may be there more than once.

    The lag needs M in whole slides only, and few records raise that. They are
    gathered by arrival minute, with the M before each minute, and this table is
    broadcast: one row per minute of arrivals, half a million a year.
    """
    slides = floor_units(F.col("event_ms"), cfg.slide_ms)
    second, minute = F.unix_seconds("broker_ts"), floor_units(F.col("_second"), 60)
    seconds = seconds_with_maxima(readings, "broker_ts", slides)
    raises = F.col("before").isNull() | (F.col("_slides") > F.col("before"))
    rising = seconds.withColumn("_slides", F.col("most")).where(raises).select("_second", "before")
    first = (
        readings.select(*ARRIVAL_ORDER, second.alias("_second"), slides.alias("_slides"))
        .join(F.broadcast(rising), "_second").where(raises)
        .groupBy("_second", "_slides").agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("_at"))
    )
    earlier = Window.partitionBy("_second").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        first.withColumn("before", F.max("_slides").over(earlier)).where(raises)
        .groupBy(minute.alias("_minute")).agg(F.collect_list(F.struct("_at", "_slides")).alias("_steps"))
    )
    minutes = seconds.groupBy(minute.alias("_minute")).agg(F.min_by("before", "_second").alias("_before")).join(steps, "_minute", "left")
    passed = F.filter("_steps", lambda step: step["_at"] < F.struct(*ARRIVAL_ORDER))
    reached = F.greatest("_before", F.array_max(F.transform(passed, lambda step: step["_slides"])))
    return (
        readings.withColumn("_minute", floor_units(second, 60)).join(F.broadcast(minutes), "_minute")
        .withColumn("lag_minutes", (reached - slides).cast("bigint")).drop("_minute", "_before", "_steps")
    )


def lateness_class(cfg: JobConfig = DEFAULT):
    """Class of a reading from ``lag_minutes`` (null lag is on time)."""
    fire = _slides(cfg, cfg.fire_delay_ms)
    expire = _slides(cfg, cfg.expiry_delay_ms)
    windows = cfg.windows_per_event
    lag = F.col("lag_minutes")
    return (
        F.when(lag.isNull() | (lag <= fire), F.lit(ON_TIME))
        .when(lag <= expire, F.lit(REVISING))
        .when(lag < expire + windows, F.lit(PARTIAL))
        .otherwise(F.lit(TOO_LATE))
    )


def _slot_after(slots: int, cfg: JobConfig):
    """Index of the first window that is less than ``slots`` behind M; one above the last if none is."""
    first = F.greatest(F.lit(1), F.col("lag_minutes") - F.lit(slots) + 1)
    # A lag can pass 32 bits, so it is limited first.
    return F.coalesce(F.least(first, F.lit(cfg.windows_per_event + 1)), F.lit(1)).cast("int")


def first_joined_slot(cfg: JobConfig = DEFAULT):
    """Index j (1-based) of the earliest window the reading joins; > windows means none."""
    expire = _slides(cfg, cfg.expiry_delay_ms)
    return _slot_after(expire, cfg)


def first_fired_slot(cfg: JobConfig = DEFAULT):
    """Index j of the earliest window that had not fired when the reading arrived."""
    fire = _slides(cfg, cfg.fire_delay_ms)
    return _slot_after(fire, cfg)


def classify(traced: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Add ``lag_minutes``, ``class``, ``windows_joined`` and ``windows_revised``."""
    fire = _slides(cfg, cfg.fire_delay_ms)
    expire = _slides(cfg, cfg.expiry_delay_ms)
    windows = cfg.windows_per_event
    lagged = with_lag(traced, cfg)
    lag = F.col("lag_minutes")
    joined = F.when(lag.isNull(), F.lit(windows)).otherwise(
        F.lit(windows) - F.least(F.greatest(lag - F.lit(expire), F.lit(0)), F.lit(windows))
    )
    # windows j with lag - expire < j <= lag - fire, within 1..windows
    hi = F.least(lag - F.lit(fire), F.lit(windows))
    lo = F.greatest(lag - F.lit(expire) + 1, F.lit(1))
    revised = F.when(lag.isNull(), F.lit(0)).otherwise(F.greatest(hi - lo + 1, F.lit(0)))
    return (
        lagged.withColumn("class", lateness_class(cfg))
        .withColumn("windows_joined", joined.cast("int"))
        .withColumn("windows_revised", revised.cast("int"))
    )


def missed_pairs(traced: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """One row per (reading, window) the reading belonged to but missed.

    A reading misses window E when M is not null and ``E + expiry <= M``:
    the windows ``j <= L - expiry``. Only late readings fan out here.
    """
    expire = _slides(cfg, cfg.expiry_delay_ms)
    windows = cfg.windows_per_event
    lagged = with_lag(with_windows(traced), cfg)
    last_missed = F.least(F.col("lag_minutes") - F.lit(expire), F.lit(windows))
    late = lagged.where(F.col("lag_minutes").isNotNull() & (last_missed >= 1))
    first_end = first_window_end(F.col("event_ms"), cfg.slide_ms)
    return late.select(
        "kafka_partition",
        "kafka_offset",
        "device_id",
        F.explode(F.sequence(F.lit(1), last_missed.cast("int"))).alias("_j"),
        first_end.alias("_first_end"),
    ).select(
        "kafka_partition",
        "kafka_offset",
        "device_id",
        (F.col("_first_end") + (F.col("_j") - 1) * F.lit(cfg.slide_ms)).alias("window_end_ms"),
    )


def missed_window_counts(traced: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per device and window, the number of readings that missed it."""
    return (
        missed_pairs(traced, cfg)
        .groupBy("device_id", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("missed"))
        .select(
            "device_id",
            F.timestamp_millis(F.col("window_end_ms") - F.lit(cfg.window_ms)).alias(
                "window_start"
            ),
            F.timestamp_millis("window_end_ms").alias("window_end"),
            "missed",
        )
    )


def lateness_what_if(
    traced: DataFrame,
    lateness_minutes=(0, 5, 10, 15, 30, 60),
    cfg: JobConfig = DEFAULT,
) -> DataFrame:
    """Readings partly or wholly lost under other allowed-lateness settings.

    Under lateness A a reading misses ``clamp(L - bound - A, 0, windows)`` of
    its windows. Readings are first counted per lag -- a table with one row
    per distinct lag, whatever the data volume -- and only that small
    histogram meets the settings.
    """
    if any(int(a) < 0 for a in lateness_minutes):
        raise ValueError("allowed lateness must not be negative")
    fire = _slides(cfg, cfg.fire_delay_ms)
    windows = cfg.windows_per_event
    per_lag = with_lag(traced, cfg).groupBy("lag_minutes").agg(F.count(F.lit(1)).alias("_readings"))
    settings = F.array(*[F.lit(int(a)) for a in lateness_minutes])
    per = per_lag.select("lag_minutes", "_readings", F.explode(settings).alias("allowed_lateness_min"))
    slots = F.col("allowed_lateness_min") * F.lit(MINUTE_MS // cfg.slide_ms)
    missed = F.when(F.col("lag_minutes").isNull(), F.lit(0)).otherwise(
        F.least(
            F.greatest(F.col("lag_minutes") - F.lit(fire) - slots, F.lit(0)), F.lit(windows)
        )
    )
    per = per.withColumn("_missed", missed)
    readings = F.col("_readings")
    return per.groupBy("allowed_lateness_min").agg(
        F.sum(F.when((F.col("_missed") >= 1) & (F.col("_missed") < windows), readings).otherwise(0))
        .cast("bigint")
        .alias("partial"),
        F.sum(F.when(F.col("_missed") >= windows, readings).otherwise(0)).cast("bigint").alias("too_late"),
        F.sum(F.col("_missed") * readings).cast("bigint").alias("missed_pairs"),
    ).select(
        F.col("allowed_lateness_min").cast("int"), "partial", "too_late", "missed_pairs"
    )


def watermark_by_minute(traced: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per arrival minute, the watermark after its last reading and its lag.

    Arrival order starts with broker time, so the watermark after a minute's
    last reading is the running maximum of per-minute maxima. The per-minute
    table has one row per minute of arrivals, and its running maximum uses the
    same segmented scan as the reading-level trace.
    """
    per_minute = (
        traced.withColumn(
            "_minute_ms",
            F.unix_millis("broker_ts") - F.pmod(F.unix_millis("broker_ts"), F.lit(MINUTE_MS)),
        )
        .groupBy("_minute_ms")
        .agg(F.max("event_ms").alias("_minute_max"))
    )
    segments = max(1, traced.sparkSession.sparkContext.defaultParallelism)
    scanned = exclusive_running(
        per_minute, [], ["_minute_ms"], "_minute_max", "max", segments, "_before"
    )
    high = F.greatest(F.col("_before"), F.col("_minute_max"))
    watermark = F.try_subtract(high, F.lit(cfg.watermark_offset_ms))
    return scanned.select(
        F.timestamp_millis("_minute_ms").alias("minute_start"),
        watermark.alias("watermark_ms"),
        F.try_subtract(F.col("_minute_ms") + F.lit(MINUTE_MS), watermark).alias("lag_ms"),
    )
