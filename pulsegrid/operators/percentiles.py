"""Windowed quantiles of CPU usage per device.

Exact method
    The value at zero-based position ``min(floor(q * n), n - 1)`` of the
    window's n values sorted ascending (``q * n`` in double precision).
    Windows are split by size first. An ordinary window (n at most
    ``hot_window_rows``) is held by one task, which reads a device's readings in
    event-time order (:mod:`pulsegrid.operators.sliding`). A hot window -- a
    device carrying a large share of all readings -- is never gathered in one
    task: its values are counted into a histogram and the k-th value is found
    with a range-segmented running sum (:mod:`pulsegrid.operators.scan`), spread
    over many tasks.

Sketch method
    One KLL sketch per (device, pane); a window merges the sketches of its
    panes. Memory per window does not grow with the number of readings, and
    stored pane sketches can rebuild any window later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, JobConfig
from pulsegrid.functions.windows import floor_to, with_windows
from pulsegrid.operators.records import distinct_records
from pulsegrid.operators.scan import exclusive_running
from pulsegrid.operators.sliding import sliding_values, span_length_ms

# KLL accuracy parameter. Its normalised rank error is about 0.3% at 99%
# confidence, inside the 1% rank band the approximate results promise.
KLL_K = 1000

# Windows with more values than this take the distributed (histogram) path: those gathered
# in an aggregation buffer, and those read in event-time order into plain arrays (16 bytes a value).
HOT_WINDOW_ROWS = 200_000
HOT_SLIDING_ROWS = 5_000_000


def quantile_position(n: Column, q: float) -> Column:
    """Zero-based rank ``min(floor(q * n), n - 1)``, with ``q * n`` as a double."""
    return F.least(F.floor(F.lit(float(q)) * n.cast("double")), n - 1).cast("bigint")


def band_positions(n: Column, band: tuple[float, float]) -> tuple[Column, Column]:
    """Zero-based ranks between which an approximate quantile of ``n`` values may lie."""
    low, high = (F.lit(float(q)) * n.cast("double") for q in band)
    return F.greatest(F.floor(low), F.lit(0)).cast("bigint"), F.least(F.ceil(high), n - 1).cast("bigint")


def window_ends_of(ms: Column, cfg: JobConfig = DEFAULT) -> Column:
    """Array of window ends (epoch ms) of every window holding time ``ms``.

    Ends are slide multiples E with ``E - size <= t < E``.
    """
    slide = F.lit(cfg.slide_ms).cast("bigint")
    first = floor_to(ms, cfg.slide_ms) + slide
    last = floor_to(ms + F.lit(cfg.window_ms), cfg.slide_ms)
    # A time in a gap between windows (slide > size) belongs to none.
    return F.when(first <= last, F.sequence(first, last, slide)).otherwise(
        F.array().cast("array<bigint>")
    )


def window_pairs(readings: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """(device_id, window_end_ms, value) for every reading and window holding it."""
    return with_windows(readings).select(
        "device_id",
        F.explode(window_ends_of(F.col("event_ms"), cfg)).alias("window_end_ms"),
        F.col("cpu_usage").alias("value"),
    )


def _pick_sorted(values: Column, q: float) -> Column:
    n = F.size(values)
    return F.element_at(values, (quantile_position(n, q) + 1).cast("int"))


def _hot_quantiles(hot_pairs: DataFrame, groups, q: float, segments: int | None, band=None) -> DataFrame:
    hist = hot_pairs.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("cnt"))
    scanned = exclusive_running(
        hist, groups, ["value"], "cnt", "sum", segments, "_before", total_col="n"
    )
    n = F.col("n")

    def holds(k: Column) -> Column:
        return (F.col("_before") <= k) & (k < F.col("_before") + F.col("cnt"))

    if band is None:
        return scanned.where(holds(quantile_position(n, q))).select(*groups, n.cast("bigint").alias("n"), "value")
    places = dict(zip(("value", "low", "high"), (quantile_position(n, q), *band_positions(n, band)), strict=True))
    return scanned.groupBy(*groups).agg(
        F.max("n").cast("bigint").alias("n"), *[F.max(F.when(holds(k), F.col("value"))).alias(name) for name, k in places.items()]
    )


def exact_quantiles(
    pairs: DataFrame,
    group_cols,
    q: float,
    segments: int | None,
    hot_window_rows: int = HOT_WINDOW_ROWS,
    sizes: DataFrame | None = None,
    band: tuple[float, float] | None = None,
) -> DataFrame:
    """Exact quantile of ``value`` per group of ``pairs``.

    ``sizes`` (group columns and ``n``) may be passed when the caller can
    count the groups more cheaply than a pass over ``pairs``. Returns one row
    per group: the group columns, ``n`` and ``value``, and with ``band`` the
    values ``low`` and ``high`` at its ends.
    """
    groups = list(group_cols)
    if sizes is None:
        sizes = pairs.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    hot = sizes.where(F.col("n") > F.lit(int(hot_window_rows))).select(*groups)
    has_hot = not hot.isEmpty()
    # The hot set is usually empty or tiny; when present, the adaptive planner
    # turns these joins into broadcasts from the measured size at run time.
    ordinary = pairs.join(hot, groups, "left_anti") if has_hot else pairs
    sorted_values = ordinary.groupBy(*groups).agg(
        F.sort_array(F.collect_list("value")).alias("_values")
    )
    small = _picked(sorted_values, groups, q, band)
    if not has_hot:
        return small
    large = _hot_quantiles(pairs.join(hot, groups, "left_semi"), groups, q, segments, band)
    return small.unionByName(large)


def pane_lists(readings: DataFrame, cfg: JobConfig = DEFAULT, extra_keys=()) -> DataFrame:
    """Values and count per (device, pane[, extra keys]): device_id, pane_ms, *extra, vals, cnt.

    Gathering per pane before the fan-out to windows moves one row per pane
    and window instead of one per reading and window.
    """
    pane = floor_to(F.col("event_ms"), cfg.pane_ms)
    return with_windows(readings).groupBy("device_id", pane.alias("pane_ms"), *extra_keys).agg(
        F.collect_list("cpu_usage").alias("vals"), F.count(F.lit(1)).alias("cnt")
    )


def _picked(sorted_values: DataFrame, groups, q: float, band) -> DataFrame:
    values = F.col("_values")
    n = F.size(values).cast("bigint")
    ends = [] if band is None else [
        F.element_at(values, (k + 1).cast("int")).alias(name) for name, k in zip(("low", "high"), band_positions(n, band), strict=True)
    ]
    return sorted_values.select(*groups, n.alias("n"), _pick_sorted(values, q).alias("value"), *ends)


def pick_from_lists(fanned: DataFrame, groups, q: float, band: tuple[float, float] | None = None) -> DataFrame:
    """Per group: merge the fanned-out value lists, sort, and take the rank-k value.

    With ``band`` also the values ``low`` and ``high`` at its ends.
    """
    merged = fanned.groupBy(*groups).agg(
        F.sort_array(F.flatten(F.collect_list("vals"))).alias("_values")
    )
    return _picked(merged, groups, q, band)


def split_hot(
    readings: DataFrame,
    cfg: JobConfig,
    hot_window_rows: int,
    bound: DataFrame | None = None,
):
    """(hot windows or None, readings of ordinary windows) for the ordinary path.

    A window is hot when its readings exceed the threshold; readings of which all
    windows are hot are dropped from the ordinary path. Counts may come from
    ``bound`` -- any superset of the readings, such as the valid rows before
    de-duplication -- which only ever marks more windows hot (still exact,
    just slower) and spares a pass through the de-duplicating shuffle.

    A window meets at most two stretches of its own length, so only devices with
    more than half of the threshold in one stretch are counted window by window.
    """
    source = with_windows(readings if bound is None else bound)
    stretch = floor_to(F.col("event_ms"), cfg.window_ms)
    busy = source.groupBy("device_id", stretch.alias("_stretch")).count().where(F.col("count") > F.lit(hot_window_rows / 2))
    busy = busy.select("device_id").distinct()
    if busy.isEmpty():
        return None, readings
    pane = floor_to(F.col("event_ms"), cfg.pane_ms)
    counts = source.join(busy, "device_id", "left_semi").groupBy("device_id", pane.alias("pane_ms")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    fanned = fan_out_panes(counts, cfg)
    sizes = fanned.groupBy("device_id", "window_end_ms").agg(F.sum("readings").alias("n"))
    is_hot = F.col("n") > F.lit(int(hot_window_rows))
    hot = sizes.where(is_hot).select("device_id", "window_end_ms")
    if hot.isEmpty():
        return None, readings
    only_hot = fanned.join(sizes, ["device_id", "window_end_ms"]).groupBy("device_id", "pane_ms").agg(
        F.bool_and(is_hot).alias("_all")
    ).where("_all").select("device_id", "pane_ms")
    keep = with_windows(readings).withColumn("pane_ms", pane).join(only_hot, ["device_id", "pane_ms"], "left_anti")
    return hot, keep.drop("pane_ms")


def with_window_bounds(df: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """``window_end_ms`` -> ``window_start`` and ``window_end`` timestamps."""
    return df.withColumn(
        "window_start", F.timestamp_millis(F.col("window_end_ms") - F.lit(cfg.window_ms))
    ).withColumn("window_end", F.timestamp_millis("window_end_ms"))


def sliding_exact(
    readings: DataFrame,
    segments: int | None,
    cfg: JobConfig = DEFAULT,
    q: float | None = None,
    hot_window_rows: int = HOT_SLIDING_ROWS,
    only: DataFrame | None = None,
    bound: DataFrame | None = None,
    copies: bool = False,
) -> DataFrame:
    """Exact quantile per device and sliding window over all given readings.

    Ordinary windows are read in event-time order; hot windows go through the
    histogram and segmented scan. ``only`` (device_id, window_end_ms)
    restricts the output to those windows; ``bound`` is a superset of the
    readings for the hot-window test (see :func:`split_hot`). With ``copies``
    the readings may hold a record more than once; it counts once. Columns:
    device_id, window_end_ms, n, value, window_start, window_end.
    """
    q = cfg.quantile if q is None else q
    keys = ["device_id", "window_end_ms"]
    hot, ordinary_readings = split_hot(readings, cfg, hot_window_rows, bound)
    picked = sliding_values(ordinary_readings, cfg, q, copies=copies)
    if only is not None:
        picked = picked.join(only.select(*keys), keys, "left_semi")
    if hot is not None:
        picked = picked.join(hot, keys, "left_anti")
    if hot is not None:
        hot_pairs = window_pairs(distinct_records(readings) if copies else readings, cfg).join(hot, keys, "left_semi")
        if only is not None:
            hot_pairs = hot_pairs.join(only.select(*keys), keys, "left_semi")
        picked = picked.unionByName(_hot_quantiles(hot_pairs, keys, q, segments))
    return with_window_bounds(picked, cfg)


def pane_sketches(readings: DataFrame, cfg: JobConfig = DEFAULT, k: int = KLL_K) -> DataFrame:
    """One KLL sketch and count per (device, pane): device_id, pane_ms, readings, sketch.

    Panes are gcd(size, slide) wide, so every reading of a pane lies in the
    same windows.
    """
    pane = floor_to(F.col("event_ms"), cfg.pane_ms)
    return with_windows(readings).groupBy("device_id", pane.alias("pane_ms")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.expr(f"kll_sketch_agg_double(cpu_usage, {int(k)})").alias("sketch"),
    )


def fan_out_panes(panes: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each pane row -> one row per window holding the pane, with ``window_end_ms``.

    A pane ``[p, p + g)`` lies in the windows whose ends are the slide
    multiples in ``[p + g, p + size]``.
    """
    slide = F.lit(cfg.slide_ms).cast("bigint")
    start = F.col("pane_ms") + F.lit(cfg.pane_ms)
    first = start + F.pmod(-start, slide)
    last = floor_to(F.col("pane_ms") + F.lit(cfg.window_ms), cfg.slide_ms)
    # A pane in a gap between windows (slide > size) belongs to none.
    return panes.where(first <= last).select(
        *panes.columns, F.explode(F.sequence(first, last, slide)).alias("window_end_ms")
    )


def sliding_from_sketches(
    panes: DataFrame, cfg: JobConfig = DEFAULT, q: float | None = None, k: int = KLL_K
) -> DataFrame:
    """Merge pane sketches into windows and read the quantile.

    A device's panes are grouped by span, as in :mod:`pulsegrid.operators.sliding`,
    and merged over a moving frame, so that no sketch is copied to each window.
    Columns: device_id, window_end_ms, n, value, window_start, window_end.
    """
    q = cfg.quantile if q is None else q
    length, slide = span_length_ms(cfg), F.lit(cfg.slide_ms).cast("bigint")
    pane_end = F.col("pane_ms") + F.lit(cfg.pane_ms)
    first, last = pane_end + F.pmod(-pane_end, slide), floor_to(F.col("pane_ms") + F.lit(cfg.window_ms), cfg.slide_ms)
    spans = F.sequence(floor_to(first, length), floor_to(last, length), F.lit(length).cast("bigint"))
    spanned = panes.where(first <= last).select("*", F.explode(spans).alias("span_ms"))
    # Besides the row of each pane there is one for every later window of which it is the last pane.
    span = Window.partitionBy("device_id", "span_ms")
    span_end = F.col("span_ms") + F.lit(length)
    following = F.lead("pane_ms").over(span.orderBy("pane_ms")) + F.lit(cfg.pane_ms)
    begin = F.greatest(floor_to(pane_end, cfg.slide_ms) + slide, F.col("span_ms"))
    until = F.least(last, floor_to(F.least(following, span_end) - 1, cfg.slide_ms))
    later = F.when(begin <= until, F.sequence(begin, until, slide)).otherwise(F.array().cast("array<bigint>"))
    places = spanned.withColumn("_later", later).select(
        "device_id", "span_ms", "readings", "sketch", F.posexplode(F.concat(F.array(pane_end), "_later")).alias("_nth", "_at")
    )
    is_pane = F.col("_nth") == 0
    frame = span.orderBy("_at").rangeBetween(cfg.pane_ms - cfg.window_ms, Window.currentRow)
    merged = places.select(
        "device_id", "span_ms", "_at", F.when(is_pane, F.col("sketch")).alias("sketch"), F.when(is_pane, F.col("readings")).alias("readings")
    ).select(
        "device_id", "span_ms", F.col("_at").alias("window_end_ms"), F.call_function("kll_merge_agg_double", "sketch", F.lit(int(k))).over(frame).alias("_merged"),
        F.sum("readings").over(frame).alias("n"),
    ).where((F.col("window_end_ms") >= F.col("span_ms")) & (F.col("window_end_ms") < span_end) & (F.pmod("window_end_ms", slide) == 0))
    value = F.expr(f"kll_sketch_get_quantile_double(_merged, {float(q)!r})")
    return with_window_bounds(merged.select("device_id", "window_end_ms", "n", value.alias("value")), cfg)


def sliding_approx(
    readings: DataFrame, cfg: JobConfig = DEFAULT, q: float | None = None, k: int = KLL_K
) -> DataFrame:
    """Approximate sliding quantile from per-pane KLL sketches."""
    return sliding_from_sketches(pane_sketches(readings, cfg, k), cfg, q, k)
