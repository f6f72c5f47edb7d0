"""Window results under the lateness rules: joined readings, final values, emissions.

A reading joins the windows ``j >= first_joined_slot`` of its own
``size / slide`` windows. A joined (reading, window) pair is *pre-fire* when
the window had not fired as the reading arrived (``j >= first_fired_slot``),
else it is a *revision*. A window is emitted once when M first reaches its
end plus the out-of-order bound -- if it then holds joined readings -- and
again after each revision, each time with the exact percentile of the
readings joined so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, JobConfig
from pulsegrid.functions.windows import first_window_end, with_windows
from pulsegrid.operators.lateness import first_fired_slot, first_joined_slot, missed_pairs, with_lag
from pulsegrid.operators.percentiles import (
    HOT_SLIDING_ROWS,
    exact_quantiles,
    quantile_position,
    split_hot,
    window_pairs,
    with_window_bounds,
)
from pulsegrid.operators.records import distinct_records
from pulsegrid.operators.scan import exclusive_running
from pulsegrid.operators.sliding import revised_values, sliding_emissions, sliding_repairs, sliding_values

KEY = ["device_id", "window_end_ms"]


def joined_pairs(traced: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """(reading, window) pairs the job accepted, with ``pre_fire`` and arrival keys.

    Only the joined slots fan out, so too-late readings add nothing.
    """
    lagged = with_lag(with_windows(traced), cfg)
    lo = first_joined_slot(cfg)
    fired_from = first_fired_slot(cfg)
    windows = cfg.windows_per_event
    base = first_window_end(F.col("event_ms"), cfg.slide_ms)
    pairs = lagged.where(lo <= F.lit(windows)).select(
        "device_id",
        "broker_ts",
        "kafka_partition",
        "kafka_offset",
        F.col("cpu_usage").alias("value"),
        fired_from.alias("_fired_from"),
        base.alias("_base"),
        F.explode(F.sequence(lo, F.lit(windows))).alias("_j"),
    )
    return pairs.select(
        "device_id",
        (F.col("_base") + (F.col("_j") - 1).cast("bigint") * F.lit(cfg.slide_ms)).alias(
            "window_end_ms"
        ),
        "value",
        (F.col("_j") >= F.col("_fired_from")).alias("pre_fire"),
        "broker_ts",
        "kafka_partition",
        "kafka_offset",
    )


def fired_only(pairs: DataFrame, final_max_ms, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Pairs of windows whose end plus the bound is at most the final M."""
    return pairs.where(F.col("window_end_ms") + F.lit(cfg.fire_delay_ms) <= F.lit(final_max_ms))


def _with_slots(traced: DataFrame, cfg: JobConfig) -> DataFrame:
    lagged = with_lag(with_windows(traced), cfg)
    return lagged.withColumn("_first", first_joined_slot(cfg)).withColumn(
        "_fired_from", first_fired_slot(cfg)
    )


def final_window_values(
    traced: DataFrame,
    final_max_ms: int,
    segments: int | None,
    cfg: JobConfig = DEFAULT,
    hot_window_rows: int = HOT_SLIDING_ROWS,
    bound: DataFrame | None = None,
    band: tuple[float, float] | None = None,
    copies: bool = False,
) -> DataFrame:
    """Exact percentile of all joined readings per fired window.

    Columns: device_id, window_end_ms, n, value, window_start, window_end, and
    with ``band`` the values ``low`` and ``high`` at its ends. With ``copies`` a
    record may be there more than once; it counts once.
    """
    hot, ordinary = split_hot(traced, cfg, hot_window_rows, bound)
    picked = sliding_values(
        _with_slots(ordinary, cfg), cfg, slot="_first", last_end_ms=final_max_ms - cfg.fire_delay_ms, band=band, copies=copies
    )
    if hot is not None:
        picked = picked.join(hot, KEY, "left_anti")
    if hot is not None:
        records = distinct_records(traced) if copies else traced
        pairs = fired_only(joined_pairs(records, cfg), final_max_ms, cfg).select(*KEY, "value")
        picked = picked.unionByName(
            exact_quantiles(pairs.join(hot, KEY, "left_semi"), KEY, cfg.quantile, segments, 0, band=band)
        )
    return with_window_bounds(picked, cfg)


def repaired_window_values(
    traced: DataFrame,
    segments: int | None,
    cfg: JobConfig = DEFAULT,
    hot_window_rows: int = HOT_SLIDING_ROWS,
    bound: DataFrame | None = None,
    copies: bool = False,
) -> DataFrame:
    """Windows that some reading missed, with the percentile before and after counting all readings.

    Columns: device_id, window_end_ms, joined_value (of the readings that joined,
    null if none did), value (of all), window_start, window_end.
    """
    hot, ordinary = split_hot(traced, cfg, hot_window_rows, bound)
    found = sliding_repairs(_with_slots(ordinary, cfg), cfg, "_first", copies)
    if hot is not None:
        records = distinct_records(traced) if copies else traced
        missed = missed_pairs(records, cfg).select(*KEY).distinct().join(hot, KEY, "left_semi")
        joined, every = (
            exact_quantiles(pairs.select(*KEY, "value").join(missed, KEY, "left_semi"), KEY, cfg.quantile, segments, 0).drop("n")
            for pairs in (joined_pairs(records, cfg), window_pairs(records, cfg))
        )
        repaired = every.join(joined.withColumnRenamed("value", "joined_value"), KEY, "left")
        found = found.join(hot, KEY, "left_anti").unionByName(repaired)
    return with_window_bounds(found, cfg)


def _band_from_histogram(pre: DataFrame, bands: DataFrame, segments: int | None) -> DataFrame:
    """Sorted slice of pre-fire values at ranks [lo, hi] for hot windows."""
    hist = pre.groupBy(*KEY, "value").agg(F.count(F.lit(1)).alias("cnt"))
    scanned = exclusive_running(hist, KEY, ["value"], "cnt", "sum", segments, "_before")
    rows = scanned.join(bands, KEY)
    first = F.greatest(F.col("_before"), F.col("_lo"))
    last = F.least(F.col("_before") + F.col("cnt") - 1, F.col("_hi"))
    clipped = rows.where(last >= first).select(
        *KEY, F.array_repeat("value", (last - first + 1).cast("int")).alias("_part")
    )
    return clipped.groupBy(*KEY).agg(
        F.sort_array(F.flatten(F.collect_list("_part"))).alias("_band")
    )


def _emitted_values(q: float):
    """Per window its percentile at the firing and after each revising reading."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            columns = (batch.column(name).to_pylist() for name in ("_n0", "_lo", "_first", "_band", "_values"))
            for n0, lo, first, band, revising in zip(*columns, strict=True):
                values.append(revised_values(n0, lo, first, band, revising, q))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in KEY), pa.array(values, pa.list_(pa.float64()))], names=[*KEY, "values"]
            )

    return run


def _emission_rows(per_window: DataFrame, q: float) -> DataFrame:
    """Rows (KEY, emission, percentile95) from per-window n0, firing value, band and revisions."""
    rows = per_window.select(
        *KEY, "_n0", F.coalesce("_lo", F.lit(0).cast("bigint")).alias("_lo"), "_first", "_band",
        F.col("_revs.value").alias("_values"),
    )
    emitted = rows.mapInArrow(_emitted_values(q), "device_id string, window_end_ms bigint, values array<double>")
    return emitted.select(*KEY, F.posexplode("values").alias("_pos", "percentile95")).select(
        *KEY, (F.col("_pos") + 1).cast("int").alias("emission"), "percentile95"
    )


def _band_bounds(n0, r, q: float):
    k0 = quantile_position(n0, q)
    lo = F.when(n0 > 0, F.greatest(k0 - r, F.lit(0)))
    hi = F.when(n0 > 0, F.least(k0 + r, n0 - 1))
    return k0, lo, hi


def emissions(
    traced: DataFrame,
    final_max_ms: int,
    segments: int | None,
    cfg: JobConfig = DEFAULT,
    hot_window_rows: int = HOT_SLIDING_ROWS,
    bound: DataFrame | None = None,
    copies: bool = False,
) -> DataFrame:
    """Every emission of every fired window, numbered in arrival order.

    The first firing uses the pre-fire readings S0. The i-th revision needs
    the value at rank k_i of S0 plus the first i revising readings; that value
    always lies among the revising readings and the S0 values ranked within
    r of S0's own rank k0 (r = number of revisions), so the revision step
    only ever sees that band of S0.

    The readings of an ordinary window are read in event-time order. A hot
    window (more than ``hot_window_rows`` readings) never gathers its values:
    its firing value and band come from a value histogram and the segmented scan.
    With ``copies`` a record may be there more than once; it counts once.
    """
    q = cfg.quantile
    hot, ordinary = split_hot(traced, cfg, hot_window_rows, bound)
    out = sliding_emissions(_with_slots(ordinary, cfg), cfg, "_first", "_fired_from", final_max_ms - cfg.fire_delay_ms, copies)
    if hot is not None:
        out = out.join(hot, KEY, "left_anti")
    if hot is not None:
        records = distinct_records(traced) if copies else traced
        pairs = fired_only(joined_pairs(records, cfg), final_max_ms, cfg)
        out = out.unionByName(_hot_emissions(pairs.join(hot, KEY, "left_semi"), q, segments))
    return with_window_bounds(out, cfg).select(
        "device_id", "window_start", "window_end", "emission", "percentile95"
    )


def _hot_emissions(pairs: DataFrame, q: float, segments: int | None) -> DataFrame:
    """Emissions of hot windows.

    The pre-fire values are never gathered: the firing value and the band
    come from a value histogram and the segmented scan. The revising
    readings of a window are gathered in arrival order; there is one
    emission per revising reading, so that list is as long as the window's
    own output.
    """
    pre = pairs.where(F.col("pre_fire")).select(*KEY, "value")
    late = pairs.where(~F.col("pre_fire"))
    firing = exact_quantiles(pre, KEY, q, segments, hot_window_rows=0)
    revising = late.groupBy(*KEY).agg(
        F.sort_array(
            F.collect_list(F.struct("broker_ts", "kafka_partition", "kafka_offset", "value"))
        ).alias("_revs")
    )
    windows = firing.select(*KEY, F.col("n").alias("_n0"), F.col("value").alias("_first")).join(
        revising, KEY, "full_outer"
    )
    n0 = F.coalesce(F.col("_n0"), F.lit(0).cast("bigint"))
    r = F.coalesce(F.size("_revs"), F.lit(0)).cast("bigint")
    k0, lo, hi = _band_bounds(n0, r, q)
    bounds = windows.select(
        *KEY,
        n0.alias("_n0"),
        "_first",
        F.coalesce(F.col("_revs"), F.array().cast(revising.schema["_revs"].dataType)).alias("_revs"),
        lo.alias("_lo"),
        hi.alias("_hi"),
    )
    with_revs = bounds.where(F.size("_revs") > 0)
    band = _band_from_histogram(
        pre.join(with_revs.select(*KEY), KEY, "left_semi"),
        with_revs.select(*KEY, "_lo", "_hi"),
        segments,
    )
    per_window = bounds.join(band, KEY, "left").withColumn(
        "_band", F.coalesce(F.col("_band"), F.array().cast("array<double>"))
    )
    return _emission_rows(per_window, q)
