"""All sliding windows of a device from readings that are moved once.

A reading lies in ``size / slide`` windows, so copying it to each of them
multiplies the rows to shuffle. Here the readings are grouped by device and span
instead, a stretch of window ends ``SPAN_WINDOWS`` windows long. Only readings
near a border belong to two spans. A task reads each span in event-time order and
holds no more than the readings of one window and the next rows.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Callable, Iterator
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, JobConfig
from pulsegrid.functions.readings import RECORD_KEY
from pulsegrid.functions.windows import floor_to, with_windows

SPAN_WINDOWS = 8
# Rows a task gathers before it works on them.
ROWS_AT_ONCE = 100_000


def span_length_ms(cfg: JobConfig) -> int:
    return cfg.slide_ms * ceil(SPAN_WINDOWS * cfg.window_ms / cfg.slide_ms)


def in_spans(
    readings: DataFrame, cfg: JobConfig = DEFAULT, slot: str | None = None, extra=(), copies: bool = False
) -> DataFrame:
    """The readings by device and span, in event-time order, with ``span_ms``, the span's first window end.

    ``extra`` columns are kept, and ``cpu_usage`` as ``value`` if there is one.

    With ``slot`` (the 1-based index of the first window that a reading joins) spans
    in which it joins none are left out. With ``copies`` records may have been
    delivered more than once; one copy stays. Copies are equal, so they meet in
    their span and need no shuffle of their own.
    """
    slide, span = F.lit(cfg.slide_ms).cast("bigint"), F.lit(span_length_ms(cfg)).cast("bigint")
    first = floor_to(F.col("event_ms"), cfg.slide_ms) + slide * (F.lit(1) if slot is None else F.col(slot))
    last = floor_to(F.col("event_ms") + F.lit(cfg.window_ms), cfg.slide_ms)
    spans = F.when(first <= last, F.sequence(floor_to(first, span_length_ms(cfg)), floor_to(last, span_length_ms(cfg)), span))
    kept = [] if slot is None else [F.col(slot).alias("slot")]
    if "cpu_usage" in readings.columns:
        kept.append(F.col("cpu_usage").alias("value"))
    record = RECORD_KEY if copies else ()
    spanned = (
        with_windows(readings)
        .select("device_id", F.explode(spans).alias("span_ms"), "event_ms", *kept, *extra, *record)
        .repartition("device_id", "span_ms")
    )
    if copies:
        partition, offset = record
        same = Window.partitionBy("device_id", "span_ms", "event_ms", partition).orderBy(offset)
        spanned = spanned.withColumn("_copied", F.lag(offset).over(same).eqNullSafe(F.col(offset))).where("NOT _copied").drop("_copied", *record)
    return spanned.sortWithinPartitions("device_id", "span_ms", "event_ms")


def _over_windows(cfg: JobConfig, last_end_ms: int | None, measure: Callable, schema: pa.Schema):
    """Task function over rows of :func:`in_spans`: ``measure`` gives the output rows of each window.

    ``measure(columns)`` returns a function of (window end, first row, end row) that
    gives a list of tuples, one per output row. Windows that end after
    ``last_end_ms`` are left out.
    """
    size, slide, length = cfg.window_ms, cfg.slide_ms, span_length_ms(cfg)

    def work(table: pa.Table, resume: int | None, more: bool):
        """Output of all windows that are complete, the rows still needed and the next window end."""
        devices, columns = table["device_id"].combine_chunks(), {
            name: table[name].to_numpy() for name in table.column_names if name != "device_id"
        }
        times, spans = columns["event_ms"], columns["span_ms"]
        new_device = pc.not_equal(devices[1:], devices[:-1]).to_numpy(zero_copy_only=False)
        starts = np.concatenate(([0], np.flatnonzero(new_device | (spans[1:] != spans[:-1])) + 1, [len(times)])).tolist()
        of_window = measure(columns)
        rows, owners, counts, keep_from = [], [], [], len(times)
        for i, (start, stop) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
            inside, span = times[start:stop], int(spans[start])
            first = max(span, int(inside[0]) // slide * slide + slide)
            if i == 0 and resume is not None:
                first = max(first, resume)
            last = min((int(inside[-1]) + size) // slide * slide, span + length - slide)
            unfinished = more and stop == len(times)
            if unfinished:
                last = min(last, int(inside[-1]) // slide * slide)
            upto = last if last_end_ms is None else min(last, last_end_ms)
            ends = np.arange(first, upto + 1, slide)
            lows, highs = start + np.searchsorted(inside, ends - size), start + np.searchsorted(inside, ends)
            before = len(rows)
            for end, low, high in zip(ends.tolist(), lows.tolist(), highs.tolist(), strict=True):
                if low < high:
                    rows.extend(of_window(end, low, high))
            owners.append(start)
            counts.append(len(rows) - before)
            if unfinished:
                resume = max(first, last + slide)
                keep_from = min(start + int(np.searchsorted(inside, resume - size)), stop - 1)
        found = list(zip(*rows, strict=True)) or [[] for _ in schema.names[1:]]
        owner = devices.take(pa.array(np.repeat(owners, counts), pa.int64())).cast(pa.string())
        arrays = [owner, *(pa.array(c, field.type) for c, field in zip(found, list(schema)[1:], strict=True))]
        return pa.RecordBatch.from_arrays(arrays, schema=schema), table.slice(keep_from), resume

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, enough, resume = [], 0, ROWS_AT_ONCE, None
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= enough:
                out, rest, resume = work(pa.Table.from_batches(held), resume, True)
                held, rows = rest.to_batches(), rest.num_rows
                enough = 2 * rows + ROWS_AT_ONCE
                yield out
        if held:
            yield work(pa.Table.from_batches(held), resume, False)[0]

    return run


def _first_ends(columns, slot: str, cfg: JobConfig):
    """End of the first window that each reading joins, by its slot."""
    return (columns["event_ms"] // cfg.slide_ms + columns[slot]) * cfg.slide_ms


def _position(n: int, q: float) -> int:
    return min(floor(q * n), n - 1)


def sliding_values(
    readings: DataFrame, cfg: JobConfig = DEFAULT, q: float | None = None, slot: str | None = None,
    last_end_ms: int | None = None, band: tuple[float, float] | None = None, copies: bool = False,
) -> DataFrame:
    """Exact quantile of every device and window: device_id, window_end_ms, n, value.

    ``slot`` names the column with the first window that a reading joins. With
    ``band`` also the values ``low`` and ``high`` at its ends. ``copies`` is that of
    :func:`in_spans`.
    """
    q = cfg.quantile if q is None else q

    def measure(columns):
        values = columns["value"]
        if slot is not None:
            joins = _first_ends(columns, "slot", cfg)
            late = np.concatenate(([0], np.cumsum(columns["slot"] > 1))).tolist()

        def of_window(end, low, high):
            inside = values[low:high]
            if slot is not None and late[high] > late[low]:
                inside = inside[joins[low:high] <= end]
            n = len(inside)
            if not n:
                return []
            at = [_position(n, q)]
            if band is not None:
                at += [max(floor(band[0] * n), 0), min(ceil(band[1] * n), n - 1)]
            ranked = np.partition(inside, at if band else at[0])
            return [(end, n, *(float(ranked[k]) for k in at))]

        return of_window

    names = ["value"] if band is None else ["value", "low", "high"]
    schema = pa.schema([("device_id", pa.string()), ("window_end_ms", pa.int64()), ("n", pa.int64()), *((c, pa.float64()) for c in names)])
    ddl = "device_id string, window_end_ms bigint, n bigint, " + ", ".join(f"{c} double" for c in names)
    return in_spans(readings, cfg, slot, copies=copies).mapInArrow(_over_windows(cfg, last_end_ms, measure, schema), ddl)


def sliding_repairs(readings: DataFrame, cfg: JobConfig, slot: str, copies: bool = False) -> DataFrame:
    """Windows that some reading missed: device_id, window_end_ms, joined_value, value.

    ``value`` is the percentile of all readings of the window and ``joined_value``
    that of the readings that joined it, null if none did. ``slot`` names the first
    window that a reading joins.
    """
    q = cfg.quantile

    def measure(columns):
        values, joins = columns["value"], _first_ends(columns, "slot", cfg)
        late = np.concatenate(([0], np.cumsum(columns["slot"] > 1))).tolist()

        def of_window(end, low, high):
            if late[high] == late[low]:
                return []
            joined = joins[low:high] <= end
            if joined.all():
                return []
            found = []
            for inside in (values[low:high][joined], values[low:high]):
                k = _position(len(inside), q)
                found.append(float(np.partition(inside, k)[k]) if len(inside) else None)
            return [(end, *found)]

        return of_window

    names = ["joined_value", "value"]
    schema = pa.schema([("device_id", pa.string()), ("window_end_ms", pa.int64()), *((c, pa.float64()) for c in names)])
    return in_spans(readings, cfg, extra=[F.col(slot).alias("slot")], copies=copies).mapInArrow(
        _over_windows(cfg, None, measure, schema), "device_id string, window_end_ms bigint, joined_value double, value double"
    )


def revised_values(n0: int, lo: int, first: float, band: list[float], revising: list[float], q: float) -> list[float]:
    """A window's percentile at the firing and after each revising reading.

    After the i-th revision the value at rank k_i of all readings so far is
    wanted. It lies in ``band``, the pre-fire values from rank ``lo`` on, merged
    with the first i revising values; these are inserted one by one into the
    sorted band.
    """
    found = [first] if n0 else []
    for n, value in enumerate(revising, n0 + 1):
        insort(band, value)
        found.append(band[_position(n, q) - lo])
    return found


def sliding_emissions(
    readings: DataFrame, cfg: JobConfig, slot: str, fired_slot: str, last_end_ms: int, copies: bool = False
) -> DataFrame:
    """Every emission of every window: device_id, window_end_ms, emission, percentile95.

    ``slot`` names the first window that a reading joins and ``fired_slot`` the first
    one that had not fired when it arrived; it revises those between them.
    """
    q = cfg.quantile
    revises = F.col(slot) < F.col(fired_slot)
    arrival = [F.unix_micros("broker_ts"), F.col("kafka_partition").cast("bigint"), F.col("kafka_offset")]
    # Only revising readings need their place in the arrival order.
    order = [F.when(revises, c).otherwise(F.lit(0).cast("bigint")).alias(f"order{i}") for i, c in enumerate(arrival)]

    def measure(columns):
        values = columns["value"]
        joins, fires = _first_ends(columns, "slot", cfg), _first_ends(columns, "fired", cfg)
        late = np.concatenate(([0], np.cumsum(columns["fired"] > 1))).tolist()

        def of_window(end, low, high):
            before, revising = values[low:high], []
            if late[high] > late[low]:
                unfired = fires[low:high] <= end
                revisions = low + np.flatnonzero(~unfired & (joins[low:high] <= end))
                before = before[unfired]
                revising = values[revisions[np.lexsort([columns[f"order{i}"][revisions] for i in (2, 1, 0)])]].tolist()
            n, r = len(before), len(revising)
            if not n:
                found = revised_values(0, 0, 0.0, [], revising, q)
            else:
                k = _position(n, q)
                lo, hi = max(k - r, 0), min(k + r, n - 1)
                ranked = np.partition(before, sorted({lo, k, hi}) if r else k)
                found = revised_values(n, lo, float(ranked[k]), np.sort(ranked[lo:hi + 1]).tolist() if r else [], revising, q)
            return [(end, i, value) for i, value in enumerate(found, 1)]

        return of_window

    schema = pa.schema([("device_id", pa.string()), ("window_end_ms", pa.int64()), ("emission", pa.int32()), ("percentile95", pa.float64())])
    spans = in_spans(readings, cfg, slot, [F.col(fired_slot).alias("fired"), *order], copies)
    return spans.mapInArrow(
        _over_windows(cfg, last_end_ms, measure, schema), "device_id string, window_end_ms bigint, emission int, percentile95 double"
    )


def sliding_batches(readings: DataFrame, cfg: JobConfig, slot: str, fired_slot: str, batch: str) -> DataFrame:
    """The batches in which each window opens and may be revised: device_id, window_end_ms, opens, batch_ms.

    ``slot`` and ``fired_slot`` are those of :func:`sliding_emissions`, and ``batch``
    names the batch in which a reading arrives. Every window has a row for the batch
    that opens it and one for each later batch with a reading that came after M had
    passed the window's end by the out-of-order bound.
    """

    def measure(columns):
        batches = columns["batch"]
        joins, fires = _first_ends(columns, "slot", cfg), _first_ends(columns, "fired", cfg)
        late = np.concatenate(([0], np.cumsum(columns["fired"] > 1))).tolist()
        in_order = batches.tolist()

        def of_window(end, low, high):
            if late[high] == late[low]:
                opens = min(in_order[low:high])
                return [(end, opens, opens)]
            joined = joins[low:high] <= end
            if not joined.any():
                return []
            inside = batches[low:high]
            opens = int(inside[joined].min())
            again = set(inside[joined & (fires[low:high] > end)].tolist())
            return [(end, opens, opens), *((end, opens, b) for b in again if b > opens)]

        return of_window

    names = ["window_end_ms", "opens", "batch_ms"]
    schema = pa.schema([("device_id", pa.string()), *((c, pa.int64()) for c in names)])
    spans = in_spans(readings, cfg, slot, [F.col(fired_slot).alias("fired"), F.col(batch).alias("batch")])
    return spans.mapInArrow(_over_windows(cfg, None, measure, schema), "device_id string, " + ", ".join(f"{c} bigint" for c in names))
