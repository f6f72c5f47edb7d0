"""Sliding windows are computed without copying the readings to each of their windows."""

import numpy as np
import pyarrow as pa
import pytest
from tables import at, readings, write

from pulsegrid.config import JobConfig
from pulsegrid.operators import sliding
from pulsegrid.plans import backfill, windows

QUERIES = {
    "sliding_quantile": windows.sliding_quantile,
    "top_devices_every_window": windows.top_devices_every_window,
    "fired_windows": windows.fired_windows,
    "sliding_p95_exact": windows.sliding_p95_exact,
    "cpu_p95_backfill": backfill.cpu_p95_backfill,
    "backfill_merge_metrics": backfill.backfill_merge_metrics,
    "reconcile_late": backfill.reconcile_late,
    "stored_metrics_audit": backfill.stored_metrics_audit,
    "window_revisions": backfill.window_revisions,
    "sliding_p95_approx": windows.sliding_p95_approx,
}


@pytest.mark.parametrize("name", QUERIES)
def test_readings_are_not_copied_to_each_window(spark, scratch, name):
    folder = readings(spark, scratch, [("d", at(1, m), m) for m in (0, 7, 14, 50, 1)])
    write(spark, folder, "metric_log", [])
    result = QUERIES[name](spark, folder)
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Generate" in line and "window_end_ms" in line]
    assert result.count() > 0


@pytest.mark.parametrize("name", ["reconcile_late", "cpu_p95_backfill", "backfill_merge_metrics", "stored_metrics_audit", "top_devices_every_window", "window_revisions", "fired_windows", "sliding_p95_exact", "sliding_quantile"])
def test_copies_of_records_are_dropped_without_a_shuffle(spark, scratch, name):
    folder = readings(spark, scratch, [("d", at(1, m), m) for m in (0, 7, 14, 50, 1)])
    write(spark, folder, "metric_log", [])
    plan = QUERIES[name](spark, folder)._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert keys
    assert not [k for k in keys if "kafka_offset" in k]


@pytest.mark.parametrize(("size", "slide"), [(30, 1), (7, 3), (2, 5), (5, 5)])
def test_windows_of_readings_that_arrive_in_pieces(monkeypatch, size, slide):
    monkeypatch.setattr(sliding, "ROWS_AT_ONCE", 5)
    cfg = JobConfig(window_minutes=size, slide_minutes=slide)
    minute, span = 60_000, sliding.span_length_ms(cfg)
    times = np.sort(np.random.default_rng(3).integers(-200 * minute, 200 * minute, 400))
    step, length = slide * minute, size * minute
    rows, want = set(), {}
    for i, t in enumerate(times.tolist()):
        for device in ("a", "b") if i % 2 else ("a",):
            for end in range(t // step * step + step, t + length + 1, step):
                rows.add((device, end // span * span, t, i))
                want[device, end] = want.get((device, end), 0) + 1
    columns = [list(c) for c in zip(*sorted(rows), strict=True)][:3]
    table = pa.table(dict(zip(("device_id", "span_ms", "event_ms"), columns, strict=True)))
    schema = pa.schema([("device_id", pa.string()), ("window_end_ms", pa.int64()), ("n", pa.int64())])
    task = sliding._over_windows(cfg, None, lambda _: lambda end, low, high: [(end, high - low)], schema)
    got = [tuple(r.values()) for batch in task(iter(table.to_batches(max_chunksize=3))) for r in batch.to_pylist()]
    assert len(got) == len(set(got))
    assert {(device, end): n for device, end, n in got} == want
