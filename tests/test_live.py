"""The live job, its figures and the change feed on small made-up streams."""

import datetime as dt
import json
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tables import UTC, at, ms, readings, write

from pulsegrid.config import DEFAULT
from pulsegrid.operators.metrics import resolve_upserts
from pulsegrid.plans import backfill, ingest, lateness, windows
from pulsegrid.sources.tables import METRIC_LOG, SCHEMAS
from pulsegrid.streaming import changes, percentile_job
from pulsegrid.streaming import metrics as metrics_stream
from pulsegrid.streaming.offsets import OFFSETS_SCHEMA, merge_intervals, record_intervals
from pulsegrid.streaming.runner import BatchTables, table_stream


def payload(device, when_ms, usage):
    return json.dumps({"deviceId": device, "timestamp": when_ms, "cpuUsage": usage})


def add_part(spark, folder, n, rows, age=0):
    """Add one part file to the topic's folder; ``age`` sets how long ago it was written."""
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.createDataFrame(rows, SCHEMAS["payload_log"]).coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        stamp = dt.datetime.now().timestamp() - age
        os.utime(f"{folder}/{name}", (stamp, stamp))


def topic_rows(events):
    """events: (offset, seconds after 02:00, device, event time, usage)."""
    return [(0, o, at(2, 0) + dt.timedelta(seconds=s), d, payload(d, ms(t), u)) for o, s, d, t, u in events]


def test_write_times_of_part_files_do_not_matter(spark, scratch):
    folder = f"{scratch}/payload_log.parquet"
    rows = topic_rows([(i, i, "a", at(1, 0) + dt.timedelta(minutes=10 * i), 5.0) for i in range(9)])
    for n, part in enumerate((rows[:3], rows[3:6], rows[6:])):
        add_part(spark, folder, n, part, age=100 * n + 100)
    assert percentile_job.dead_letter_stream(spark, scratch).count() == 0


def test_live_job_runs_stops_and_resumes(spark, scratch):
    folder, work = f"{scratch}/payload_log.parquet", f"{scratch}/work"
    spark.catalog.clearCache()
    events = [
        (0, 0, "X", at(1, 0, 0), 10.0), (1, 1, "X", at(1, 6, 0), 20.0), (2, 2, "X", at(1, 0, 30), 90.0),
        # A clock that runs an hour fast must not make the later readings late.
        (3, 3, "fast", at(3, 0, 0), 1.0),
        (4, 4, "X", at(1, 11, 0), 30.0), (5, 5, "X", at(1, 0, 45), 99.0), (6, 6, "X", at(0, 31, 0), 50.0),
    ]
    rows = topic_rows(events)
    add_part(spark, folder, 0, rows[:2])
    start = lambda: percentile_job.start_live_job(
        spark, table_stream(spark, scratch, "payload_log"), work, "200 milliseconds", ahead_limit_ms=300_000
    )
    query = start()
    query.processAllAvailable()
    add_part(spark, folder, 1, rows[2:4])
    query.processAllAvailable()
    assert query.isActive
    percentile_job.stop_between_batches(query)
    assert not query.isActive
    # The last record of the second part is delivered again.
    add_part(spark, folder, 2, rows[2:])
    query = start()
    query.processAllAvailable()
    percentile_job.stop_between_batches(query)

    tables = BatchTables(spark, work)
    final = {r.window_end.strftime("%H:%M"): r.percentile95 for r in percentile_job.final_metrics(tables).collect()}
    assert final == {"01:01": 90.0, **{f"01:0{m}": 99.0 for m in range(2, 7)}}
    assert [(r.event_ms, r.cpu_usage) for r in percentile_job.decoded_dead_letters(tables).collect()] == [(ms(at(0, 31)), 50.0)]
    quarantine = tables.read("quarantine", "kafka_offset BIGINT, reason STRING").collect()
    assert [tuple(r) for r in quarantine] == [(3, "future")]
    figures = [tuple(r)[1:5] for r in percentile_job.batch_figures(tables).orderBy("batch_id").collect()]
    # 01:01 fires in the first batch and is revised in the second; five more windows fire in the third.
    assert figures == [(2, 1, 0, 0), (1, 0, 1, 0), (3, 5, 0, 1)]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_offsets_stay_few(spark):
    rng = random.Random(1)
    offsets = [*range(70_000, 70_200), 5, *range(65_530, 65_540), 2**40]
    rng.shuffle(offsets)
    records = spark.createDataFrame([(o % 1, o) for o in offsets], "kafka_partition INT, kafka_offset BIGINT")
    found = record_intervals(records)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 5, 5), (0, 65_530, 65_539), (0, 70_000, 70_199), (0, 2**40, 2**40)]
    more = spark.createDataFrame([(0, 65_540, 69_999), (0, 4, 4), (1, 6, 6)], OFFSETS_SCHEMA)
    merged = merge_intervals(found.unionByName(more), "kafka_partition").collect()
    assert sorted(tuple(r) for r in merged) == [(0, 4, 5), (0, 65_530, 70_199), (0, 2**40, 2**40), (1, 6, 6)]


def expected_figures(events, trigger_minutes):
    """Step through the batches with all windows in memory; events: (arrival ms, device, event ms) in order."""
    length, batches, m, held, fired, rows = trigger_minutes * 60_000, {}, None, set(), set(), {}
    for event in events:
        batches.setdefault(event[0] // length * length, []).append(event)
    for start, batch in sorted(batches.items()):
        joined, dead = set(), 0
        for _, device, t in batch:
            ends = [(t // 60_000 + j) * 60_000 for j in range(1, 31)]
            alive = [(device, e) for e in ends if m is None or e + 600_000 > m]
            joined |= set(alive)
            dead += not alive
            m = t if m is None else max(m, t)
        held |= joined
        now = {w for w in held if w[1] + 300_000 <= m} - fired
        rows[start] = (len(batch), len(now), len(joined & fired), dead, sum(e + 600_000 > m for _, e in held))
        fired |= now
    return rows


@pytest.mark.parametrize("trigger_minutes", [1, 7])
def test_lag_report_equals_stepping_through_the_batches(spark, scratch, trigger_minutes):
    rng = random.Random(trigger_minutes)
    events, rows = [], []
    for i in range(150):
        arrival = ms(at(2, 0)) + i * 37_000
        late = rng.choice((0, 0, 0, 7, 20, 35, 60)) * 60_000
        events.append((arrival, rng.choice("ab"), arrival - late))
        rows.append((0, i, dt.datetime.fromtimestamp(arrival / 1000, UTC), None, payload(events[-1][1], events[-1][2], 1.0)))
    write(spark, scratch, "payload_log", rows + rows[3:9])
    got = lateness.stream_job_lag_report(spark, scratch, trigger_minutes).collect()
    assert {ms(r.batch_start.replace(tzinfo=UTC)): tuple(r)[1:] for r in got} == expected_figures(events, trigger_minutes)
    # A batch of invalid records alone still has its row.
    write(spark, scratch, "payload_log", [(0, 1, at(2, 0), None, "junk")])
    assert [tuple(r)[1:] for r in lateness.stream_job_lag_report(spark, scratch).collect()] == [(0, 0, 0, 0, 0)]


def test_lag_report_does_not_copy_readings_to_each_window(spark, scratch):
    write(spark, scratch, "payload_log", [(0, 1, at(2, 0), None, payload("a", ms(at(2, 0)), 1.0))])
    plan = lateness.stream_job_lag_report(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Generate" in line and "window_end_ms" in line and "device_id" in line]


def test_change_feed_holds_real_changes_only(spark, scratch):
    end, nan = at(1, 0), float("nan")
    start = end - dt.timedelta(minutes=30)

    def log(*writes):
        return [(b, d, start, end, v, at(2, 0)) for b, d, v in writes]

    rows = log(
        (1, "a", 5.0), (1, "a", 5.0), (1, "b", None), (1, "c", nan), (2, "a", None), (2, "c", nan), (2, "b", 1.0),
        (3, "a", 5.0), (3, "a", 6.0), (3, "b", 1.0), (4, "a", 5.0), (4, "d", None), (5, "d", None), (5, "c", 2.0),
    )
    expected = [
        (1, "a", "insert", 5.0), (1, "b", "insert", None), (1, "c", "insert", "nan"), (2, "b", "update", 1.0), (3, "a", "update", 6.0),
        (4, "a", "update", 5.0), (4, "d", "insert", None), (5, "c", "update", 2.0),
    ]
    # Cut inside batches 1 and 3; the second call resumes.
    for n, part in enumerate((rows[:2], rows[2:8], rows[8:])):
        folder = f"{scratch}/metric_log-{n}.parquet"
        spark.createDataFrame(part, METRIC_LOG).coalesce(1).write.parquet(folder)
        tables = changes.run_change_feed(spark, table_stream(spark, scratch, "metric_log"), f"{scratch}/work")
    feed = changes.complete_feed(tables)
    plain = lambda v: "nan" if v is not None and v != v else v
    assert sorted(((r.batch_id, r.device_id, r.change, plain(r.percentile95)) for r in feed.collect()), key=str) == expected
    last = {r.device_id: plain(r.percentile95) for r in feed.orderBy("batch_id").collect()}
    resolved = resolve_upserts(spark.createDataFrame(rows, METRIC_LOG)).collect()
    assert last == {r.device_id: plain(r.percentile95) for r in resolved}
    documents = spark.read.json(f"{scratch}/work/documents").collect()
    assert {(r.version, r.id) for r in documents} == {(b, f"{d}|2024-01-01T01:00:00.000Z") for b, d, *_ in expected if b < 5}


def test_audit_names_each_fault(spark, scratch):
    readings(spark, scratch, [("a", at(1, 0), float(v)) for v in range(100)] + [("a", at(1, 40), 1.0)])
    stored = {1: 95.0, 2: 93.995, 3: 96.0055, 4: 97.0, 5: 90.0, 6: None, 7: float("nan")}
    rows = [(1, "a", at(0, 30 + m), at(1, m), v, at(2, 0)) for m, v in stored.items()]
    write(spark, scratch, "metric_log", rows + [(1, "A", at(0, 31), at(1, 1), 95.0, at(2, 0))])
    found = {(r.device_id, ms(r.window_end.replace(tzinfo=UTC)) // 60_000 % 60): r for r in backfill.stored_metrics_audit(spark, scratch).collect()}
    assert {k: found["a", k].status for k in range(1, 9)} == {
        1: "agrees", 2: "agrees", 3: "agrees", 4: "differs", 5: "differs", 6: "missing", 7: "differs", 8: "missing"
    }
    assert found["A", 1].status == "unexpected" and found["A", 1].expected_p95 is None
    assert found["a", 1].expected_p95 == 95.0 and len(found) == 31


def test_no_event_time_stops_a_job(spark, scratch):
    """Microseconds, nanoseconds and the ends of the 64-bit range sent as milliseconds."""
    now = ms(at(2, 0))
    times = [now, now * 1000, now * 10**6, now * 10**6 + 3_600_000, 2**63 - 1, -(2**63), now + 1]
    arrivals = [at(2, 0) + dt.timedelta(seconds=i) for i in range(len(times))]
    write(spark, scratch, "reading_log", [(0, i, a, "d", "d", t, 1.0) for i, (a, t) in enumerate(zip(arrivals, times, strict=True))])
    write(spark, scratch, "payload_log", [(0, i, a, "d", payload("d", t, 1.0)) for i, (a, t) in enumerate(zip(arrivals, times, strict=True))])
    write(spark, scratch, "metric_log", [(1, "d", at(1, 0), at(1, 30), 1.0, at(2, 0))])
    jobs = [
        backfill.cpu_p95_backfill, backfill.window_revisions, backfill.reconcile_late, backfill.backfill_merge_metrics,
        backfill.stored_metrics_audit, ingest.partition_event_time_frontier, ingest.future_clock_readings, windows.minute_pane_sketches,
        windows.window_assignment, windows.sliding_p95_exact, windows.sliding_p95_approx, windows.window_coverage, windows.fired_windows,
        windows.latest_fired_top_devices, windows.top_devices_every_window, lateness.watermark_trace, lateness.classify_lateness,
        lateness.missed_windows, lateness.watermark_lag_by_minute, lateness.stream_job_lag_report, lateness.allowed_lateness_what_if,
        percentile_job.cpu_p95_stream_job, percentile_job.dead_letter_stream,
    ]
    for job in jobs:
        job(spark, scratch).write.format("noop").mode("overwrite").save()
    assert lateness.too_late_events(spark, scratch).count() == 2
    assert windows.sliding_p95_exact(spark, scratch).count() == 2 * DEFAULT.windows_per_event


def test_repeated_fields_are_accepted(spark, scratch):
    twice = '{"note":1,"deviceId":"a","timestamp":5,"note":{"x":2},"cpuUsage":1.5}'
    write(spark, scratch, "payload_log", [(0, 1, at(2, 0), None, twice)])
    assert [(r.device_id, r.event_ms, r.cpu_usage) for r in ingest.decode_payloads(spark, scratch).collect()] == [("a", 5, 1.5)]
    assert ingest.quarantine_payloads(spark, scratch).where(F.lit(True)).count() == 0


def test_a_batch_writes_only_the_dates_it_changes(spark, scratch):
    day = dt.timedelta(days=1)

    def writes(batch, *rows):
        return [(batch, d, end - dt.timedelta(minutes=30), end, v, at(2, 0)) for d, end, v in rows]

    parts = [
        writes(1, ("a", at(1, 0), 1.0), ("b", at(1, 0), 2.0), ("a", at(1, 0) + day, 3.0), ("a", at(1, 1) + day, 4.0)),
        writes(2, ("a", at(1, 0) + day, 5.0), ("a", at(1, 1) + day, None)),
    ]
    for n, part in enumerate(parts):
        spark.createDataFrame(part, METRIC_LOG).coalesce(1).write.parquet(f"{scratch}/metric_log-{n}.parquet")
        tables = metrics_stream.run_metric_upserts(spark, table_stream(spark, scratch, "metric_log"), f"{scratch}/work")
    for layout in ("by_device", "by_window_end"):
        folders = {b: sorted(f for f in os.listdir(f"{scratch}/work/{layout}/batch={b}") if f.startswith("window_date")) for b in (0, 1)}
        assert folders == {0: ["window_date=2024-01-01", "window_date=2024-01-02"], 1: ["window_date=2024-01-02"]}
        rows = {(r.device_id, r.window_end.day, r.window_end.minute): r.percentile95 for r in metrics_stream.committed_layout(tables, layout).collect()}
        assert rows == {("a", 1, 0): 1.0, ("b", 1, 0): 2.0, ("a", 2, 0): 5.0, ("a", 2, 1): 4.0}
    device = pq.read_table(f"{scratch}/work/by_device/batch=1/window_date=2024-01-02").to_pylist()
    assert [r["window_end"].minute for r in device] == [1, 0]
