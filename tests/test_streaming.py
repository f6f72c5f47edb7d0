"""Streaming jobs over several micro-batches, with restarts."""

import datetime as dt

import pyarrow.parquet as pq
from tables import at, ms, write

from compare import normalized, spark_rows
from pulsegrid.operators import metrics, records
from pulsegrid.plans import ingest
from pulsegrid.sources import tables as sources
from pulsegrid.streaming import ingest as stream_ingest
from pulsegrid.streaming import metrics as stream_metrics
from pulsegrid.streaming import percentile_job
from pulsegrid.streaming.runner import BatchTables, table_stream


def split_files(source_path, folder, name, order_by, parts):
    """Split one table into ``parts`` files in arrival order (file times increasing)."""
    import os
    import time

    table = pq.read_table(source_path).sort_by([(c, "ascending") for c in order_by])
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def test_ingest_stream_with_restart(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    src = f"{scratch}/src"
    import os

    os.makedirs(src)
    split_files(f"{tables_dir}/payload_log.parquet", src, "payload_log", ["broker_ts", "kafka_partition", "kafka_offset"], 4)
    work = f"{scratch}/work"
    # the second run resumes from the checkpoint and must add nothing
    stream_ingest.run_ingest(spark, table_stream(spark, src, "payload_log", 1), work)
    tables = stream_ingest.run_ingest(spark, table_stream(spark, src, "payload_log", 1), work)
    got = tables.read("events", stream_ingest.EVENT_SCHEMA)
    want = ingest.decode_payloads(spark, tables_dir)
    cols = want.columns
    assert normalized(spark_rows(got.select(*cols)), cols) == normalized(spark_rows(want), cols)
    bad = stream_ingest.final_quarantine(tables)
    assert bad.count() == ingest.quarantine_payloads(spark, tables_dir).count()


def test_metric_stream_matches_batch(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    import os

    src = f"{scratch}/src"
    os.makedirs(src)
    split_files(f"{tables_dir}/metric_log.parquet", src, "metric_log", ["batch_id"], 3)
    work = f"{scratch}/work"
    tables = stream_metrics.run_metric_upserts(spark, table_stream(spark, src, "metric_log", 1), work)
    got = stream_metrics.committed_layout(tables, "by_device")
    want = metrics.resolve_upserts(spark.read.parquet(f"{tables_dir}/metric_log.parquet"))
    cols = list(metrics.METRIC_COLUMNS)
    assert normalized(spark_rows(got.select(*cols)), cols) == normalized(spark_rows(want.select(*cols)), cols)
    by_window = stream_metrics.committed_layout(tables, "by_window_end")
    assert normalized(spark_rows(by_window.select(*cols)), cols) == normalized(spark_rows(want.select(*cols)), cols)
    latest = stream_metrics.run_latest_per_device(spark, table_stream(spark, src, "metric_log", 1), f"{scratch}/w2")
    last = latest.last_commit()
    got_latest = latest.read_batch("latest", stream_metrics.METRIC_SCHEMA, last["batch"])
    want_latest = metrics.latest_per_device(want)
    assert normalized(spark_rows(got_latest.select(*cols)), cols) == normalized(spark_rows(want_latest.select(*cols)), cols)


def payload_rows(events):
    rows = []
    for i, (device, when, usage) in enumerate(events):
        body = f'{{"deviceId":"{device}","timestamp":{ms(when)},"cpuUsage":{usage}}}'
        rows.append((0, i, at(2, 0) + dt.timedelta(seconds=i), device, body))
    return rows


def test_strict_job_one_reading_per_batch_with_restart(spark, scratch):
    import os
    import time

    events = [
        ("X", at(1, 0, 0), 10.0),
        ("X", at(1, 6, 0), 20.0),
        ("X", at(1, 0, 30), 90.0),
        ("X", at(1, 11, 0), 30.0),
        ("X", at(1, 0, 45), 99.0),
        ("X", at(0, 31, 0), 50.0),
    ]
    src = f"{scratch}/src"
    os.makedirs(src)
    schema = "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, record_key STRING, record_value STRING"
    rows = payload_rows(events)

    def add_file(i):
        path = f"{src}/payload_log-{i:03d}"
        spark.createDataFrame([rows[i]], schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.replace(f"{path}/{f}", f"{src}/payload_log-{i:03d}.parquet")
        stamp = time.time() - 100 + i
        os.utime(f"{src}/payload_log-{i:03d}.parquet", (stamp, stamp))

    work = f"{scratch}/work"
    for i in range(3):
        add_file(i)
    percentile_job.run_strict_job(spark, table_stream(spark, src, "payload_log", 1), work)
    for i in range(3, 6):
        add_file(i)
    tables = percentile_job.run_strict_job(spark, table_stream(spark, src, "payload_log", 1), work)
    final = {r["window_end"].strftime("%H:%M"): r["percentile95"] for r in percentile_job.final_metrics(tables).collect()}
    assert final == {"01:01": 90.0, **{f"01:0{m}": 99.0 for m in range(2, 7)}}
    letters = percentile_job.decoded_dead_letters(tables).collect()
    assert [(r["event_ms"], r["cpu_usage"]) for r in letters] == [(ms(at(0, 31)), 50.0)]


def test_dead_letter_stream_matches_batch_classes(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    import os

    src = f"{scratch}/src"
    os.makedirs(src)
    split_files(f"{tables_dir}/payload_log.parquet", src, "payload_log", ["broker_ts", "kafka_partition", "kafka_offset"], 3)
    tables = percentile_job.run_dead_letter_stream(spark, table_stream(spark, src, "payload_log", 1), f"{scratch}/w")
    got = percentile_job.decoded_dead_letters(tables)
    whole = percentile_job.dead_letter_stream(spark, tables_dir)
    cols = ["kafka_partition", "kafka_offset", "device_id", "event_ms", "cpu_usage"]
    assert normalized(spark_rows(got.select(*cols)), cols) == normalized(spark_rows(whole.select(*cols)), cols)


def test_strict_job_equals_replay_sql(spark, data_root):
    from importlib import resources

    from compare import duckdb_rows

    tables_dir = f"{data_root}/sf0.01"
    sql = (resources.files("pulsegrid.streaming") / "sql" / "stream_job_window_values.sql").read_text()
    got = percentile_job.cpu_p95_stream_job(spark, tables_dir)
    cols = ["device_id", "window_start", "window_end", "percentile95"]
    assert got.where("last_updated IS NULL").count() == 0
    want = normalized(duckdb_rows(tables_dir, sql), cols)
    assert normalized(spark_rows(got.select(*cols)), cols) == want


def test_native_watermark_single_batch_within_band(spark, data_root, scratch):
    """With the whole input in one micro-batch nothing is late to the engine,
    so each window's value must lie within the approximate rank band of all
    its decoded records (re-delivered copies included: native mode counts them)."""
    import numpy as np

    tables_dir = f"{data_root}/sf0.001"
    clock = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    tables = percentile_job.run_native_job(
        spark, table_stream(spark, tables_dir, "payload_log"), f"{scratch}/w", clock=clock
    )
    got = tables.read("metric_log", percentile_job.LOG_SCHEMA).collect()
    assert got and all(r["last_updated"] == clock.replace(tzinfo=None) for r in got)
    raw = records.decoded_payloads(sources.payload_log(spark, tables_dir))
    readings = records.accepted_payloads(raw).collect()
    by_device = {}
    for r in readings:
        by_device.setdefault(r["device_id"], []).append((r["event_ms"], r["cpu_usage"]))
    for r in got:
        end = int(r["window_end"].timestamp() * 1000)
        vals = sorted(v for t, v in by_device[r["device_id"]] if end - 1_800_000 <= t < end)
        n = len(vals)
        lo = vals[max(0, int(np.floor(0.94 * n)))]
        hi = vals[min(n - 1, int(np.ceil(0.96 * n)))]
        assert lo <= r["percentile95"] <= hi


def few_payloads(spark, folder):
    """A topic of five payloads made up for the test."""
    values = [f'{{"deviceId":"d","timestamp":{ms(at(1, m))},"cpuUsage":{m}}}' for m in range(5)]
    return write(spark, folder, "payload_log", [(0, m, at(1, m), "d", value) for m, value in enumerate(values)])


def test_native_job_deals_readings_before_it_copies_them_to_windows(spark, scratch):
    """Otherwise one large file would leave all copies to one task."""
    decoded = records.decoded_payloads(sources.payload_log(spark, few_payloads(spark, scratch)))
    plan = percentile_job.native_windows(decoded)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Expand") < plan.index("RepartitionByExpression")


def test_native_windows_are_aggregated_once_per_batch(spark, scratch, monkeypatch):
    """The check for an empty batch and the write share one computation of the windows."""
    plans, write_batch = [], BatchTables.write

    def noted(self, df, table, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_batch(self, df, table, batch_id)

    monkeypatch.setattr(BatchTables, "write", noted)
    source = table_stream(spark, few_payloads(spark, scratch), "payload_log")
    tables = percentile_job.run_native_job(spark, source, f"{scratch}/w")
    assert plans and all("InMemoryTableScan" in plan for plan in plans)
    assert tables.read("metric_log", percentile_job.LOG_SCHEMA).count() == 34


def test_strict_job_over_several_batches_equals_replay_sql(spark, data_root, scratch):
    """Cut in arrival order into micro-batches, the stream must give the same final table."""
    import os
    from importlib import resources

    from compare import duckdb_rows

    tables_dir = f"{data_root}/sf0.001"
    src = f"{scratch}/src"
    os.makedirs(src)
    split_files(
        f"{tables_dir}/payload_log.parquet",
        src,
        "payload_log",
        ["broker_ts", "kafka_partition", "kafka_offset"],
        4,
    )
    tables = percentile_job.run_strict_job(spark, table_stream(spark, src, "payload_log", 1), f"{scratch}/w")
    got = percentile_job.final_metrics(tables)
    sql = (resources.files("pulsegrid.streaming") / "sql" / "stream_job_window_values.sql").read_text()
    cols = ["device_id", "window_start", "window_end", "percentile95"]
    assert normalized(spark_rows(got.select(*cols)), cols) == normalized(duckdb_rows(tables_dir, sql), cols)
    letters = percentile_job.decoded_dead_letters(tables).count()
    assert letters == percentile_job.dead_letter_stream(spark, tables_dir).count()


def test_leaderboard_stream_over_several_batches(spark, data_root, scratch):
    import os

    from pulsegrid.plans import serving

    tables_dir = f"{data_root}/sf0.001"
    src = f"{scratch}/src"
    os.makedirs(src)
    split_files(f"{tables_dir}/metric_log.parquet", src, "metric_log", ["batch_id"], 3)
    tables = stream_metrics.run_top_devices(spark, table_stream(spark, src, "metric_log", 1), f"{scratch}/w", 5)
    last = tables.last_commit()
    got = tables.read_batch("leaderboard", stream_metrics.LEADERBOARD_SCHEMA, last["batch"])
    want = serving.top_devices_latest_window(spark, tables_dir, 5)
    cols = ["rank", "device_id", "window_end", "percentile95"]
    assert normalized(spark_rows(got.select(*cols)), cols) == normalized(spark_rows(want.select(*cols)), cols)


def test_failed_batch_is_retried_without_duplicates(spark, data_root, scratch):
    """A batch that dies after writing its outputs but before committing is
    re-run on restart; its outputs are replaced, never added twice."""
    import os

    import pytest

    from pulsegrid.streaming.runner import BatchTables

    tables_dir = f"{data_root}/sf0.001"
    src = f"{scratch}/src"
    os.makedirs(src)
    split_files(f"{tables_dir}/payload_log.parquet", src, "payload_log", ["broker_ts", "kafka_partition", "kafka_offset"], 3)
    work = f"{scratch}/work"
    original = BatchTables.commit
    calls = {"n": 0}

    def failing_commit(self, batch_id, **values):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("made-up failure before the commit of the second batch")
        return original(self, batch_id, **values)

    BatchTables.commit = failing_commit
    try:
        with pytest.raises(Exception):
            stream_ingest.run_ingest(spark, table_stream(spark, src, "payload_log", 1), work)
    finally:
        BatchTables.commit = original
    tables = stream_ingest.run_ingest(spark, table_stream(spark, src, "payload_log", 1), work)
    got = tables.read("events", stream_ingest.EVENT_SCHEMA)
    want = ingest.decode_payloads(spark, tables_dir)
    cols = want.columns
    assert got.count() == want.count()
    assert normalized(spark_rows(got.select(*cols)), cols) == normalized(spark_rows(want), cols)
