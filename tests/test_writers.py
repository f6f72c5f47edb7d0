"""The jobs' output steps: layouts, dead letters, quarantine, JSON lines, topic records."""

import datetime as dt
import glob
import json

import pyarrow.parquet as pq

from compare import normalized, spark_rows
from pulsegrid.operators import metrics
from pulsegrid.plans import backfill, ingest, lateness, serving
from pulsegrid.sources.topics import read_records_folder

COLS = ["device_id", "window_start", "window_end", "percentile95"]
CLOCK = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def files_sorted(folder, key):
    for path in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        rows = pq.read_table(path).to_pylist()
        keys = [key(r) for r in rows]
        assert keys == sorted(keys), path


def test_metric_layouts_hold_the_same_sorted_rows(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    resolved = serving.metric_upsert_resolve(spark, tables_dir)
    serving.write_metric_layouts(resolved, f"{scratch}/dev", f"{scratch}/win")
    want = normalized(spark_rows(resolved.select(*COLS)), COLS)
    by_device = spark.read.parquet(f"{scratch}/dev")
    by_window = spark.read.parquet(f"{scratch}/win")
    assert normalized(spark_rows(by_device.select(*COLS)), COLS) == want
    assert normalized(spark_rows(by_window.select(*COLS)), COLS) == want
    # newest window first within a device; device descending within a window
    files_sorted(f"{scratch}/dev", lambda r: (r["device_id"], -r["window_end"].timestamp()))
    files_sorted(
        f"{scratch}/win",
        lambda r: (-r["window_end"].timestamp(), tuple(-ord(c) for c in r["device_id"]) + (1,)),
    )


def test_run_backfill_outputs(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    paths = backfill.run_backfill(spark, tables_dir, f"{scratch}/out", clock=CLOCK)
    rows = backfill.cpu_p95_backfill(spark, tables_dir, clock=CLOCK)
    got = spark.read.parquet(paths["metrics_by_device"])
    assert normalized(spark_rows(got.select(*COLS, "last_updated")), COLS + ["last_updated"]) == normalized(
        spark_rows(rows), COLS + ["last_updated"]
    )
    letters = read_records_folder(spark, paths["dead_letters"]).collect()
    late = lateness.too_late_events(spark, tables_dir).collect()
    assert sorted((r["kafka_partition"], r["kafka_offset"]) for r in letters) == sorted(
        (r["kafka_partition"], r["kafka_offset"]) for r in late
    )
    assert all(r["record_key"] is None for r in letters)
    quarantine = spark.read.parquet(paths["quarantine"])
    statuses = {r["status"] for r in quarantine.select("status").distinct().collect()}
    assert statuses and "valid" not in statuses


def test_reconciliation_upsert(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    stored = backfill.cpu_p95_backfill(spark, tables_dir, clock=CLOCK)
    backfill.apply_reconciliation(spark, tables_dir, stored, f"{scratch}/fixed", clock=CLOCK)
    fixed = spark.read.parquet(f"{scratch}/fixed/metrics_by_device")
    fixes = {
        (r["device_id"], r["window_end"]): r["reconciled_p95"]
        for r in backfill.reconcile_late(spark, tables_dir).collect()
    }
    got = {(r["device_id"], r["window_end"]): r["percentile95"] for r in fixed.collect()}
    before = {(r["device_id"], r["window_end"]): r["percentile95"] for r in stored.collect()}
    assert set(got) == set(before) | set(fixes)
    for key, value in got.items():
        assert value == fixes.get(key, before.get(key))


def test_json_lines_and_topic_records(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    serving.write_metrics_json(spark, tables_dir, f"{scratch}/json")
    lines = [json.loads(x) for p in glob.glob(f"{scratch}/json/*.txt") for x in open(p)]
    resolved = metrics.resolve_upserts(spark.read.parquet(f"{tables_dir}/metric_log.parquet"))
    assert len(lines) == resolved.count()
    assert set(lines[0]) == {"deviceId", "windowStart", "windowEnd", "percentile95", "lastUpdated"}
    assert lines[0]["windowEnd"].endswith("Z") and len(lines[0]["windowEnd"]) == 24
    ingest.publish_events(spark, tables_dir, f"{scratch}/topic")
    published = read_records_folder(spark, f"{scratch}/topic")
    assert published.count() == ingest.encode_events_json(spark, tables_dir).count()


def test_kafka_source_rows_map_to_the_payload_shape(spark):
    # A made-up row in the shape of Spark's Kafka source (binary key and value).
    row = (b"device-1", b'{"deviceId":"device-1","timestamp":1,"cpuUsage":2}', "topic", 3, 42, CLOCK, 0)
    source = spark.createDataFrame(
        [row],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT",
    )
    from pulsegrid.sources.topics import kafka_records

    out = kafka_records(source)
    assert out.columns == ["kafka_partition", "kafka_offset", "broker_ts", "record_key", "record_value"]
    decoded = ingest.records.accepted_payloads(ingest.records.decoded_payloads(out)).collect()
    assert [(r["kafka_partition"], r["kafka_offset"], r["device_id"], r["cpu_usage"]) for r in decoded] == [
        (3, 42, "device-1", 2.0)
    ]


def test_merged_layouts_match_the_merge(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    backfill.write_merged_layouts(spark, tables_dir, f"{scratch}/merged", clock=CLOCK)
    written = spark.read.parquet(f"{scratch}/merged/metrics_by_window_end")
    merged = backfill.backfill_merge_metrics(spark, tables_dir)
    assert normalized(spark_rows(written.select(*COLS)), COLS) == normalized(spark_rows(merged.select(*COLS)), COLS)


def test_dead_letters_to_a_folder(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    lateness.write_dead_letters(spark, tables_dir, f"{scratch}/dlq")
    written = read_records_folder(spark, f"{scratch}/dlq").collect()
    expected = lateness.dead_letter_records(spark, tables_dir).collect()
    assert sorted((r["kafka_offset"], r["record_value"]) for r in written) == sorted(
        (r["kafka_offset"], r["record_value"]) for r in expected
    )
    assert all(r["record_key"] is None for r in written)
