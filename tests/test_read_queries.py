"""The metric table's read queries on a hand-built revision log."""

import datetime as dt

import pytest
from tables import at, write

from pulsegrid.plans import serving

ROWS = [
    ("device-1", (10, 0), 99.0),
    ("device-3", (10, 0), 80.0),
    ("device-1", (10, 1), 50.0),
    ("device-2", (10, 1), 10.0),
    ("device-9", (10, 1), 70.0),
    ("device-10", (10, 1), 70.0),
]


def log(spark, folder, extra=()):
    rows = []
    for batch, (device, (hh, mm), p95) in enumerate([*ROWS, *extra]):
        end = at(hh, mm)
        rows.append((batch, device, end - dt.timedelta(minutes=30), end, p95, at(12, 0)))
    return write(spark, folder, "metric_log", rows)


def top(spark, folder, n):
    return [r["device_id"] for r in serving.top_devices_latest_window(spark, folder, n).orderBy("rank").collect()]


def test_top_n_ties_and_absent_devices(spark, scratch):
    folder = log(spark, scratch)
    assert top(spark, folder, 2) == ["device-9", "device-10"]
    assert top(spark, folder, 10) == ["device-9", "device-10", "device-1", "device-2"]
    assert top(spark, folder, 0) == []
    with pytest.raises(ValueError):
        serving.top_devices_latest_window(spark, folder, -1)


def test_latest_for_device(spark, scratch):
    folder = log(spark, scratch)
    one = serving.device_latest_metric(spark, folder, "device-1").collect()
    assert [(r["window_end"], r["percentile95"]) for r in one] == [(at(10, 1).replace(tzinfo=None), 50.0)]
    three = serving.device_latest_metric(spark, folder, "device-3").collect()
    assert three[0]["percentile95"] == 80.0
    assert serving.device_latest_metric(spark, folder, "device-404").collect() == []


def test_upsert_then_null_never_overwrites(spark, scratch):
    folder = log(spark, scratch, extra=[("device-1", (10, 1), 95.0), ("device-1", (10, 1), None)])
    assert top(spark, folder, 1) == ["device-1"]
    resolved = serving.metric_upsert_resolve(spark, folder).collect()
    assert len(resolved) == 6
    row = [r for r in resolved if r["device_id"] == "device-1" and r["window_end"].minute == 1][0]
    assert row["percentile95"] == 95.0


def test_empty_table(spark, scratch):
    folder = write(spark, scratch, "metric_log", [])
    assert serving.latest_window_end(spark, folder).collect() == []
    assert serving.top_devices_latest_window(spark, folder, 5).collect() == []


def test_history_recency_and_range(spark, scratch):
    folder = log(spark, scratch)
    rows = serving.device_history(spark, folder, "device-1").orderBy("recency").collect()
    assert [(r["recency"], r["window_end"].minute) for r in rows] == [(1, 1), (2, 0)]
    ranged = serving.device_history(spark, folder, "device-1", from_end=at(10, 1)).collect()
    assert [r["window_end"].minute for r in ranged] == [1]


def test_absent_devices(spark, scratch):
    folder = log(spark, scratch)
    rows = serving.devices_absent_latest_window(spark, folder).collect()
    assert [(r["device_id"], r["percentile95"]) for r in rows] == [("device-3", 80.0)]
