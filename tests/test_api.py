"""Answering logged API requests."""

import datetime as dt

from tables import at, write

from pulsegrid.plans import serving

METRICS = [
    (1, "device-1", at(9, 31), at(10, 1), 50.0, at(10, 7)),
    (1, "device-9", at(9, 31), at(10, 1), 70.0, at(10, 7)),
    (1, "device-10", at(9, 31), at(10, 1), 70.0, at(10, 7)),
    (1, "device 5", at(9, 30), at(10, 0), 20.0, at(10, 6)),
]
# Request paths made up for the test.
REQUESTS = [
    (1, "GET", "/metrics/devices/device-1"),
    (2, "HEAD", "/metrics/devices/device-1?x=1"),
    (3, "POST", "/metrics/devices/device-1"),
    (4, "GET", "/metrics/devices/device-404"),
    (5, "GET", "/metrics/devices/device-1/"),
    (6, "GET", "/METRICS/top/1"),
    (7, "GET", "/metrics/top/2"),
    (8, "GET", "/metrics/top/0"),
    (9, "GET", "/metrics/top/-1"),
    (10, "GET", "/metrics/top/ten"),
    (11, "GET", "/metrics/top/99999999999"),
    (12, "GET", "/metrics/top/2147483647"),
    (13, "GET", "/metrics/devices/device%205"),
    (14, "POST", "/metrics/top/3"),
    (15, "GET", "/metrics/top/0002"),
]


def setup(spark, folder):
    write(spark, folder, "metric_log", METRICS)
    rows = [(rid, at(11, 0) + dt.timedelta(minutes=rid), m, p, "10.0.0.1") for rid, m, p in REQUESTS]
    rows.append(rows[0])  # a line logged twice
    write(spark, folder, "api_requests", rows)
    return folder


def test_answers(spark, scratch):
    folder = setup(spark, scratch)
    rows = serving.api_request_answers(spark, folder).collect()
    by = {}
    for r in rows:
        by.setdefault(r["request_id"], []).append(r)
    status = {k: {r["status"] for r in v} for k, v in by.items()}
    assert status == {
        1: {200}, 2: {200}, 3: {405}, 4: {404}, 5: {404}, 6: {404}, 7: {200}, 8: {200},
        9: {404}, 10: {404}, 11: {400}, 12: {200}, 13: {200}, 14: {405}, 15: {200},
    }
    assert [(r["rank"], r["device_id"]) for r in by[1]] == [(1, "device-1")]
    assert sorted((r["rank"], r["device_id"]) for r in by[7]) == [(1, "device-9"), (2, "device-10")]
    assert [(r["rank"], r["device_id"]) for r in by[8]] == [(None, None)]
    assert len(by[12]) == 3
    assert [r["device_id"] for r in by[13]] == ["device 5"]
    assert len(by[15]) == 2


def test_error_rate(spark, scratch):
    folder = setup(spark, scratch)
    rows = serving.api_error_rate(spark, folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["requests"], r["not_found"], r["other_errors"]) == (15, 5, 3)
    assert abs(r["error_share"] - 8 / 15) < 1e-12
