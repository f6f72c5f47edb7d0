"""Decoding of JSON payloads and validation of archived readings."""

import json

from tables import at, write

from pulsegrid.operators.records import accepted_payloads, decoded_payloads
from pulsegrid.plans import ingest

# Payloads made up for the test: valid shapes, odd shapes and broken records.
CASES = [
    ('{"deviceId":"a","timestamp":1,"cpuUsage":2}', None, ("a", 1, 2.0)),
    ('{"deviceId":"a","timestamp":1,"cpuUsage":2.5,"x":1}', None, ("a", 1, 2.5)),
    ('{"deviceId":"a","timestamp":"1","cpuUsage":"2.5"}', None, ("a", 1, 2.5)),
    ('{"cpuUsage": 7, "timestamp": -5, "deviceId": "b"}', None, ("b", -5, 7.0)),
    ('{\n  "deviceId" : "\\u0064evice-5",\n  "timestamp" : 10,\n  "cpuUsage" : 1e2\n}', None, ("device-5", 10, 100.0)),
    ('{"deviceId":" Device-7 ","timestamp":3,"cpuUsage":-1.0}', None, (" Device-7 ", 3, -1.0)),
    ('{"deviceId":"a","timestamp":1}', "usage", None),
    ('{"deviceId":"a","timestamp":1,"cpuUsage":null}', "usage", None),
    ('{"deviceId":"a","timestamp":1,"cpuUsage":"NaN"}', "usage", None),
    ('{"deviceId":"a","timestamp":1,"cpuUsage":"n/a"}', "usage", None),
    ('{"deviceId":"a","timestamp":1.5,"cpuUsage":1}', "timestamp", None),
    ('{"deviceId":"a","timestamp":"12x","cpuUsage":1}', "timestamp", None),
    ('{"deviceId":"a","timestamp":99999999999999999999,"cpuUsage":1}', "timestamp", None),
    ('{"deviceId":"a","cpuUsage":1}', "timestamp", None),
    ('{"deviceId":5,"timestamp":1,"cpuUsage":1}', "device", None),
    ('{"deviceId":null,"timestamp":1,"cpuUsage":1}', "device", None),
    ('{"timestamp":1,"cpuUsage":1}', "device", None),
    ('{"deviceId":"a","tim', "malformed", None),
    ("", "malformed", None),
    ("null", "malformed", None),
    ('[{"deviceId":"a","timestamp":1,"cpuUsage":1}]', "malformed", None),
    (None, "malformed", None),
]


def payload_table(spark, folder, values):
    rows = [(i % 3, i, at(3, 0, i % 60), None, v) for i, v in enumerate(values)]
    rows.append(rows[0])  # a re-delivered copy of the first record
    return write(spark, folder, "payload_log", rows)


def test_decode_and_quarantine_split(spark, scratch):
    folder = payload_table(spark, scratch, [c[0] for c in CASES])
    good = {r["kafka_offset"]: r for r in ingest.decode_payloads(spark, folder).collect()}
    bad = {r["kafka_offset"]: r for r in ingest.quarantine_payloads(spark, folder).collect()}
    assert not set(good) & set(bad)
    assert len(good) + len(bad) == len(CASES)
    for i, (value, reason, decoded) in enumerate(CASES):
        if reason is None:
            row = good[i]
            assert (row["device_id"], row["event_ms"], row["cpu_usage"]) == decoded, value
            assert row["event_time"].timestamp() * 1000 == decoded[1] or decoded[1] < 0
        else:
            assert bad[i]["reason"] == reason, value
            assert bad[i]["record_value"] == value


def test_encode_round_trip(spark, scratch):
    rows = [
        (0, 0, at(3, 0), "k", "device-1", 1704070800000, 12.5),
        (0, 1, at(3, 0), "k", "DÉVICE‐2 ", -5, 1e-7),
        (0, 2, at(3, 0), "k", 'quote"and\\slash', 0, 560.21),
        (0, 3, at(3, 0), "k", None, 1, 1.0),
        (0, 4, at(3, 0), "k", "x", 1, float("nan")),
    ]
    folder = write(spark, scratch, "reading_log", rows)
    encoded = ingest.encode_events_json(spark, folder).orderBy("kafka_offset").collect()
    assert [r["kafka_offset"] for r in encoded] == [0, 1, 2]
    for r, src in zip(encoded, rows):
        body = json.loads(r["record_value"])
        assert list(body) == ["deviceId", "timestamp", "cpuUsage"]
        assert (body["deviceId"], body["timestamp"], body["cpuUsage"]) == src[4:]
        assert r["record_key"] == src[4]
    # and the decoder reads them back exactly
    back = write(
        spark,
        scratch,
        "payload_log",
        [(0, r["kafka_offset"], at(3, 0), r["record_key"], r["record_value"]) for r in encoded],
    )
    decoded = ingest.decode_payloads(spark, back).orderBy("kafka_offset").collect()
    assert [(d["device_id"], d["event_ms"], d["cpu_usage"]) for d in decoded] == [s[4:] for s in rows[:3]]


def test_validate_statuses(spark, scratch):
    rows = [
        (0, 0, at(3, 0), "a", "a", 1, 1.0),
        (0, 1, at(3, 0), "a", None, 1, 1.0),
        (0, 2, at(3, 0), "a", "a", None, 1.0),
        (0, 3, at(3, 0), "a", "a", 1, None),
        (0, 4, at(3, 0), "a", "a", 1, float("nan")),
        (0, 5, at(3, 0), "a", "a", 1, float("inf")),
        (0, 6, at(3, 0), "a", "a", 1772410, -1.0),
        (0, 6, at(3, 0), "a", "a", 1772410, -1.0),
    ]
    folder = write(spark, scratch, "reading_log", rows)
    got = {r["kafka_offset"]: r["status"] for r in ingest.validate_readings(spark, folder).collect()}
    assert got == {0: "valid", 1: "device", 2: "time", 3: "usage", 4: "usage", 5: "usage", 6: "valid"}


def test_filter_on_decoded_fields_parses_each_payload_once(spark):
    payloads = spark.range(1).selectExpr(
        "0 AS kafka_partition", "id AS kafka_offset", "current_timestamp() AS broker_ts", "'k' AS record_key", "string(id) AS record_value"
    )
    plan = accepted_payloads(decoded_payloads(payloads))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1
