"""Odd input that once stopped a job or lost records; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsegrid.functions.encode import iso_utc_millis
from pulsegrid.operators.lateness import arrival_trace
from pulsegrid.operators.records import accepted_payloads, decoded_payloads, rejected_payloads
from pulsegrid.streaming.ingest import EVENT_SCHEMA, run_ingest
from pulsegrid.streaming.runner import BatchTables, table_stream

PAYLOAD = '{"deviceId":"a","timestamp":%s,"cpuUsage":1.5}'
LOG = "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, record_key STRING, record_value STRING"


def _log(spark, rows):
    start = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(0, o, start + dt.timedelta(hours=h), "a", v) for o, h, v in rows], LOG)


def test_each_payload_is_accepted_or_rejected(spark):
    good = PAYLOAD % 1000
    values = [
        good, f" \n{good}\n", PAYLOAD % (2**63 - 1), PAYLOAD % 1_772_450_000_000_000_000,
        good + " junk", good + good, f"{good},{good}", f'{good},"end-of-record"', PAYLOAD % '"12\\n"', f"[{good}]", None,
    ]
    decoded = decoded_payloads(_log(spark, [(i, 0, v) for i, v in enumerate(values)]))
    accepted = {r.kafka_offset: r for r in accepted_payloads(decoded).withColumn("event_time", F.col("event_time").cast("string")).collect()}
    rejected = {r.kafka_offset: r.reason for r in rejected_payloads(decoded).collect()}
    assert set(accepted) == {0, 1, 2, 3}
    assert accepted[2].event_ms == 2**63 - 1 and accepted[2].event_time is None
    assert rejected == {4: "malformed", 5: "malformed", 6: "malformed", 7: "malformed", 8: "timestamp", 9: "malformed", 10: "malformed"}


def test_trace_is_exact_for_any_64_bit_time(spark):
    start = dt.datetime(2026, 3, 2, 23, 59, 58, tzinfo=dt.timezone.utc)
    times = [5, 2**60 + 1, 7, 2**60 + 3, 1, 2]
    rows = [(0, i, start + dt.timedelta(milliseconds=700 * i), t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, event_ms BIGINT")
    found = {r.kafka_offset: r.prior_max_ms for r in arrival_trace(df).collect()}
    assert found == {i: max(times[:i], default=None) for i in range(len(times))}


def test_stream_keeps_records_far_behind_and_reads_folders(spark, tmp_path):
    good = PAYLOAD % 1000
    _log(spark, [(1, 5, good), (2, 5, good), (2, 5, good)]).write.parquet(str(tmp_path / "payload_log.parquet"))
    work = str(tmp_path / "work")
    source = lambda: table_stream(spark, str(tmp_path), "payload_log", 10)
    run_ingest(spark, source(), work)
    # Three hours behind the newest record, and one delivered again.
    _log(spark, [(0, 2, good), (1, 5, good)]).write.mode("append").parquet(str(tmp_path / "payload_log.parquet"))
    tables = run_ingest(spark, source(), work)
    assert sorted(r.kafka_offset for r in tables.read("events", EVENT_SCHEMA).collect()) == [0, 1, 2]


def test_unreadable_commit_marker_stops_the_batch(spark, tmp_path):
    tables = BatchTables(spark, str(tmp_path))
    assert tables.last_commit() is None
    tables.commit(0, max_ms=5)
    assert tables.last_commit()["max_ms"] == 5
    (tmp_path / "_commits" / "batch=1").mkdir()
    (tmp_path / "_commits" / "batch=1" / "part-0.parquet").write_text("not a parquet file")
    with pytest.raises(Exception, match="part-0"):
        tables.last_commit()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_utc_text_ignores_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        stamp = F.timestamp_millis(F.lit(1_772_937_000_007))
        assert spark.range(1).select(iso_utc_millis(stamp)).first()[0] == "2026-03-08T02:30:00.007Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
