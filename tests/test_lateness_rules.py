"""The lateness rules on hand-built arrival sequences."""

from tables import at, ms, readings

from pulsegrid.operators.lateness import arrival_lag, arrival_trace, with_lag
from pulsegrid.plans import backfill, lateness


def ladder(spark, scratch):
    # Device A twice at 01:00, then one late reading per device.
    events = [("A", at(1, 0), 1.0), ("A", at(1, 0), 1.0)]
    for i, minute in enumerate([56, 55, 54, 50, 49, 45, 21, 20]):
        events.append((f"d{i}", at(0, minute), 5.0))
    return readings(spark, scratch, events)


def test_lateness_ladder_classes(spark, scratch):
    folder = ladder(spark, scratch)
    rows = {
        r["device_id"]: r
        for r in lateness.classify_lateness(spark, folder).collect()
        if r["device_id"] != "A"
    }
    expected = {
        "d0": (4, "on_time", 30, 0),
        "d1": (5, "on_time", 30, 0),
        "d2": (6, "revising", 30, 1),
        "d3": (10, "revising", 30, 5),
        "d4": (11, "partial", 29, 5),
        "d5": (15, "partial", 25, 5),
        "d6": (39, "partial", 1, 1),
        "d7": (40, "too_late", 0, 0),
    }
    got = {
        d: (r["lag_minutes"], r["class"], r["windows_joined"], r["windows_revised"])
        for d, r in rows.items()
    }
    assert got == expected


def test_lateness_ladder_dead_letters_and_misses(spark, scratch):
    folder = ladder(spark, scratch)
    late = lateness.too_late_events(spark, folder).collect()
    assert [r["device_id"] for r in late] == ["d7"]
    missed = lateness.missed_windows(spark, folder).collect()
    assert sum(r["missed"] for r in missed) == 65
    records = lateness.dead_letter_records(spark, folder).collect()
    assert len(records) == 1 and records[0]["record_key"] is None


def test_first_reading_has_no_watermark(spark, scratch):
    folder = readings(spark, scratch, [("A", at(1, 0), 1.0), ("A", at(1, 1), 2.0)])
    trace = sorted(lateness.watermark_trace(spark, folder).collect(), key=lambda r: r["kafka_offset"])
    assert trace[0]["prior_max_ms"] is None and trace[0]["watermark_ms"] is None
    assert trace[1]["prior_max_ms"] == ms(at(1, 0))
    assert trace[1]["watermark_ms"] == ms(at(1, 0)) - 300001


def revision_sequence(spark, scratch):
    events = [
        ("X", at(1, 0, 0), 10.0),
        ("X", at(1, 6, 0), 20.0),
        ("X", at(1, 0, 30), 90.0),
        ("X", at(1, 11, 0), 30.0),
        ("X", at(1, 0, 45), 99.0),
        ("X", at(0, 31, 0), 50.0),
    ]
    return readings(spark, scratch, events)


def test_revision_sequence_emissions(spark, scratch):
    folder = revision_sequence(spark, scratch)
    got = {
        (r["window_end"].strftime("%H:%M"), r["emission"]): r["percentile95"]
        for r in backfill.window_revisions(spark, folder).collect()
    }
    expected = {("01:01", 1): 10.0, ("01:01", 2): 90.0}
    for minute in range(2, 7):
        expected[(f"01:0{minute}", 1)] = 90.0
        expected[(f"01:0{minute}", 2)] = 99.0
    assert got == expected


def test_revision_sequence_final_table(spark, scratch):
    folder = revision_sequence(spark, scratch)
    final = {
        r["window_end"].strftime("%H:%M"): r["percentile95"]
        for r in backfill.cpu_p95_backfill(spark, folder).collect()
    }
    assert final == {"01:01": 90.0, **{f"01:0{m}": 99.0 for m in range(2, 7)}}
    late = lateness.too_late_events(spark, folder).collect()
    assert [(r["event_ms"], r["cpu_usage"]) for r in late] == [(ms(at(0, 31)), 50.0)]


def test_what_if_reproduces_classes(spark, scratch):
    folder = ladder(spark, scratch)
    rows = {r["allowed_lateness_min"]: r for r in lateness.allowed_lateness_what_if(spark, folder).collect()}
    assert (rows[5]["partial"], rows[5]["too_late"], rows[5]["missed_pairs"]) == (3, 1, 65)
    assert rows[60]["partial"] == 0 and rows[60]["too_late"] == 0


def test_many_revisions_of_one_window(spark, scratch):
    """Thousands of late readings revise the same window, and each shows in its percentile."""
    import random
    from bisect import insort

    rng = random.Random(2)
    first = [("X", at(1, 0, 0), rng.random()) for _ in range(500)]
    late = [("X", at(1, 0, 0), rng.random()) for _ in range(8000)]
    folder = readings(spark, scratch, [*first, ("Y", at(1, 6, 0), 1.0), *late])
    found = {
        r["emission"]: r["percentile95"]
        for r in backfill.window_revisions(spark, folder).where("device_id = 'X'").collect()
        if r["window_end"].minute == 1
    }
    values, expected = sorted(v for _, _, v in first), {}
    for emission, value in enumerate([None, *(v for _, _, v in late)], 1):
        if value is not None:
            insort(values, value)
        expected[emission] = values[min(int(0.95 * len(values)), len(values) - 1)]
    assert found == expected


def test_lag_is_that_of_the_arrival_trace(spark):
    """Also where records arrive at the same time, jump ahead, or are there twice."""
    import datetime as dt
    import random

    rng = random.Random(5)
    rows = [
        (p, i, at(1, 0) + dt.timedelta(milliseconds=250 * rng.randrange(1600)), rng.randrange(-90, 60 + i // 4) * 20_000)
        for i in range(400) for p in (0, 1)
    ]
    df = spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, event_ms BIGINT")
    columns = ["kafka_partition", "kafka_offset", "lag_minutes"]
    want = {tuple(r) for r in with_lag(arrival_trace(df)).select(*columns).collect()}
    got = [tuple(r) for r in arrival_lag(df.unionAll(df.limit(300))).select(*columns).collect()]
    assert len(got) == len(rows) + 300
    assert set(got) == want
