"""Window assignment and the percentile rules."""

import numpy as np
from tables import write

from pulsegrid.config import JobConfig
from pulsegrid.operators import percentiles
from pulsegrid.plans import windows


def reading_rows(values_by_time):
    return [
        (0, i, None, "d", "d", t, float(v)) for i, (t, v) in enumerate(values_by_time)
    ]


def test_window_boundaries(spark, scratch):
    times = [0, 59_999, 60_000, -1, 12_385_439_653]
    rows = [(0, i, None, "d", "d", t, 1.0) for i, t in enumerate(times)]
    rows.append((0, 99, None, "d", "d", None, 1.0))
    folder = write(spark, scratch, "reading_log", rows)
    got = {}
    for r in windows.window_assignment(spark, folder).collect():
        ends = got.setdefault(r["kafka_offset"], [])
        ends.append(int(r["window_end"].timestamp() * 1000))
        assert (r["window_end"] - r["window_start"]).total_seconds() == 1800
    expected = {
        0: (60_000, 1_800_000),
        1: (60_000, 1_800_000),
        2: (120_000, 1_860_000),
        3: (0, 1_740_000),
        4: (12_385_440_000, 12_387_180_000),
    }
    assert set(got) == set(expected)
    for k, (first, last) in expected.items():
        assert len(got[k]) == 30 and min(got[k]) == first and max(got[k]) == last


def exact_rule(values, q=0.95):
    s = sorted(values)
    return s[min(int(np.floor(q * len(s))), len(s) - 1)]


def test_exact_rule_values(spark, scratch):
    # one window per n: readings 1..n in the first minute of hour n
    rows = []
    for n in (1, 2, 10, 20, 21, 40, 100):
        base = n * 3_600_000
        rows += [(base + i, i) for i in range(1, n + 1)]
    folder = write(spark, scratch, "reading_log", reading_rows(rows))
    got = {
        int(r["window_end"].timestamp() * 1000) // 3_600_000: r["percentile95"]
        for r in windows.sliding_p95_exact(spark, folder).collect()
        if int(r["window_end"].timestamp() * 1000) % 3_600_000 == 60_000
    }
    assert got == {1: 1, 2: 2, 10: 10, 20: 20, 21: 20, 40: 39, 100: 96}


def test_hot_windows_take_the_distributed_path(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 50, size=3000).astype(float)
    times = rng.integers(0, 10 * 60_000, size=3000)
    df = spark.createDataFrame(
        [("d" if i % 3 else "e", int(t), float(v)) for i, (t, v) in enumerate(zip(times, values))],
        "device_id STRING, event_ms BIGINT, cpu_usage DOUBLE",
    )
    normal = percentiles.sliding_exact(df, 8).select("device_id", "window_end_ms", "value").collect()
    hot = percentiles.sliding_exact(df, 8, hot_window_rows=100).select("device_id", "window_end_ms", "value").collect()
    assert sorted(map(tuple, normal)) == sorted(map(tuple, hot))
    for r in normal:
        end = r["window_end_ms"]
        vals = [v for i, (t, v) in enumerate(zip(times, values))
                if ("d" if i % 3 else "e") == r["device_id"] and end - 1_800_000 <= t < end]
        assert r["value"] == exact_rule(vals)


def test_tumbling_quantile(spark, scratch):
    rows = [(i * 1000, i) for i in range(0, 600)]
    folder = write(spark, scratch, "reading_log", reading_rows(rows))
    got = windows.sliding_quantile(spark, folder, size_minutes=5, slide_minutes=5, q=0.5).collect()
    assert len(got) == 2
    by_end = {int(r["window_end"].timestamp()): r["value"] for r in got}
    assert by_end == {300: exact_rule(range(0, 300), 0.5), 600: exact_rule(range(300, 600), 0.5)}


def test_uneven_size_and_slide(spark, scratch):
    rows = [(i * 7000, i % 13) for i in range(0, 400)]
    folder = write(spark, scratch, "reading_log", reading_rows(rows))
    got = windows.sliding_quantile(spark, folder, size_minutes=7, slide_minutes=3, q=0.9).collect()
    for r in got:
        end = int(r["window_end"].timestamp() * 1000)
        assert end % 180_000 == 0
        vals = [v for t, v in rows if end - 420_000 <= t < end]
        assert vals and r["value"] == exact_rule(vals, 0.9)
    ends = {int(r["window_end"].timestamp() * 1000) for r in got}
    expected = {e for t, _ in rows for e in range((t // 180_000 + 1) * 180_000, t + 420_001, 180_000)}
    assert ends == expected


def rank_band(values, q=0.95, slack=0.01):
    s = sorted(values)
    n = len(s)
    lo = s[max(0, int(np.floor((q - slack) * n)))]
    hi = s[min(n - 1, int(np.ceil((q + slack) * n)))]
    return lo, hi


def test_approx_within_rank_band(spark):
    rng = np.random.default_rng(3)
    n = 20_000
    times = rng.integers(0, 40 * 60_000, size=n)
    values = np.round(rng.gamma(2.0, 20.0, size=n), 3)
    df = spark.createDataFrame(
        [("d", int(t), float(v)) for t, v in zip(times, values)],
        "device_id STRING, event_ms BIGINT, cpu_usage DOUBLE",
    )
    rows = percentiles.sliding_approx(df).collect()
    assert rows
    for r in rows:
        end = r["window_end_ms"]
        vals = values[(times >= end - 1_800_000) & (times < end)]
        lo, hi = rank_band(vals)
        assert lo <= r["value"] <= hi
        assert r["n"] == len(vals)


def test_pane_sketches_merge_within_band(spark):
    rng = np.random.default_rng(5)
    n = 30_000
    times = rng.integers(0, 20 * 60_000, size=n)
    values = rng.normal(50, 15, size=n)
    df = spark.createDataFrame(
        [("d", int(t), float(v)) for t, v in zip(times, values)],
        "device_id STRING, event_ms BIGINT, cpu_usage DOUBLE",
    )
    panes = percentiles.pane_sketches(df, JobConfig())
    merged = panes.agg(percentiles.F.expr("kll_merge_agg_double(sketch)").alias("s"))
    for q in (0.0, 0.1, 0.5, 0.95, 1.0):
        got = merged.select(percentiles.F.expr(f"kll_sketch_get_quantile_double(s, {q})")).first()[0]
        lo, hi = rank_band(values, q)
        assert lo <= got <= hi


def test_hot_test_on_a_superset_stays_exact(spark):
    rng = np.random.default_rng(9)
    rows = [("d", int(t), float(v)) for t, v in zip(rng.integers(0, 600_000, 2000), rng.integers(0, 9, 2000))]
    df = spark.createDataFrame(rows, "device_id STRING, event_ms BIGINT, cpu_usage DOUBLE")
    superset = df.unionByName(df.limit(500))
    plain = percentiles.sliding_exact(df, 8).select("device_id", "window_end_ms", "value").collect()
    bounded = percentiles.sliding_exact(df, 8, hot_window_rows=900, bound=superset)
    assert sorted(map(tuple, plain)) == sorted(map(tuple, bounded.select("device_id", "window_end_ms", "value").collect()))
