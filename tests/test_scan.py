"""The range-segmented running aggregates against a brute-force computation."""

import numpy as np
import pandas as pd

from pulsegrid.operators.metrics import top_n
from pulsegrid.operators.scan import exclusive_running, global_rank


def frame(spark, n=4000, seed=11):
    rng = np.random.default_rng(seed)
    # a third of all rows in one group, to force it across several segments
    groups = np.where(rng.random(n) < 0.34, "hot", rng.choice(["a", "b", "c", "d"], size=n))
    order = rng.permutation(n)
    values = rng.integers(-50, 1000, size=n)
    pdf = pd.DataFrame({"g": groups, "o": order, "v": values})
    return pdf, spark.createDataFrame(pdf, "g STRING, o BIGINT, v BIGINT")


def brute(pdf, how, grouped):
    pdf = pdf.sort_values(["g", "o"] if grouped else ["o"]).copy()
    keys = pdf["g"] if grouped else pd.Series(0, index=pdf.index)
    if how == "max":
        prev = pdf.groupby(keys)["v"].transform(lambda s: s.cummax().shift(1))
    else:
        prev = pdf.groupby(keys)["v"].transform(lambda s: s.cumsum().shift(1, fill_value=0))
    return dict(zip(pdf["o"], prev))


def test_grouped_sum_and_global_max(spark):
    pdf, df = frame(spark)
    for how, groups in (("sum", ["g"]), ("max", [])):
        out = exclusive_running(df, groups, ["o"], "v", how, 7, "before", total_col="total")
        got = {r["o"]: r["before"] for r in out.collect()}
        want = brute(pdf, how, bool(groups))
        for k, v in want.items():
            if pd.isna(v):
                assert got[k] is None
            else:
                assert got[k] == v
        totals = {r["g"] if groups else 0: r["total"] for r in out.collect()}
        if groups:
            assert totals == pdf.groupby("g")["v"].sum().to_dict()


def test_global_rank_and_large_top_n(spark):
    pdf, df = frame(spark, n=500)
    ranked = {r["o"]: r["rank"] for r in global_rank(df, ["o"], 5).collect()}
    assert ranked == {o: o + 1 for o in range(500)}
    import pulsegrid.operators.metrics as m

    old = m.LOCAL_TOP_N
    try:
        m.LOCAL_TOP_N = 10
        big = top_n(df, 300, [df.v.desc(), df.o.desc()], 4).collect()
    finally:
        m.LOCAL_TOP_N = old
    small = top_n(df, 300, [df.v.desc(), df.o.desc()], 4).collect()
    assert sorted((r["rank"], r["o"]) for r in big) == sorted((r["rank"], r["o"]) for r in small)


def test_carry_across_arrow_batches(spark):
    pdf, df = frame(spark, n=3000, seed=3)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        for how, groups in (("sum", ["g"]), ("max", ["g"]), ("max", [])):
            out = exclusive_running(df, groups, ["o"], "v", how, 3, "before")
            got = {r["o"]: r["before"] for r in out.collect()}
            for k, v in brute(pdf, how, bool(groups)).items():
                assert (got[k] is None) if pd.isna(v) else got[k] == v
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_adaptive_segments(spark):
    pdf, df = frame(spark, n=5000, seed=21)
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    try:
        for how, groups in (("sum", ["g"]), ("max", [])):
            out = exclusive_running(df, groups, ["o"], "v", how, None, "before")
            got = {r["o"]: r["before"] for r in out.collect()}
            for k, v in brute(pdf, how, bool(groups)).items():
                assert (got[k] is None) if pd.isna(v) else got[k] == v
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
