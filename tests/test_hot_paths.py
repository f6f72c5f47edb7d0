"""The distributed paths for hot windows give the same rows as the ordinary paths.

The threshold is lowered so that many windows count as hot; results must
still equal the reference SQL.
"""

from compare import diff, duckdb_rows, normalized, spark_rows
from pulsegrid.operators import revisions
from pulsegrid.operators.lateness import arrival_lag, arrival_trace
from pulsegrid.plans import reference_sql
from pulsegrid.plans.common import final_max_ms, raw_valid, readings

SQL = reference_sql()


def traced(spark, folder):
    top = final_max_ms(raw_valid(spark, folder))
    return arrival_trace(readings(spark, folder)), top


def test_emissions_hot_path(spark, data_root):
    folder = f"{data_root}/sf0.001"
    trace, top = traced(spark, folder)
    got_df = revisions.emissions(trace, top, 5, hot_window_rows=10)
    cols = got_df.columns
    got = normalized(spark_rows(got_df), cols)
    want = normalized(duckdb_rows(folder, SQL["window_revisions"]), cols)
    assert got == want, diff(want, got)


def test_final_values_hot_path(spark, data_root):
    folder = f"{data_root}/sf0.001"
    trace, top = traced(spark, folder)
    hot = revisions.final_window_values(trace, top, 5, hot_window_rows=10)
    ordinary = revisions.final_window_values(trace, top, 5)
    cols = ["device_id", "window_end_ms", "n", "value"]
    assert normalized(spark_rows(hot.select(*cols)), cols) == normalized(
        spark_rows(ordinary.select(*cols)), cols
    )


def test_repaired_values_hot_path(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lagged = arrival_lag(raw_valid(spark, folder))
    cols = ["device_id", "window_end_ms", "joined_value", "value"]
    hot, ordinary = (
        normalized(spark_rows(revisions.repaired_window_values(lagged, 5, hot_window_rows=n, copies=True).select(*cols)), cols)
        for n in (10, 10**6)
    )
    assert ordinary and hot == ordinary
