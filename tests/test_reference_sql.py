"""Each job equals its DuckDB reference SQL on the shared tables."""

import pytest

from compare import diff, duckdb_rows, normalized, spark_rows
from pulsegrid.plans import reference_sql
from pulsegrid.plans.registry import BATCH_JOBS
from pulsegrid.streaming import registry as stream_registry

SQL = reference_sql()
JOBS = {**BATCH_JOBS, **stream_registry.STREAM_JOBS}
# Jobs whose output is large enough that the smallest tables suffice.
SMALL = {"window_assignment", "window_revisions"}


def check(spark, tables_dir, name):
    job = JOBS[name]
    got_df = job(spark, tables_dir)
    cols = got_df.columns
    got = normalized(spark_rows(got_df), cols)
    want = normalized(duckdb_rows(tables_dir, SQL[name]), cols)
    assert got == want, diff(want, got)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name):
    scale = "sf0.001" if name in SMALL else "sf0.01"
    check(spark, f"{data_root}/{scale}", name)


ODD = [
    "decode_payloads",
    "quarantine_payloads",
    "validate_readings",
    "dedupe_dead_letters",
    "classify_lateness",
    "metric_upsert_resolve",
    "latest_per_device",
    "top_devices_latest_window",
    "api_request_answers",
    "sliding_p95_exact",
    "backfill_merge_metrics",
    "window_revisions",
    "reconcile_late",
    "missed_windows",
    "allowed_lateness_what_if",
    "dead_letter_affected_metrics",
    "api_error_rate",
    "retry_duplicates",
    "device_silence_gaps",
    "key_payload_mismatch",
    "devices_absent_latest_window",
]
