"""The command line runs one job into a new folder."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run(
        [sys.executable, "-m", "pulsegrid", *args], capture_output=True, text=True, env=env, timeout=600
    )


def test_usage_without_arguments():
    done = run()
    assert done.returncode == 2 and "metric_upsert_resolve" in done.stdout


def test_runs_a_job(data_root, scratch, spark):
    out = f"{scratch}/resolved"
    done = run("metric_upsert_resolve", f"{data_root}/sf0.001", out)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).count() == spark.read.parquet(
        f"{data_root}/sf0.001/metric_log.parquet"
    ).select("device_id", "window_end").distinct().count()
    again = run("metric_upsert_resolve", f"{data_root}/sf0.001", out)
    assert again.returncode != 0  # an existing folder is never overwritten
