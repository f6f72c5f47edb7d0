"""Run one named batch job and write its rows as Parquet.

    python -m pulsegrid JOB TABLES_DIR OUT_DIR

TABLES_DIR holds the tables as <name>.parquet; the job's rows are written to
OUT_DIR, which must not exist yet. Set spark.checkpoint.dir (for example with spark-submit --conf) to a
folder every executor can reach.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from pulsegrid.plans.registry import BATCH_JOBS
from pulsegrid.streaming.registry import STREAM_JOBS


def main(argv: list[str]) -> int:
    jobs = {**BATCH_JOBS, **STREAM_JOBS}
    if len(argv) != 3 or argv[0] not in jobs:
        print(__doc__)
        print("jobs: " + ", ".join(sorted(jobs)))
        return 2
    name, tables_dir, out_dir = argv
    spark = SparkSession.builder.appName(f"pulsegrid-{name}").getOrCreate()
    jobs[name](spark, tables_dir).write.mode("errorifexists").parquet(out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
