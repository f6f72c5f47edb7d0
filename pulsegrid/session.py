"""Session helpers: the shared work folder and partition counts."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep state write below this folder. It must be
    set by whoever owns the session; a machine-local default would be lost
    with the executor that wrote it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    return path


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the checkpoint folder, else the warehouse.

    The warehouse folder (``spark.sql.warehouse.dir``) is where the session
    keeps managed tables, so on a cluster it is shared storage too.
    """
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        return f"{warehouse.rstrip('/')}/_pulsegrid_work"


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work root."""
    return f"{work_root(spark).rstrip('/')}/pulsegrid/{job}/{uuid.uuid4().hex}"


def default_segments(spark: SparkSession) -> int | None:
    """Number of range segments for ordered scans.

    With adaptive execution on this is None: the range shuffle then starts at
    the shuffle partition count and adaptive execution merges neighbouring
    ranges up to its advisory size, so segments follow the data volume.
    Without it, the shuffle partition count.
    """
    if spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        return None
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def write_clock(clock=None):
    """The processing-time stamp put on written metric rows.

    ``None`` means the wall clock at execution (``current_timestamp()``);
    tests pass a fixed timestamp so written rows are reproducible.
    """
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")
