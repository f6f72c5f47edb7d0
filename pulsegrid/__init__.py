"""pulsegrid: device CPU telemetry analytics on Spark.

The library computes per-device percentiles of CPU usage over sliding
event-time windows, applies the streaming job's lateness rules (watermark,
allowed lateness, dead letters) to live streams and to archive replays, keeps
an upserted metric table in two layouts, and answers the lookups of the
metrics API.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming:

* ``pulsegrid.sources``    -- table readers and topic/folder sinks
* ``pulsegrid.functions``  -- column expressions (JSON decoding, windows, ranks)
* ``pulsegrid.operators``  -- DataFrame -> DataFrame building blocks
* ``pulsegrid.plans``      -- the named jobs, each a function of (spark, tables_dir)
* ``pulsegrid.streaming``  -- streaming versions of the jobs
"""

from pulsegrid.config import JobConfig

__all__ = ["JobConfig"]
