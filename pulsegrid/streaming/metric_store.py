"""The stored metric table of a stream: both layouts, with a version for each window date.

A micro-batch writes new files only for the dates whose windows it changes. A
small list names, for each date, the batch that wrote its newest files; it is
committed with the batch, so readers see whole batches only and a repeated batch
replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators import metrics
from pulsegrid.streaming.runner import BatchTables

PARTIAL_SCHEMA = (
    "device_id STRING, window_end TIMESTAMP, "
    "_value STRUCT<batch_id: BIGINT, percentile95: DOUBLE>, "
    "_start STRUCT<batch_id: BIGINT, window_start: TIMESTAMP>, "
    "_updated STRUCT<batch_id: BIGINT, last_updated: TIMESTAMP>"
)
METRIC_SCHEMA = (
    "device_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "percentile95 DOUBLE, last_updated TIMESTAMP"
)
# Dates are text, since fast clocks lead to years that Python's dates don't know.
VERSIONS_SCHEMA = "window_date STRING, version INT"
PARTIALS, BY_DEVICE, BY_WINDOW_END, VERSIONS = "metric_state", "by_device", "by_window_end", "_dates"


class MetricStore:
    """The metric table below a stream's work folder."""

    def __init__(self, tables: BatchTables):
        self.tables = tables

    def versions(self) -> dict[str, int]:
        """Per window date the batch that wrote its newest files; one entry a day."""
        last = self.tables.last_commit()
        return dict(map(tuple, self.tables.read_batch(VERSIONS, VERSIONS_SCHEMA, last["batch"]).collect())) if last else {}

    def _files(self, table: str, schema: str, versions: dict[str, int]) -> DataFrame:
        spark = self.tables.spark
        if not versions:
            return spark.createDataFrame([], schema)
        paths = [f"{self.tables.path(table)}/batch={batch}/window_date={date}" for date, batch in sorted(versions.items())]
        return spark.read.schema(schema).parquet(*paths)

    def read(self, layout: str = BY_DEVICE) -> DataFrame:
        """The committed rows of one layout; both hold the same."""
        return self._files(layout, METRIC_SCHEMA, self.versions())

    def _write(self, rows: DataFrame, table: str, batch_id: int, *order) -> None:
        # The date leads the order, so that the partitioned writer keeps the rest.
        order = (F.col("window_date"), *order)
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("window_date").parquet(
            f"{self.tables.path(table)}/batch={int(batch_id)}"
        )

    def upsert(self, writes: DataFrame, batch_id: int, keep) -> tuple[int, int]:
        """Apply a batch of revision-log rows before its commit; return how many windows are new and how many known.

        By device, files are sorted by device and then newest window first; by
        window end, newest first and then by device, descending.
        """
        day = F.to_date(F.to_utc_timestamp("window_end", F.current_timezone())).cast("string")
        changed = keep(metrics.upsert_partials(writes).withColumn("window_date", day))
        current = self.versions()
        touched = dict.fromkeys((row[0] for row in changed.select("window_date").distinct().collect()), int(batch_id))
        fresh = known = 0
        if touched:
            stored = self._files(PARTIALS, PARTIAL_SCHEMA, {d: v for d, v in current.items() if d in touched})
            known = changed.join(stored, ["device_id", "window_end"], "left_semi").count()
            fresh = changed.count() - known
            merged = metrics.merge_partials(stored.unionByName(changed.drop("window_date"))).withColumn("window_date", day)
            self._write(merged, PARTIALS, batch_id, F.col("device_id"))
            rows = metrics.finish_partials(self._files(PARTIALS, PARTIAL_SCHEMA, touched)).withColumn("window_date", day)
            device, end = F.col("device_id"), F.col("window_end")
            self._write(rows, BY_DEVICE, batch_id, device, end.desc())
            self._write(rows, BY_WINDOW_END, batch_id, end.desc(), device.desc())
        versions = self.tables.spark.createDataFrame(sorted((current | touched).items()), VERSIONS_SCHEMA)
        self.tables.write(versions.coalesce(1), VERSIONS, batch_id)
        return fresh, known
