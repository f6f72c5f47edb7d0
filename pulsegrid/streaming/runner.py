"""Plumbing shared by the streaming jobs: sources, commit markers, batch tables.

Every job writes through ``foreachBatch``. Output of micro-batch ``b`` goes to
``<table>/batch=<b>`` with overwrite, so a retried batch replaces its own
output instead of adding to it. A batch is committed by writing a one-row
marker after all of its outputs; readers and the next batch only use
committed batches, and a batch that finds its own marker does nothing.
Empty micro-batches (such as the ones a watermark advance triggers) change
nothing and are not committed. The work folder belongs to the job: only
folders the job itself created below it are ever replaced.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.payloads import accept_repeated_fields
from pulsegrid.functions.readings import RECORD_KEY
from pulsegrid.sources.tables import SCHEMAS
from pulsegrid.streaming.offsets import OFFSETS_SCHEMA, merge_intervals, record_intervals, without_offsets

COMMIT_SCHEMA = "committed_batch BIGINT, max_ms BIGINT"


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files or folders ``<name>*.parquet`` of ``folder`` with the table's schema.

    A micro-batch takes all files that have landed, so that the times at which
    they were written don't matter: its records are put in arrival order.
    ``max_files_per_trigger`` cuts it into smaller ones in modification-time
    order, for files that were written in arrival order. The Kafka source takes
    their place in production.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_until_drained(stream: DataFrame, handle_batch, checkpoint: str, name: str | None = None):
    """Process everything available now through ``handle_batch(df, batch_id)`` and stop.

    The checkpoint folder records source offsets and committed batch ids, so
    a later call with the same folder resumes after the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class BatchTables:
    """Per-batch output folders and commit markers below one work folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # A stream copies the session's settings when it starts. If they differed later on, cached
        # payloads would not be recognised and be decoded again for every output.
        accept_repeated_fields(spark)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch={int(batch_id)}")

    def _commits(self) -> DataFrame | None:
        return self._stored("_commits", f"{COMMIT_SCHEMA}, batch INT")

    def _stored(self, table: str, schema: str) -> DataFrame | None:
        """A table's rows, or None if nothing was written yet. Any other error stops the batch."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def committed(self, batch_id: int) -> bool:
        commits = self._commits()
        if commits is None:
            return False
        return not commits.where(F.col("batch") == int(batch_id)).isEmpty()

    def last_commit(self):
        """The newest commit row (batch and the values stored with it), or None."""
        commits = self._commits()
        if commits is None:
            return None
        return commits.orderBy(F.col("batch").desc()).first()

    def commit(self, batch_id: int, **values) -> None:
        row = {"committed_batch": int(batch_id), **values}
        schema = ", ".join(
            f"{k} {'BIGINT' if isinstance(v, int) or v is None else 'STRING'}" for k, v in row.items()
        )
        self.spark.createDataFrame([tuple(row.values())], schema).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.path('_commits')}/batch={int(batch_id)}")

    def read(self, table: str, schema: str, committed_only: bool = True) -> DataFrame:
        """All committed batches of ``table`` (an empty frame when none exist)."""
        rows = self._stored(table, f"{schema}, batch INT")
        if rows is None:
            return self.spark.createDataFrame([], schema)
        if committed_only:
            # Batches commit in order, so all up to the newest commit are complete.
            last = self.last_commit()
            if last is None:
                return self.spark.createDataFrame([], schema)
            rows = rows.where(F.col("batch") <= last["batch"])
        return rows.drop("batch")

    def read_batch(self, table: str, schema: str, batch_id: int) -> DataFrame:
        """The rows of one batch, which must have been written."""
        return self.spark.read.schema(schema).parquet(f"{self.path(table)}/batch={int(batch_id)}")

    def new_records(self, batch: DataFrame, batch_id: int, keep) -> DataFrame:
        """The batch's records, each once, without those of committed batches.

        Records may arrive any time late, so nothing is forgotten; what was seen
        is stored as intervals of offsets.
        """
        last = self.last_commit()
        if last is None:
            seen = self.spark.createDataFrame([], OFFSETS_SCHEMA)
        else:
            seen = self.read_batch("_offsets", OFFSETS_SCHEMA, last["batch"])
        fresh = keep(without_offsets(batch.dropDuplicates(list(RECORD_KEY)), seen))
        every = seen.unionByName(record_intervals(fresh))
        self.write(merge_intervals(every, "kafka_partition").coalesce(1), "_offsets", batch_id)
        return fresh

    def handler(self, process):
        """foreachBatch handler that calls ``process(batch, batch_id, keep)`` once for each batch with rows.

        ``process`` ends with the commit. ``keep`` caches a DataFrame until the
        batch ends, in whatever way.
        """

        def handle(batch: DataFrame, batch_id: int) -> None:
            with ExitStack() as cached:

                def keep(df: DataFrame) -> DataFrame:
                    df = df.persist()
                    cached.callback(df.unpersist)
                    return df

                batch = keep(batch)
                if not (batch.isEmpty() or self.committed(batch_id)):
                    process(batch, batch_id, keep)

        return handle
