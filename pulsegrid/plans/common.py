"""Shared inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, JobConfig
from pulsegrid.functions.readings import is_valid_reading
from pulsegrid.operators.lateness import arrival_trace
from pulsegrid.operators.metrics import resolve_upserts
from pulsegrid.operators.records import valid_readings
from pulsegrid.sources import tables


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid archive readings, each record once."""
    return valid_readings(tables.reading_log(spark, tables_dir))


def raw_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid archive rows before de-duplication.

    A superset of :func:`readings` that needs no shuffle: good for maxima
    (copies do not change them) and for upper bounds on counts.
    """
    log = tables.reading_log(spark, tables_dir)
    return log.where(is_valid_reading(F.col("device_id"), F.col("event_ms"), F.col("cpu_usage")))


def traced(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Valid readings with M (``prior_max_ms``) and the watermark, in arrival order."""
    return arrival_trace(readings(spark, tables_dir), cfg)


def final_max_ms(valid: DataFrame):
    """Greatest event time among valid readings (None when there are none)."""
    return valid.agg(F.max("event_ms").alias("m")).first()["m"]


def resolved_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved metric table: the revision log with last-write-wins applied."""
    return resolve_upserts(tables.metric_log(spark, tables_dir))
