"""Intermediate tables that cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulsegrid.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared work folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation and
    every reader sees the same rows. The folder is new for each call.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
