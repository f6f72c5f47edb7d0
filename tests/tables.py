"""Small hand-built tables written as Parquet, in the shapes of the real tables."""

from __future__ import annotations

import datetime as dt

from pulsegrid.sources.tables import SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def at(hh: int, mm: int, ss: int = 0) -> dt.datetime:
    return T0.replace(hour=hh, minute=mm, second=ss)


def ms(value: dt.datetime) -> int:
    return int(value.timestamp() * 1000)


def write(spark, folder: str, name: str, rows) -> str:
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}.parquet"
    )
    return folder


def readings(spark, folder: str, events) -> str:
    """events: (device, event time, usage) in arrival order, one second apart."""
    rows = []
    for i, (device, when, usage) in enumerate(events):
        arrival = at(2, 0) + dt.timedelta(seconds=i)
        rows.append((0, i, arrival, device, device, ms(when), float(usage)))
    return write(spark, folder, "reading_log", rows)
