"""Comparison of a Spark job's rows with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("reading_log", "payload_log", "late_payloads", "metric_log", "api_requests")


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, dt.datetime):
        value = pd.Timestamp(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return int(value.value // 1000)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def normalized(df: pd.DataFrame, columns) -> list[tuple]:
    rows = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(None if v is pd.NaT else _norm(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark DataFrame with timestamps as UTC instants."""
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    e, a = set(expected), set(actual)
    return f"missing {sorted(e - a, key=str)[:limit]} extra {sorted(a - e, key=str)[:limit]}"
