"""Answering logged metrics API requests in bulk.

Routes are exactly ``/metrics/devices/{id}`` (id non-empty, without '/',
percent-decoded as UTF-8) and ``/metrics/top/{n}`` (n digits only), after
dropping any query string. Paths are case-sensitive. A non-route path is 404;
on a route POST is 405 and GET and HEAD are answered alike. A device route
is 200 with the device's newest metric or 404; a top route is 400 when n is
beyond 32-bit range, else 200 with the top n rows of the latest window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators.metrics import latest_per_device, top_devices_latest

DEVICE_ROUTE = r"^/metrics/devices/([^/]+)$"
TOP_ROUTE = r"^/metrics/top/([0-9]+)$"
MAX_TOP = 2_147_483_647
HOUR_MS = 3_600_000


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with its route, decoded device id and top count."""
    unique = requests.dropDuplicates(["request_id"])
    path = F.substring_index(F.col("request_path"), "?", 1)
    device_raw = F.regexp_extract(path, DEVICE_ROUTE, 1)
    top_text = F.regexp_extract(path, TOP_ROUTE, 1)
    digits = F.regexp_replace(top_text, r"^0+", "")
    too_big = (F.length(digits) > 10) | (
        (F.length(digits) == 10) & (digits > F.lit(str(MAX_TOP)))
    )
    route = (
        F.when(path.rlike(DEVICE_ROUTE), F.lit("device"))
        .when(path.rlike(TOP_ROUTE), F.lit("top"))
    )
    return unique.select(
        "request_id",
        "received_at",
        "http_method",
        route.alias("route"),
        F.when(route == "device", F.try_url_decode(F.replace(device_raw, F.lit("+"), F.lit("%2B")))).alias("device_key"),
        F.when((route == "top") & ~too_big, F.coalesce(digits.try_cast("int"), F.lit(0))).alias(
            "top_n"
        ),
        F.when(route == "top", too_big).alias("top_too_big"),
    )


def _status(found: F.Column) -> F.Column:
    route = F.col("route")
    return (
        F.when(route.isNull(), F.lit(404))
        .when(F.col("http_method") == "POST", F.lit(405))
        .when((route == "device") & F.col("device_key").isNull(), F.lit(404))
        .when(route == "device", F.when(found, F.lit(200)).otherwise(F.lit(404)))
        .when(F.col("top_too_big"), F.lit(400))
        .otherwise(F.lit(200))
    ).cast("int")


def request_status(parsed: DataFrame, resolved: DataFrame) -> DataFrame:
    """request_id, received_at and status, without expanding top answers."""
    devices = resolved.select(F.col("device_id").alias("device_key")).distinct()
    found = devices.withColumn("_found", F.lit(True))
    joined = parsed.join(found, "device_key", "left")
    return joined.select(
        "request_id", "received_at", _status(F.col("_found").isNotNull()).alias("status")
    )


def answer_requests(parsed: DataFrame, resolved: DataFrame, segments: int | None = None) -> DataFrame:
    """One row per request and answer row: request_id, status, rank and metric columns.

    Device requests join the per-device newest rows on the decoded id. Top
    requests fan out to ranks 1..min(n, candidates) and join the ranking on
    rank, so the work is proportional to the rows answered.
    """
    newest = latest_per_device(resolved).select(
        F.col("device_id").alias("device_key"),
        F.col("device_id").alias("_d_device"),
        F.col("window_end").alias("_d_end"),
        F.col("percentile95").alias("_d_p95"),
    )
    devices = parsed.where(F.col("route") == "device").join(newest, "device_key", "left")
    found = F.col("_d_device").isNotNull()
    status = _status(found)
    answered = F.when(status == 200, F.lit(True)).otherwise(F.lit(False))
    device_rows = devices.select(
        "request_id",
        status.alias("status"),
        F.when(answered, F.lit(1)).cast("int").alias("rank"),
        F.when(answered, F.col("_d_device")).alias("device_id"),
        F.when(answered, F.col("_d_end")).alias("window_end"),
        F.when(answered, F.col("_d_p95")).alias("percentile95"),
    )

    tops = parsed.where(F.col("route") == "top")
    wanted = tops.where((F.col("http_method") != "POST") & ~F.col("top_too_big"))
    max_n = wanted.agg(F.max("top_n").alias("m")).first()["m"] or 0
    ranking = top_devices_latest(resolved, int(max_n), segments=segments).select(
        F.col("rank").alias("_rank"),
        F.col("device_id").alias("_t_device"),
        F.col("window_end").alias("_t_end"),
        F.col("percentile95").alias("_t_p95"),
    )
    candidates = ranking.agg(F.count(F.lit(1))).scalar()
    sized = tops.withColumn("_status", _status(F.lit(False)))
    upto = F.when(F.col("_status") == 200, F.least(F.col("top_n"), candidates)).otherwise(0)
    fanned = sized.withColumn(
        "_rank",
        F.explode_outer(
            F.when(upto > 0, F.sequence(F.lit(1), upto.cast("int")))
        ),
    )
    top_rows = fanned.join(ranking, "_rank", "left").select(
        "request_id",
        F.col("_status").alias("status"),
        F.col("_rank").cast("int").alias("rank"),
        F.col("_t_device").alias("device_id"),
        F.col("_t_end").alias("window_end"),
        F.col("_t_p95").alias("percentile95"),
    )

    other = parsed.where(F.col("route").isNull()).select(
        "request_id",
        _status(F.lit(False)).alias("status"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("device_id"),
        F.lit(None).cast("timestamp").alias("window_end"),
        F.lit(None).cast("double").alias("percentile95"),
    )
    return device_rows.unionByName(top_rows).unionByName(other)


def error_rate_by_hour(statuses: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: requests, 404s, 400/405s and the error share."""
    ms = F.unix_millis("received_at")
    hour = F.timestamp_millis(ms - F.pmod(ms, F.lit(HOUR_MS)))
    return (
        statuses.groupBy(hour.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status") == 404, 1)).alias("not_found"),
            F.count(F.when(F.col("status").isin(400, 405), 1)).alias("other_errors"),
        )
        .withColumn(
            "error_share",
            (F.col("not_found") + F.col("other_errors")).cast("double") / F.col("requests"),
        )
    )
