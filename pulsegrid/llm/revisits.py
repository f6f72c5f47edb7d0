"""Resolve not-modified captures of a web archive to the page they stand for.

A crawler that asks again for a page it knows may get a 304 answer without a
body. Such a revisit stands for the latest earlier full response of the same
canonical URL, provided the validators agree. The resolved record has that
response's body and headers, with the headers that a 304 answer may renew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.urls import canonical

# Headers that a 304 answer sends to renew the stored ones (RFC 9110, 15.4.5).
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
# Captures of one URL are searched in spans of this many seconds.
SPAN_SECONDS = 3600


def _lower_keys(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the first stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    first = F.filter(
        F.transform(entries, lambda e, i: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"), i.alias("i"))),
        lambda e: F.array_position(names, e["key"]) == e["i"] + 1,
    )
    return F.map_from_entries(F.transform(first, lambda e: F.struct(e["key"], e["value"])))


def _latest_response(narrow: DataFrame) -> DataFrame:
    """For each revisit the latest strictly earlier response of its URL.

    The search inside a span of time uses a window; the latest response of all
    earlier spans is carried in. So no task holds all captures of one URL.
    """
    response = F.struct("at", "record_id", "etag", "modified")
    rows = narrow.withColumn("span", F.floor(F.col("at") / (SPAN_SECONDS * 1_000_000))).withColumn(
        "found", F.when(F.col("full"), response)
    )
    inside = Window.partitionBy("page", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("page", "span").agg(F.max("found").alias("last")).select(
        "page", "span", F.max("last").over(earlier).alias("carried")
    )
    return (
        rows.withColumn("near", F.max("found").over(inside)).where("not full").join(carried, ["page", "span"])
        .select("record_id", "etag", "modified", F.coalesce("near", "carried").alias("source"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve every 304 record of ``records`` to a full one.

    ``records`` has ``record_id`` (unique), ``url``, ``fetched_at``, ``status``,
    ``headers`` (map) and ``body``. Full responses have status 200. Returns one
    row per 304 record: its id, URL and time, ``outcome``, ``source_id``,
    ``headers`` and ``body``. Outcomes:

    - ``resolved``: an ETag (weak or strong) agrees, or without one on either
      side the Last-Modified date, or the revisit names no validator at all;
    - ``changed``: the validators disagree, so the body is not known;
    - ``missing``: there is no earlier full response, or URL or time is null.

    Only resolved rows have headers and a body. Of responses at the same instant
    the greatest id counts.
    """
    base = records.select(
        "record_id", "url", "fetched_at", "status", _lower_keys(F.col("headers")).alias("headers"), "body"
    ).where("status in (200, 304)")
    narrow = base.where("url is not null and fetched_at is not null").select(
        "record_id", F.xxhash64(canonical(F.col("url"))).alias("page"), F.unix_micros("fetched_at").alias("at"),
        (F.col("status") == 200).alias("full"),
        F.regexp_replace(F.get(F.array(F.col("headers")["etag"]), F.lit(0)), "^W/", "").alias("etag"),
        F.col("headers")["last-modified"].alias("modified"),
    )
    etag, modified = F.col("source.etag"), F.col("source.modified")
    agrees = (
        F.when(F.col("etag").isNotNull() & etag.isNotNull(), F.col("etag") == etag)
        .when(F.col("modified").isNotNull() & modified.isNotNull(), F.col("modified") == modified)
        .otherwise(F.col("etag").isNull() & F.col("modified").isNull())
    )
    matched = _latest_response(narrow).select(
        "record_id",
        F.when(F.col("source").isNull(), "missing").when(agrees, "resolved").otherwise("changed").alias("outcome"),
        F.col("source.record_id").alias("source_id"),
    )
    revisits = (
        base.where("status = 304").select("record_id", "url", "fetched_at", F.col("headers").alias("own"))
        .join(matched, "record_id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("missing")))
        .withColumn("body_id", F.when(F.col("outcome") == "resolved", F.col("source_id")))
    )
    full = base.where("status = 200").select(F.col("record_id").alias("body_id"), F.col("headers").alias("stored"), "body")
    renewed = F.map_filter("own", lambda k, _: k.isin(*RENEWED_HEADERS))
    kept = F.map_filter("stored", lambda k, _: ~F.map_contains_key(renewed, k))
    return revisits.join(full, "body_id", "left").select(
        "record_id", "url", "fetched_at", "outcome", "source_id",
        F.when(F.col("outcome") == "resolved", F.map_concat(kept, renewed)).alias("headers"), "body",
    )
