"""Filter page captures by lists whose entries change over time.

A list is a log of dated changes: an entry is added to a category or removed
from it. Each entry's changes become validity intervals, and every capture is
judged by the entries that were active when it was fetched, not by today's.

An entry ``example.com`` covers the host and its subdomains. An entry
``example.com/private`` covers pages of exactly that host at or below the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.urls import host, path_parts


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which entries are active, from ``entry``, ``category``, ``changed_at``, ``listed``.

    An interval starts with an addition and ends before the entry's next
    change; an open one has a null end. Of several changes at one instant a
    removal wins. Changes with a null entry or time are ignored, null
    categories are a category.
    """
    dated = (
        changes.where("entry is not null and changed_at is not null")
        .groupBy(F.lower(F.regexp_replace("entry", "/+$", "")).alias("entry"), "category", "changed_at")
        .agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    )
    order = Window.partitionBy("entry", "category").orderBy("changed_at")
    return (
        dated.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
        .select("entry", "category", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def covering_entries(url: Column) -> Column:
    """Every list entry that would cover a URL: its host, parent domains, and path prefixes."""
    labels, parts = F.split(host(url), r"\."), path_parts(F.lower(url))
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(parts, lambda _, i: F.concat_ws("/", host(url), F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.array_distinct(F.concat(domains, paths))


def filter_captures(
    captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """Judge every capture by the entries active at its fetch time.

    Returns one row per capture: id, URL, time, ``blocked``, and ``matches``,
    the active covering entries with their categories in order. An entry's
    intervals travel as one row, so the join meets each capture and entry at
    most once however often the entry changed. Null URLs or times match
    nothing; repeated rows each get a row.
    """
    intervals = validity_intervals(changes).groupBy("entry").agg(
        F.collect_list(F.struct("category", "valid_from", "valid_to")).alias("intervals")
    )
    rows = captures.select(
        F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.col(time_col).alias("_time")
    )
    # Captures of the same page at the same time are judged once.
    asked = rows.select("_url", "_time").where("_url is not null and _time is not null").distinct()
    found = (
        asked.select("_url", "_time", F.explode(covering_entries(F.col("_url"))).alias("entry")).join(intervals, "entry")
        .select("_url", "_time", "entry", F.explode("intervals").alias("i"))
        .where("i.valid_from <= _time and (i.valid_to is null or _time < i.valid_to)")
        .groupBy("_url", "_time")
        .agg(F.sort_array(F.collect_set(F.struct("entry", F.col("i.category").alias("category")))).alias("matches"))
    )
    none = F.array().cast(found.schema["matches"].dataType)
    return rows.join(found, ["_url", "_time"], "left").select(
        F.col("_id").alias(id_col), F.col("_url").alias(url_col), F.col("_time").alias(time_col),
        F.col("matches").isNotNull().alias("blocked"), F.coalesce("matches", none).alias("matches"),
    )
