"""Connected components of a link table, whole or in part, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``) to the smallest node it can reach.

    Each pass hooks every node to its smallest neighbour, follows the hooks
    two steps, and contracts the links to the new labels. Links inside one
    label vanish, so the table shrinks until none is left. Nodes need an
    order; null nodes and self links are ignored. Returns ``node``, ``label``.
    """
    edges = stored(
        links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
        .where("lo != hi")
        .distinct(),
        "links",
    )
    labels = None
    while not edges.isEmpty():
        hooks = edges.groupBy("hi").agg(F.min("lo").alias("up"))
        for _ in range(2):
            above = hooks.select(F.col("hi").alias("up"), F.col("up").alias("top"))
            hooks = hooks.join(above, "up", "left").select("hi", F.coalesce("top", "up").alias("up"))
        hooks = stored(hooks, "hooks")
        if labels is None:
            roots = edges.select(F.col("lo").alias("node")).distinct().join(
                hooks.select(F.col("hi").alias("node")), "node", "left_anti"
            )
            labels = hooks.select(F.col("hi").alias("node"), F.col("up").alias("label")).unionAll(
                roots.select("node", F.col("node").alias("label"))
            )
        else:
            labels = _relabel(labels, hooks, "label")
        labels = stored(labels, "labels")
        edges = stored(
            _relabel(_relabel(edges, hooks, "lo"), hooks, "hi")
            .select(F.least("lo", "hi").alias("lo"), F.greatest("lo", "hi").alias("hi"))
            .where("lo != hi")
            .distinct(),
            "links",
        )
    if labels is None:
        return edges.select(F.col("lo").alias("node"), F.col("hi").alias("label"))
    return labels


def partial_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` to a small node that it can reach, in a fixed number of joins.

    A label is the smallest node within two links, followed once more. So equal
    labels mean one component, while a component may hold several labels.
    That suffices where groups only save work. Returns ``node``, ``label``.
    """
    pairs = links.where("a != b")
    near = pairs.selectExpr("a AS node", "b AS next").unionAll(pairs.selectExpr("b AS node", "a AS next"))
    nearest = near.groupBy("node").agg(F.min("next").alias("next")).select("node", F.least("node", "next").alias("label"))
    labels = stored(
        near.join(nearest.withColumnRenamed("node", "next"), "next").groupBy("node").agg(F.min("label").alias("label")),
        "labels",
    )
    above = labels.select(F.col("node").alias("label"), F.col("label").alias("top"))
    return labels.join(above, "label", "left").select("node", F.least("label", "top").alias("label"))


def merged_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels``, as ``connected_components`` returns them, after ``links`` joined some of them."""
    hooks = labels.select(F.col("node").alias("hi"), F.col("label").alias("up"))
    moved = connected_components(_relabel(_relabel(links, hooks, "a"), hooks, "b"))
    known = _relabel(labels, moved.select(F.col("node").alias("hi"), F.col("label").alias("up")), "label")
    return known.select("node", "label").unionAll(moved.join(labels, "node", "left_anti").select("node", "label"))


def _relabel(df: DataFrame, hooks: DataFrame, column: str) -> DataFrame:
    moved = hooks.select(F.col("hi").alias(column), F.col("up").alias("_up"))
    others = [c for c in df.columns if c != column]
    return df.join(moved, column, "left").select(*others, F.coalesce("_up", column).alias(column))
