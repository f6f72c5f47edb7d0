"""Mix sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``max_copies``. Among all rates that
give each source its target number of words, entropy balancing takes those
closest to the natural rate of 1; they have the form of an exponential tilt,
``max_copies / (1 + (max_copies - 1) * exp(-tilt * size))``, with one tilt per
source. The tilts solve a convex problem by Newton iterations, each one
aggregation over the sizes. Rates are then rounded to whole copies so that
each source stays at its target to within a short document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.expressions import word_count
from pulsegrid.llm.storage import stored

# Rows of one (source, size class) that a single sorted run may hold, on average.
RUN_ROWS = 50_000
MAX_STEPS = 60
TOLERANCE = 1e-6


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """Target words per source.

    The sources share ``share`` times all words by ``weights`` (``source``,
    ``weight``). A target stops at ``max_copies`` times its source's words; the
    excess is shared again by weight until no target is above its limit. That
    fixed point is ``min(limit, level * weight)`` with one common level, found
    by ordering the sources by the level at which they reach their limit.
    """
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .join(weights.select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("limit", (F.col("source_size") * max_copies).cast("double"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    order = Window.orderBy("full_at", "source")
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    levels = sources.withColumn("level", (total - before) / rest)
    level = levels.where("level <= full_at").agg(F.min_by("level", F.struct("full_at", "source")).alias("common"))
    return sources.join(F.broadcast(level)).select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")).alias("target"),
    )


def _rate(size: Column, tilt: Column, max_copies: int) -> Column:
    return max_copies / (1 + (max_copies - 1) * F.exp(-tilt * size))


def source_tilts(sizes: DataFrame, targets: DataFrame, max_copies: int = 2) -> DataFrame:
    """Solve for the tilt of each source by Newton steps kept inside a bracket.

    Sizes are counted once per (source, size), so an iteration reads distinct
    sizes instead of documents. Sizes are measured in units of the source's
    mean word position, which keeps the steps well scaled.
    """
    counted = (
        sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
        .withColumn("source", F.struct("source"))
    )
    units = counted.groupBy("source").agg(
        (F.sum(F.col("n") * F.col("size").cast("double") ** 2) / F.sum(F.col("n") * F.col("size"))).alias("unit")
    )
    goal = targets.select(F.struct("source").alias("source"), "target", "source_size")
    histogram = stored(
        counted.join(units, "source").join(goal, "source")
        .withColumn("x", F.col("size") / F.col("unit")), "size_counts"
    )
    full = F.col("target") >= F.col("source_size") * max_copies * (1 - 1e-9)
    state = stored(
        histogram.groupBy("source", "unit").agg(F.max("target").alias("target"), F.max("source_size").alias("source_size"))
        .select(
            "source", "unit", "target", full.alias("full"), F.lit(0.0).alias("tilt"),
            F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(1.0).alias("miss"),
        ),
        "tilts",
    )
    for _ in range(MAX_STEPS):
        rate = _rate(F.col("x"), F.col("tilt"), max_copies)
        slope = rate * (1 - rate / max_copies) * F.col("x")
        step = histogram.select("source", "size", "n", "x").join(state, "source").groupBy(*state.columns).agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("words"),
            F.sum(F.col("n") * F.col("size") * slope).alias("slope"),
        )
        over = F.col("words") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(F.col("words") - F.col("target"), "slope")
        miss = F.abs(F.col("words") / F.greatest("target", F.lit(1.0)) - F.least("target", F.lit(1.0)))
        inside = newton.isNotNull() & ~F.isnan(newton) & (newton > low) & (newton < high)
        done = F.col("full") | (miss < TOLERANCE)
        state = stored(
            step.select(
                "source", "unit", "target", "full",
                F.when(done, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
                low.alias("low"), high.alias("high"), F.when(done, F.lit(0.0)).otherwise(miss).alias("miss"),
            ),
            "tilts",
        )
        if state.where("miss > 0").isEmpty():
            break
    return state.select(F.col("source.source").alias("source"), "full", (F.col("tilt") / F.col("unit")).alias("tilt"))


def _running_sum(df: DataFrame, group: str, value: str, out: str, descending: bool) -> DataFrame:
    """Running sum of ``value`` inside each group, in the order of its runs.

    Runs (``band``, ``run``) bound what one task sorts, however large a group
    is: their totals are summed first and carried into each run.
    """
    band = F.col("band").desc() if descending else F.col("band")
    totals = df.groupBy(group, "band", "run").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(group).orderBy(band, "run").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(group, "band", "run", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy(group, "band", "run").orderBy("draw", "row_id", "size").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return df.withColumn("_inside", F.sum(value).over(inside)).join(carry, [group, "band", "run"]).withColumn(
        out, F.col("_inside") + F.col("_carry")
    ).drop("_inside", "_carry")


def mix_sizes(sizes: DataFrame, weights: DataFrame, share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """Choose how many copies of each document the mix takes.

    ``sizes`` has ``row_id``, ``source`` and ``size`` (words). Returns them with
    ``source_size``, ``target`` and ``copies`` (0 to ``max_copies``). Rows equal
    in all three columns are independent documents. Null sources form a source
    of their own; documents without words get 0 copies. Reruns agree.
    """
    sizes = stored(sizes.select("row_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share, max_copies), "targets")
    tilts = source_tilts(sizes, targets, max_copies)
    known = stored(
        targets.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
        .withColumn("grp", F.xxhash64(F.col("source").isNull(), "source")),
        "targets",
    )
    runs = F.greatest(F.lit(1), F.ceil(F.lit(sizes.count() / RUN_ROWS)))
    draw = F.xxhash64("row_id", "size")
    rows = (
        sizes.where("size > 0").withColumn("grp", F.xxhash64(F.col("source").isNull(), "source"))
        .join(known.select("grp", "target", "tilt", "full"), "grp")
        .withColumn("rate", F.when(F.col("full"), F.lit(float(max_copies))).otherwise(_rate(F.col("size"), F.col("tilt"), max_copies)))
        .withColumn("draw", draw)
        .withColumn("band", F.floor(F.log2("size") * 8))
        .withColumn("run", F.pmod(F.shiftright("draw", 20), runs))
    )
    summed = _running_sum(rows, "grp", "rate", "reach", descending=True)
    rounded = stored(
        summed.withColumn("copies", (F.floor(F.col("reach") + 0.5) - F.floor(F.col("reach") - F.col("rate") + 0.5)).cast("int"))
        .withColumn("copies", F.least(F.lit(max_copies), F.greatest(F.lit(0), "copies")))
        .drop("reach", "rate", "tilt", "full"),
        "copies",
    )
    # What rounding left over is made up with the shortest documents that can change by one copy.
    left = rounded.groupBy("grp").agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("left"))
    able = rounded.join(left, "grp").where(
        "size <= abs(left) and ((left > 0 and copies < {0}) or (left < 0 and copies > 0))".format(int(max_copies))
    )
    moved = (
        _running_sum(able, "grp", "size", "moved", descending=False).where("moved <= abs(left)")
        .groupBy("row_id", "source", "size").agg(F.count("*").alias("changes"), F.max(F.signum("left")).cast("int").alias("way"))
    )
    same = Window.partitionBy("row_id", "source", "size").orderBy("copies")
    chosen = (
        rounded.withColumn("nth", F.row_number().over(same)).alias("r")
        .join(moved.alias("m"), (F.col("r.row_id").eqNullSafe(F.col("m.row_id"))) & (F.col("r.source").eqNullSafe(F.col("m.source")))
              & (F.col("r.size") == F.col("m.size")), "left")
    )
    # Equal rows are interchangeable: raise those with fewest copies, lower those with most.
    count = F.count("*").over(Window.partitionBy(F.col("r.row_id"), F.col("r.source"), F.col("r.size")))
    change = F.when((F.col("way") > 0) & (F.col("nth") <= F.col("changes")), 1).when(
        (F.col("way") < 0) & (F.col("nth") > count - F.col("changes")), -1
    ).otherwise(0)
    taken = chosen.select("r.row_id", "r.source", "r.size", "r.grp", (F.col("copies") + change).alias("copies"))
    empty = sizes.where("size = 0").select(
        "row_id", "source", "size", F.xxhash64(F.col("source").isNull(), "source").alias("grp"), F.lit(0).alias("copies")
    )
    return taken.unionAll(empty).join(known.select("grp", "source_size", "target"), "grp").drop("grp")


def repeating_weights(docs: DataFrame, source_col: str, pattern: tuple[float, ...]) -> DataFrame:
    """Weights for the sources of ``docs`` in code point order, null last, repeating ``pattern``."""
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in pattern])
    return sources.withColumn("weight", F.get(values, F.pmod(place, F.lit(len(pattern)))))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``row_id``, ``source`` and ``size`` in words of each document; a null text has no words."""
    return docs.select(
        F.col(id_col).alias("row_id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
    )


def repeat_documents(
    docs: DataFrame, weights: DataFrame, share: float = 1.5, max_copies: int = 2,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs``, each repeated as often as the mix takes it.

    Rows that share id, source and size each take a number of copies of their
    own, so that repeated rows and null ids count in full.
    """
    def key(row_id: Column, source: Column, size: Column) -> Column:
        return F.xxhash64(row_id, row_id.isNull(), source, source.isNull(), size.cast("bigint"))

    # Of the rows with one key, the first _more[c] take more than c copies.
    plan = (
        mix_sizes(document_sizes(docs, id_col, text_col, source_col), weights, share, max_copies)
        .groupBy(key(F.col("row_id"), F.col("source"), F.col("size")).alias("_mix"))
        .agg(F.array(*[F.count_if(F.col("copies") > c) for c in range(max_copies)]).alias("_more"))
        .where(F.col("_more")[0] > 0)
    )
    keyed = docs.withColumn("_mix", key(F.col(id_col), F.col(source_col).cast("string"), word_count(F.col(text_col))))
    equal = Window.partitionBy("_mix").orderBy(F.xxhash64(text_col))
    return (
        keyed.join(plan, "_mix").withColumn("_nth", F.row_number().over(equal))
        .withColumn("_copies", F.size(F.filter("_more", lambda rows: rows >= F.col("_nth"))))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select(*docs.columns)
    )
