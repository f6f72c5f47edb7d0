"""Ordered running aggregates without a single-partition window.

``Window.orderBy(...)`` with no partition puts every row in one task, and
``Window.partitionBy(g)`` puts a whole group in one task. Both break when
one key or one time range holds a large share of the data. The scan here
splits the ordered rows into balanced range segments instead:

1. ``repartitionByRange`` on (group, order) cuts the rows into ``segments``
   contiguous ranges of about equal size, however skewed the keys are, and
   each segment is sorted in place;
2. a vectorised pass over each sorted segment (``mapInPandas``, Arrow
   batches) computes the running value inside each (segment, group) piece;
3. per-(segment, group) totals give a carry for the pieces of a group that
   continue a group started in an earlier segment. Only the first group of
   a segment can continue one, so the carry table has at most ``segments``
   rows and is safe to broadcast.

The segmented rows are written once to the session's checkpoint folder
(``spark.checkpoint.dir``): range boundaries come from a sample, so a
recomputation could cut the rows differently, and every later use must see
the same segments. This also cuts the lineage of long replays.

The order must be total (unique) within a group for the result to be
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SEG = "_scan_seg"
_TOT = "_scan_tot"
_CARRY = "_scan_carry"

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _materialize(df: DataFrame) -> DataFrame:
    """Pin one cut of the rows into segments for every later use.

    With a checkpoint folder the rows are written there (reliable, and the
    lineage is cut). Without one they are persisted: every reader then shares
    one range partitioner, and a lost block is recomputed with the same
    boundaries.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _segment_runner(groups: list[str], value_col: str, how: str, out_col: str):
    """Per-partition function: exclusive running value within each group.

    Rows arrive sorted by (group, order). The running value of the last
    group is carried from one Arrow batch to the next.
    """

    def run(batches):
        last_key = None
        last_running = None
        for pdf in batches:
            if pdf.empty:
                pdf[out_col] = pd.Series(dtype="Int64")
                yield pdf
                continue
            values = pdf[value_col].astype("int64")
            if groups:
                keys = pdf[groups]
                starts = keys.ne(keys.shift()).any(axis=1).to_numpy()
                first_key = tuple(keys.iloc[0])
                end_key = tuple(keys.iloc[-1])
            else:
                starts = np.zeros(len(pdf), dtype=bool)
                first_key = end_key = ()
            starts[0] = True
            gid = np.cumsum(starts)
            if how == "sum":
                running = values.groupby(gid).cumsum().astype("float64")
                before = running - values
            else:
                running = values.groupby(gid).cummax().astype("float64")
                before = running.groupby(gid).shift(1)
            if last_key is not None and first_key == last_key:
                head = gid == 1
                if how == "sum":
                    before[head] = before[head] + last_running
                    running[head] = running[head] + last_running
                else:
                    before[head] = np.fmax(before[head], last_running)
                    running[head] = np.fmax(running[head], last_running)
            last_key = end_key
            last_running = float(running.iloc[-1])
            pdf[out_col] = before.round().astype("Int64")
            yield pdf

    return run


def exclusive_running(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    value_col: str,
    how: str,
    segments: int | None,
    out_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add ``out_col``: max or sum of ``value_col`` over the rows of the same
    group that come strictly before each row in ``order_cols`` order.

    ``segments`` fixes the number of range segments; None lets adaptive
    execution merge neighbouring ranges to its advisory partition size
    (merged ranges stay contiguous and in order).

    ``how`` is ``"max"`` (null when nothing precedes) or ``"sum"`` (0 when
    nothing precedes). With ``total_col`` the group's overall aggregate is
    added too. Group columns must not be null; ``value_col`` must be an
    integral column without nulls, with running values below 2**53.
    """
    if how not in ("max", "sum"):
        raise ValueError("how must be 'max' or 'sum'")
    agg = F.max if how == "max" else F.sum
    groups = list(group_cols)
    order = [_col(c) for c in order_cols]
    keys = [F.col(g) for g in groups] + order

    cut = (
        df.repartitionByRange(*keys)
        if segments is None
        else df.repartitionByRange(max(1, int(segments)), *keys)
    )
    ranged = cut.sortWithinPartitions(*keys).withColumn(_SEG, F.spark_partition_id())
    schema = T.StructType([*ranged.schema.fields, T.StructField(out_col, T.LongType(), True)])
    local = _materialize(
        ranged.mapInPandas(_segment_runner(groups, value_col, how, out_col), schema)
    )

    seg_totals = local.groupBy(_SEG, *groups).agg(agg(value_col).alias(_TOT))
    carry_window = (
        Window.partitionBy(*groups).orderBy(_SEG) if groups else Window.orderBy(_SEG)
    ).rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per segment: only a segment's first group can carry.
    carry = seg_totals.select(
        _SEG, *groups, agg(_TOT).over(carry_window).alias(_CARRY)
    ).where(F.col(_CARRY).isNotNull())

    out = local.join(F.broadcast(carry), [_SEG, *groups], "left")
    if how == "max":
        combined = F.greatest(F.col(out_col), F.col(_CARRY))
    else:
        combined = F.coalesce(F.col(out_col), F.lit(0)) + F.coalesce(F.col(_CARRY), F.lit(0))
    out = out.withColumn(out_col, combined.cast("bigint")).drop(_CARRY)

    if total_col is not None:
        if groups:
            totals = seg_totals.groupBy(*groups).agg(agg(_TOT).alias(total_col))
            out = out.join(totals, groups, "left")
        else:
            out = out.withColumn(total_col, seg_totals.agg(agg(_TOT)).scalar())
    return out.drop(_SEG)


def running_max_before(df: DataFrame, time_col: str, order_cols: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` of all rows strictly before each row.

    ``order_cols`` starts with the timestamp ``time_col``. A maximum over
    earlier rows needs no sort of all rows: the maxima of whole seconds are
    carried forward in a small table, in two levels (days, then seconds), and
    only the rows of one second are ordered. Null when nothing precedes.
    """
    carried = seconds_with_maxima(df, time_col, F.col(value_col)).select("_second", F.col("before").alias(_CARRY))
    inside_second = F.max(value_col).over(
        Window.partitionBy("_second").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_second", F.unix_seconds(time_col)).withColumn(out_col, inside_second).join(carried, "_second")
        .withColumn(out_col, F.greatest(out_col, _CARRY)).drop("_second", _CARRY)
    )


def seconds_with_maxima(df: DataFrame, time_col: str, value: Column) -> DataFrame:
    """One row per second of ``time_col``: its greatest ``value`` as ``most`` and that of all earlier ones as ``before``."""
    before = (Window.unboundedPreceding, -1)
    day = F.call_function("div", F.col("_second"), F.lit(86_400))
    seconds = df.groupBy(F.unix_seconds(time_col).alias("_second")).agg(F.max(value).alias("_most")).withColumn("_day", day)
    days = seconds.groupBy("_day").agg(F.max("_most").alias("_day_most")).select(
        "_day", F.max("_day_most").over(Window.orderBy("_day").rowsBetween(*before)).alias("_days_before")
    )
    inside_day = F.max("_most").over(Window.partitionBy("_day").orderBy("_second").rowsBetween(*before))
    return seconds.withColumn("_inside", inside_day).join(days, "_day").select(
        "_second", F.col("_most").alias("most"), F.greatest("_inside", "_days_before").alias("before")
    )


def global_rank(
    df: DataFrame, order_cols: Sequence[ColumnOrName], segments: int | None, out_col: str = "rank"
) -> DataFrame:
    """1-based position of each row in a total order, computed in parallel."""
    ones = df.withColumn("_scan_one", F.lit(1).cast("bigint"))
    ranked = exclusive_running(
        ones, [], order_cols, "_scan_one", "sum", segments, "_scan_before"
    )
    return ranked.withColumn(out_col, (F.col("_scan_before") + 1)).drop(
        "_scan_one", "_scan_before"
    )
