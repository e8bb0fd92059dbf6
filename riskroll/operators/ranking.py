"""Exact positions and running totals over a global order, without one-task windows.

A window ``orderBy`` without ``partitionBy`` sends every row to one task.
Here the rows are range-partitioned by a distributed sort instead, the
sorted result is checkpointed (which fixes the range split and cuts the
lineage, so a lost executor recomputes nothing inconsistent), and the
totals of each partition and group are summed up over the partitions
before it: a table with one small row per (partition, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
#: (partition, group) rows of a few numbers each that are broadcast; more are joined by a shuffle.
_BROADCAST_ROWS = 200_000


def _sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    ranked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ranked = ranked.checkpoint(eager=True)
    return (ranked.withColumn("_pid", F.shiftright("_mid", _ROW_BITS))
            .withColumn("_row", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)))


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the given order (ties take any of their positions)."""
    spark = df.sparkSession
    ranked = _sorted(df, order)
    sizes = sorted((r["_pid"], r["n"]) for r in
                   ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for pid, n in sizes:
        offsets.append((pid, total))
        total += n
    if not offsets:
        offsets = [(0, 0)]
    offset_df = spark.createDataFrame(offsets, "_pid long, _offset long")
    out = ranked.join(F.broadcast(offset_df), "_pid")
    pos = (F.col("_offset") + F.col("_row") + 1).cast("bigint").alias(name)
    return out.select(pos, *[F.col(c) for c in df.columns])


def running_totals(df: DataFrame, order: Sequence[Column], values: Sequence[str],
                   groups: Sequence[str] = (), prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of integer ``values`` in the given order, restarting per group.

    Rows are ordered by ``groups`` first, then ``order``.  Group values must
    not be null.  The result keeps the input columns and adds ``cum_<value>``.
    """
    ranked = _sorted(df, [F.col(g) for g in groups] + list(order))
    keys = ["_pid", *groups]
    totals = ranked.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_off_{v}") for v in values])
    offsets = offsets.checkpoint(eager=True)
    if offsets.count() <= _BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    out = ranked.join(offsets, keys)
    w = Window.partitionBy(*keys).orderBy("_row").rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow)
    cums = [(F.col(f"_off_{v}") + F.sum(v).over(w)).cast("bigint").alias(prefix + v)
            for v in values]
    return out.select(*[F.col(c) for c in df.columns], *cums)
