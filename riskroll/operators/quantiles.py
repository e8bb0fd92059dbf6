"""Exact order statistics and quantiles that never hold a whole column in one task.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here a mergeable KLL sketch of each large column
gives two values between which a wanted rank surely lies, but for a small
chance.  One further pass counts the values between and around all these
borders, and only inside the brackets it counts value by value.  The
counts are exact, so they show which value has the rank; a rank outside
its bracket is noticed, and looked for where it is.  However large the
table is, it is read three times.  The driver only keeps a few numbers
per (group, column, rank).

Quantiles interpolate linearly between the values at positions
floor(p(n-1)) and ceil(p(n-1)) of the sorted non-null values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.operators.ranking import running_totals
from riskroll.session import stored

#: Non-null values from which a column is sketched; smaller ones are counted value by value.
DEFAULT_CAP = 200_000
_ACCURACY = 10_000
#: Size of a sketch, and the part of all values by which its ranks are wrong at most, but for a small chance.
SKETCH_SIZE, SKETCH_ERROR = 2000, 0.003


def _group_match(by: Sequence[str], group: tuple) -> Column:
    cond = F.lit(True)
    for c, v in zip(by, group):
        cond = cond & F.col(c).eqNullSafe(F.lit(v))
    return cond


def _stats(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> list:
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count(c).alias(f"n{i}"))
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*aggs).collect()


def order_statistics(df: DataFrame, columns: Sequence[str], ranks_of, by: Sequence[str] = (),
                     cap: int = DEFAULT_CAP):
    """Exact values at chosen ranks of each (group, column).

    ``ranks_of(n)`` gives the 0-based ranks wanted for a column with n
    non-null values.  Returns ``(counts, values)`` where ``counts[(group,
    column)] = n`` and ``values[(group, column, rank)] = value``.
    """
    by = list(by)
    rows = _stats(df, columns, by)
    groups = [tuple(row[c] for c in by) for row in rows]
    counts = {(g, c): row[f"n{i}"] for g, row in zip(groups, rows) for i, c in enumerate(columns)}
    wanted = {key: sorted(set(ranks_of(n))) for key, n in counts.items() if n}
    borders = {key: [] for key in wanted} | _sketched_borders(df, by, {k: r for k, r in wanted.items() if counts[k] > cap}, counts)
    values: dict[tuple, float] = {}
    # A value's class is 2j between the borders j-1 and j, and 2j+1 on border j.
    inner = {key: {2 * j for j in range(len(b) + 1)} if not b else {2 * j for j in range(1, len(b))} for key, b in borders.items()}
    while wanted:
        missed = _look_up(df, columns, by, groups, wanted, borders, inner, values, cap)
        wanted = {key: ranks for key, ranks in wanted.items() if key in missed}
        inner = missed
    return counts, values


def _sketched_borders(df: DataFrame, by: Sequence[str], wanted: dict, counts: dict) -> dict:
    """For each large column the ends of the brackets of its ranks, ascending."""
    if not wanted:
        return {}
    columns = sorted({c for _, c in wanted})
    grouped = df.groupBy(*by) if by else df.groupBy()
    sketches = stored(grouped.agg(*[F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH_SIZE)).alias(f"s{i}") for i, c in enumerate(columns)]), "sketches")
    asked, reads = [], []
    for (group, c), ranks in wanted.items():
        shares = sorted({min(1.0, max(0.0, r / counts[(group, c)] + side * SKETCH_ERROR)) for r in ranks for side in (-1, 1)})
        asked.append((group, c))
        found = F.kll_sketch_get_quantile_double(F.col(f"s{columns.index(c)}"), F.array(*map(F.lit, shares)))
        reads.append(F.first(F.when(_group_match(by, group), found), ignorenulls=True).alias(f"q{len(reads)}"))
    return {key: sorted(set(ends)) for key, ends in zip(asked, sketches.agg(*reads).first())}


def _look_up(df: DataFrame, columns: Sequence[str], by: Sequence[str], groups: list[tuple], wanted: dict, borders: dict, inner: dict,
             values: dict, cap: int) -> dict:
    """Find the values of the wanted ranks, if they lie in the inner classes or on a border.

    Returns, for each (group, column) with other ranks, the classes that hold them.
    """
    spark = df.sparkSession
    place = {(g, c): k * len(columns) + i for k, g in enumerate(groups) for i, c in enumerate(columns)}
    key_of = {place[key]: key for key in wanted}
    group = F.coalesce(*[F.when(_group_match(by, g), F.lit(k)) for k, g in enumerate(groups)])
    cells = F.filter(F.array(*[F.struct((group * len(columns) + i).alias("place"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)
                               if any(c == column for _, column in wanted)]), lambda cell: cell["v"].isNotNull())
    plan = spark.createDataFrame([(p, borders[key], sorted(inner[key])) for p, key in key_of.items()], "place int, borders array<double>, inner array<int>")
    passed = lambda test: F.size(F.filter("borders", test))
    kind = passed(lambda b: b < F.col("v")) + passed(lambda b: b <= F.col("v"))
    tally = (df.select(F.inline(cells)).groupBy("place", "v").agg(F.count(F.lit(1)).alias("n")) if not any(borders.values()) else
             df.select(F.inline(cells)).withColumn("n", F.lit(1)))
    tally = stored(tally.join(F.broadcast(plan), "place").withColumn("kind", kind)
             .groupBy("place", "kind", F.when(F.array_contains("inner", F.col("kind")), F.col("v")).alias("v")).agg(F.sum("n").alias("n")), "value-counts")

    asked, missed = [], {}
    totals: dict[int, list] = {}
    distinct = 0
    for row in tally.groupBy("place", "kind").agg(F.sum("n").alias("n"), F.count("v").alias("values")).orderBy("place", "kind").collect():
        totals.setdefault(row["place"], []).append((row["kind"], row["n"]))
        distinct = max(distinct, row["values"])
    for p, key in key_of.items():
        for rank in wanted[key]:
            before = 0
            for kind, n in totals[p]:
                if rank < before + n:
                    break
                before += n
            if kind % 2:
                values[(*key, rank)] = borders[key][kind // 2]
            elif kind in inner[key]:
                asked.append((p, kind, rank - before, rank))
            else:
                missed.setdefault(key, set()).add(kind)
    if asked:
        inside = tally.filter("v is not null")
        if distinct <= cap:
            ordered = Window.partitionBy("place", "kind").orderBy("v")
            inside = inside.withColumn("cum_n", F.sum("n").over(ordered))
        else:
            inside = running_totals(inside, [F.col("v")], ["n"], ["place", "kind"])
        asked_rows = F.broadcast(spark.createDataFrame(asked, "place int, kind int, offset long, rank long"))
        reached = (F.col("offset") < F.col("cum_n")) & (F.col("offset") >= F.col("cum_n") - F.col("n"))
        for row in inside.join(asked_rows, ["place", "kind"]).filter(reached).select("place", "rank", "v").collect():
            values[(*key_of[row["place"]], row["rank"])] = row["v"]
    return missed


def interpolation_ranks(probs: Sequence[float]):
    def ranks(n: int) -> list[int]:
        out = []
        for p in probs:
            pos = p * (n - 1)
            out += [math.floor(pos), math.ceil(pos)]
        return out
    return ranks


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    by: Sequence[str] = (), cap: int = DEFAULT_CAP) -> dict:
    """Linearly interpolated quantiles: ``{(group, column): (n, [q per prob])}``.

    Quantiles are None for a column without values.
    """
    counts, values = order_statistics(df, columns, interpolation_ranks(probs), by, cap)
    out = {}
    for (group, column), n in counts.items():
        qs = []
        for p in probs:
            if not n:
                qs.append(None)
                continue
            pos = p * (n - 1)
            k_lo, k_hi = math.floor(pos), math.ceil(pos)
            v_lo, v_hi = values[(group, column, k_lo)], values[(group, column, k_hi)]
            qs.append(v_lo if k_lo == k_hi else v_lo + (pos - k_lo) * (v_hi - v_lo))
        out[(group, column)] = (n, qs)
    return out


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = _ACCURACY) -> dict:
    """``{column: (n, [q per prob])}`` from one pass of percentile_approx (rank error n/accuracy)."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"),
                 F.percentile_approx(c, list(probs), accuracy).alias(f"q{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"n{i}"], list(row[f"q{i}"]) if row[f"q{i}"] is not None
                else [None] * len(probs)) for i, c in enumerate(columns)}
