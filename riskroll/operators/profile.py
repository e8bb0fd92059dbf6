"""Profiling operators: many columns per pass, results as DataFrames.

Row-scale work is one wide aggregation per pass (or an explode into a
partially aggregated group-by); only per-column results, whose size is
bounded by the number of columns or bins, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.operators.quantiles import approx_quantiles, exact_quantiles
from riskroll.sources.schemas import type_name


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def table_profile(tables: Mapping[str, DataFrame], declared: Mapping[str, T.StructType]) -> DataFrame:
    """Rows, columns, columns holding a null, and distinct declared types per table."""
    rows = []
    spark = None
    for name, df in tables.items():
        spark = _spark(df)
        aggs = [F.count(F.lit(1)).alias("_n")] + [
            F.max(F.col(c).isNull().cast("int")).alias(f"_z{i}") for i, c in enumerate(df.columns)]
        r = df.agg(*aggs).collect()[0]
        with_null = sum(1 for i in range(len(df.columns)) if r[f"_z{i}"] == 1)
        types = {type_name(f.dataType) for f in declared[name].fields}
        rows.append((name, r["_n"], len(df.columns), with_null, len(types)))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns bigint, "
                                       "n_columns_with_null bigint, n_types bigint")


def null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """(rows, {column: nulls}) in one pass."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(df.columns)]
    r = df.agg(*aggs).collect()[0]
    return r["_n"], {c: r[f"_z{i}"] for i, c in enumerate(df.columns)}


def column_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values of every column; the tables are counted in one job."""
    out = None
    for name, df in tables.items():
        nulls = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("n_null")) for c in df.columns])
        part = (df.agg(F.count(F.lit(1)).alias("n_rows"), nulls.alias("nulls")).select("n_rows", F.inline("nulls"))
                .select(F.lit(name).alias("table_name"), "column_name", "n_rows", "n_null",
                        F.try_divide("n_null", "n_rows").alias("null_share")))
        out = part if out is None else out.unionByName(part)
    return out


def _long_values(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(column_name, value, *extra) with one row per input row and column, nulls kept."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(*extra, F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value", *extra)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n_rows) per value as written, null as its own value."""
    return (_long_values(df, columns).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def check_numeric(df: DataFrame, columns: Sequence[str], numeric: bool) -> None:
    """A column of the other role, numeric or nominal, is an error."""
    wrong = [c for c in columns if isinstance(df.schema[c].dataType, T.NumericType) != numeric]
    if wrong:
        raise TypeError(f"not {'numeric' if numeric else 'nominal'}: {', '.join(wrong)}")


def nominal_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values, shares, distinct values and nulls of each text column."""
    check_numeric(df, columns, False)
    counts = value_counts(df, columns)
    # Every row has one value (null included) per column, so a column's counts add up
    # to the table's rows: no separate count pass.
    per_col = counts.groupBy("column_name").agg(
        F.count_if(F.col("value").isNotNull()).alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n_rows"))), F.lit(0))
        .cast("bigint").alias("n_null"),
        F.sum("n_rows").alias("_total"))
    # One row per profiled column: bounded by the column count, so broadcast.
    return (counts.join(F.broadcast(per_col), "column_name")
            .select("column_name", "value", "n_rows",
                    (F.col("n_rows") / F.col("_total")).alias("share"), "n_distinct", "n_null"))


def default_rate_by_category(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    long = _long_values(df, columns, [label])
    return (long.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col(label) == 1).alias("n_default"))
            .select("column_name", "value", "n_rows", "n_default",
                    (F.col("n_default") / F.col("n_rows")).alias("default_rate")))


def category_shares(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Value counts of several tables' category columns with each value's share of its table."""
    out = None
    for name, (df, columns) in tables.items():
        counts = value_counts(df, columns)
        # A column's counts add up to the table's rows; one row per column, so broadcast.
        totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("_total"))
        part = counts.join(F.broadcast(totals), "column_name").select(
            F.lit(name).alias("table_name"), "column_name", "value", "n_rows",
            (F.col("n_rows") / F.col("_total")).alias("share"))
        out = part if out is None else out.unionByName(part)
    return out


_PROFILE_SCHEMA = ("n_values bigint, n_null bigint, mean double, std double, min double, "
                   "q1 double, median double, q3 double, max double")


def _moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> list:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"),
                 F.stddev_samp(c).alias(f"std{i}"), F.min(c).alias(f"min{i}"),
                 F.max(c).alias(f"max{i}")]
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*aggs).collect()


def numeric_profile(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Counts, mean, sample std, min, quartiles and max of each column."""
    check_numeric(df, columns, True)
    r = _moments(df, columns)[0]
    if exact:
        qs = {c: v[1] for (g, c), v in exact_quantiles(df, columns, [0.25, 0.5, 0.75]).items()}
    else:
        qs = {c: v[1] for c, v in approx_quantiles(df, columns, [0.25, 0.5, 0.75]).items()}
    rows = []
    for i, c in enumerate(columns):
        q = qs[c]
        rows.append((c, r[f"n{i}"], r["_rows"] - r[f"n{i}"], r[f"mean{i}"], r[f"std{i}"],
                     r[f"min{i}"], q[0], q[1], q[2], r[f"max{i}"]))
    return _spark(df).createDataFrame(rows, "column_name string, " + _PROFILE_SCHEMA)


def grouped_numeric_profile(df: DataFrame, column: str, by: str) -> DataFrame:
    """The numeric profile of one column per group, plus sign counts."""
    stats = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(column).alias("n_values"),
        F.avg(column).alias("mean"), F.stddev_samp(column).alias("std"),
        F.min(column).alias("min"), F.max(column).alias("max"),
        F.count_if(F.col(column) < 0).alias("n_negative"),
        F.count_if(F.col(column) >= 0).alias("n_nonnegative")).collect()
    qs = exact_quantiles(df, [column], [0.25, 0.5, 0.75], by=[by])
    rows = []
    for r in stats:
        q = qs.get(((r[by],), column), (0, [None] * 3))[1]
        rows.append((r[by], r["n_rows"], r["n_values"], r["mean"], r["std"], r["min"],
                     q[0], q[1], q[2], r["max"], r["n_negative"], r["n_nonnegative"]))
    return _spark(df).createDataFrame(
        rows, f"{by} string, n_rows bigint, n_values bigint, mean double, std double, min double, "
              "q1 double, median double, q3 double, max double, n_negative bigint, "
              "n_nonnegative bigint")


def measure_profile(df: DataFrame, measures: Mapping[str, F.Column]) -> DataFrame:
    """Profile of derived measures (expressions that are null where not defined)."""
    names = list(measures)
    wide = df.select(*[measures[m].alias(m) for m in names])
    r = _moments(wide, names)[0]
    below = wide.agg(*[F.count_if(F.col(m) < -2).alias(m) for m in names]).collect()[0]
    qs = {c: v[1] for (g, c), v in exact_quantiles(wide, names, [0.25, 0.5, 0.75]).items()}
    rows = []
    for i, m in enumerate(names):
        q = qs[m]
        rows.append((m, r[f"n{i}"], r[f"mean{i}"], r[f"std{i}"], r[f"min{i}"], q[0], q[1], q[2],
                     r[f"max{i}"], below[m]))
    return _spark(df).createDataFrame(
        rows, "measure string, n_values bigint, mean double, std double, min double, q1 double, "
              "median double, q3 double, max double, n_below_minus_2 bigint")


def _bin_index(v: F.Column, lo: F.Column, hi: F.Column, bins: int) -> F.Column:
    """Bin of v under edge(b) <= v < edge(b + 1), the last bin closed; float edges are respected."""
    def edge(b: F.Column) -> F.Column:
        return lo + b * (hi - lo) / F.lit(bins)

    guess = F.least(F.greatest(F.floor((v - lo) * bins / (hi - lo)), F.lit(0)), F.lit(bins - 1))
    down = F.when((guess > 0) & (v < edge(guess)), guess - 1).otherwise(guess)
    return F.when((down < bins - 1) & (v >= edge(down + 1)), down + 1).otherwise(down).cast("int")


def histograms(df: DataFrame, columns: Sequence[str], bins: int, by: str | None = None) -> DataFrame:
    """Equal-width histograms; per column (and group) bounds, empty bins listed with 0.

    Every value meets the bounds of its column and group in a small table, so one expression serves all.
    """
    spark = _spark(df)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    specs = []
    for r in (df.groupBy(by) if by else df.groupBy()).agg(*aggs).collect():
        for i in range(len(columns)):
            if r[f"lo{i}"] is not None:
                lo, hi = float(r[f"lo{i}"]), float(r[f"hi{i}"])
                specs.append((len(specs), r[by] if by else None, i, *((lo - 0.5, hi + 0.5) if lo == hi else (lo, hi))))
    if not specs:
        return spark.createDataFrame([], _hist_schema(by))
    group_type = df.schema[by].dataType.simpleString() if by else "string"
    ranges = spark.createDataFrame(specs, f"spec int, segment {group_type}, place int, lo double, hi double")
    pairs = F.array(*[F.struct(F.lit(i).alias("at"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)])
    group = F.col(by) if by else F.lit(None).cast("string")
    values = df.select(group.alias("g"), F.inline(pairs)).filter("v is not null")
    counts = (values.join(F.broadcast(ranges), (F.col("at") == F.col("place")) & F.col("g").eqNullSafe(F.col("segment")))
              .groupBy("spec", _bin_index(F.col("v"), F.col("lo"), F.col("hi"), bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")).collect())
    got = {(r["spec"], r["bin"]): r["n"] for r in counts}
    rows = [(g if by else columns[i], b, lo + b * (hi - lo) / bins, lo + (b + 1) * (hi - lo) / bins, got.get((s, b), 0))
            for s, g, i, lo, hi in specs for b in range(bins)]
    return spark.createDataFrame(rows, _hist_schema(by))


def _hist_schema(by: str | None) -> str:
    head = "segment string" if by else "column_name string"
    return head + ", bin int, lower double, upper double, n_rows bigint"


def box_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    fences = {}
    aggs = []
    for i, c in enumerate(columns):
        n, (q1, med, q3) = qs[((), c)]
        if not n:
            continue
        lf, uf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        fences[c] = (q1, med, q3, lf, uf)
        v = F.col(c)
        aggs += [F.min(F.when(v >= lf, v)).alias(f"wl{i}"), F.max(F.when(v <= uf, v)).alias(f"wh{i}"),
                 F.count_if((v < lf) | (v > uf)).alias(f"out{i}")]
    r = df.agg(*aggs).collect()[0] if aggs else None
    rows = []
    for i, c in enumerate(columns):
        if c in fences:
            q1, med, q3, _, _ = fences[c]
            rows.append((c, q1, med, q3, r[f"wl{i}"], r[f"wh{i}"], r[f"out{i}"]))
        else:
            rows.append((c, None, None, None, None, None, 0))
    return _spark(df).createDataFrame(
        rows, "column_name string, q1 double, median double, q3 double, whisker_low double, "
              "whisker_high double, n_outliers bigint")


def positive_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.when(F.col(c) > 0, F.struct(F.lit(c).alias("column_name"),
                                                     F.col(c).cast("double").alias("value")))
                      for c in columns])
    return (df.select(F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("p"))
            .groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n_rows")))
