"""Fitted feature preparation: frequent categories, cleaning and column pruning.

Everything learned from data is small (a few values per column), is
computed by one aggregation over the cluster, and is kept in JSON-safe
``Param``s so that fitted stages save and load with a pipeline.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskroll.operators.profile import null_counts, value_counts
from riskroll.session import ship_package


def frequency_cut(n_rows: int, threshold: float | int) -> int:
    """A float threshold is a share of all rows, rounded half to even; an int is the cut itself."""
    if isinstance(threshold, bool) or not isinstance(threshold, (int, float)):
        raise TypeError("threshold must be a float share or an int count")
    if isinstance(threshold, float):
        return round(n_rows * threshold)
    return threshold


def frequent_categories(df: DataFrame, columns: Sequence[str], threshold: float | int = 0.03,
                        n_rows: int | None = None) -> DataFrame:
    """(column_name, value, n_rows, rank): values counted more than the cut, most frequent first.

    Null is never a value but counts in the rows.  A column has at most
    rows / cut frequent values, so the ranking window is small.
    """
    n = df.count() if n_rows is None else n_rows
    cut = frequency_cut(n, threshold)
    frequent = value_counts(df, columns).filter(F.col("value").isNotNull() & (F.col("n_rows") > cut))
    rank = F.row_number().over(Window.partitionBy("column_name")
                               .orderBy(F.desc("n_rows"), F.asc("value")))
    return frequent.select("column_name", "value", "n_rows", rank.cast("int").alias("rank"))


def frequent_lists(df: DataFrame, columns: Sequence[str], threshold: float | int,
                   n_rows: int | None = None) -> dict[str, list[str]]:
    """{column: frequent values, most frequent first}; every column present."""
    out: dict[str, list[str]] = {c: [] for c in columns}
    if not columns:
        return out
    rows = frequent_categories(df, columns, threshold, n_rows).collect()
    for r in sorted(rows, key=lambda r: (r["column_name"], r["rank"])):
        out[r["column_name"]].append(r["value"])
    return out


# ----------------------------------------------------------- cleaning

class _CleanerParams(Params):
    listedDrops = Param(Params._dummy(), "listedDrops", "columns dropped up front",
                        typeConverter=TypeConverters.toListString)
    nominalCols = Param(Params._dummy(), "nominalCols", "nominal columns checked for near-constancy",
                        typeConverter=TypeConverters.toListString)
    threshold = Param(Params._dummy(), "threshold", "frequency share of a kept category",
                      typeConverter=TypeConverters.toFloat)
    clampColumn = Param(Params._dummy(), "clampColumn", "column clamped to min(0, value)",
                        typeConverter=TypeConverters.toString)
    nearConstant = Param(Params._dummy(), "nearConstant", "learned near-constant columns",
                         typeConverter=TypeConverters.toListString)
    frequentValues = Param(Params._dummy(), "frequentValues", "learned {column: frequent values}",
                           typeConverter=TypeConverters.identity)


class ApplicationCleaner(Estimator, _CleanerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Drops listed columns and nominal columns with exactly one frequent value.

    A column with no frequent value stays.  The model also clamps the
    employment-days column to min(0, value), keeping nulls.
    """

    @keyword_only
    def __init__(self, listedDrops=None, nominalCols=None, threshold=0.02,
                 clampColumn="DAYS_EMPLOYED"):
        super().__init__()
        self._setDefault(threshold=0.02, clampColumn="DAYS_EMPLOYED", listedDrops=[], nominalCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ApplicationCleanerModel:
        listed = set(self.getOrDefault("listedDrops"))
        nominal = [c for c in self.getOrDefault("nominalCols") if c not in listed and c in df.columns]
        freq = frequent_lists(df, nominal, self.getOrDefault("threshold"))
        near = [c for c in nominal if len(freq[c]) == 1]
        return ApplicationCleanerModel(
            listedDrops=self.getOrDefault("listedDrops"), nominalCols=self.getOrDefault("nominalCols"),
            threshold=self.getOrDefault("threshold"), clampColumn=self.getOrDefault("clampColumn"),
            nearConstant=near, frequentValues={c: v for c, v in freq.items() if c not in near})


class ApplicationCleanerModel(Model, _CleanerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, listedDrops=None, nominalCols=None, threshold=0.02,
                 clampColumn="DAYS_EMPLOYED", nearConstant=None, frequentValues=None):
        super().__init__()
        self._setDefault(threshold=0.02, clampColumn="DAYS_EMPLOYED", listedDrops=[],
                         nominalCols=[], nearConstant=[], frequentValues={})
        self._set(**self._input_kwargs)

    def dropped(self) -> list[str]:
        return list(self.getOrDefault("listedDrops")) + list(self.getOrDefault("nearConstant"))

    def _transform(self, df: DataFrame) -> DataFrame:
        out = df.drop(*[c for c in self.dropped() if c in df.columns])
        c = self.getOrDefault("clampColumn")
        if c in out.columns:
            out = out.withColumn(c, F.when(F.col(c) > 0, F.lit(0.0)).otherwise(F.col(c)))
        return out


# -------------------------------------------------------- correlation

def _pair_sums(batches, k: int, shifts: list[float]):
    """Per partition: masked cross-product sums of the shifted columns, one row per pair i <= j.

    The sums of (j, i) are those of (i, j) with x and y swapped, so only the
    upper triangle travels through the shuffle.
    """
    import numpy as np
    import pandas as pd

    n = np.zeros((k, k))
    sx = np.zeros((k, k))
    sxx = np.zeros((k, k))
    sxy = np.zeros((k, k))
    shift = np.asarray(shifts, dtype=float)
    for pdf in batches:
        x = pdf.to_numpy(dtype=float, na_value=np.nan)
        m = ~np.isnan(x)
        d = np.where(m, x - shift, 0.0)
        mf = m.astype(float)
        n += mf.T @ mf
        sx += d.T @ mf
        sxx += (d * d).T @ mf
        sxy += d.T @ d
    i, j = np.triu_indices(k)
    yield pd.DataFrame({"i": i, "j": j, "n": n[i, j], "sx": sx[i, j], "sy": sx[j, i],
                        "sxx": sxx[i, j], "syy": sxx[j, i], "sxy": sxy[i, j]})


def pairwise_correlation(df: DataFrame, columns: Sequence[str], tolerance: float = 1e-9) -> DataFrame:
    """Pairwise-complete Pearson r of every ordered column pair, with the rows each pair used.

    One pass: each partition adds masked sums (count, sums, squares and
    cross products) of columns shifted by their means; a group-by adds the
    partitions.  State is O(columns^2) per task whatever the row count.
    r is 1 on the diagonal and null with fewer than two rows or a constant
    column on the pair's rows.
    """
    ship_package(df.sparkSession)
    cols = list(columns)
    k = len(cols)
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    means = data.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(k)]).collect()[0]
    shifts = [float(means[f"c{i}"]) if means[f"c{i}"] is not None else 0.0 for i in range(k)]
    schema = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"
    parts = data.mapInPandas(lambda it: _pair_sums(it, k, shifts), schema)
    upper = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in
                                          ("n", "sx", "sy", "sxx", "syy", "sxy")])
    # Mirror the reduced triangle (k^2 rows, after the shuffle) to get every ordered pair,
    # in one pass over it so the partial sums are computed once.
    fields = ("i", "j", "n", "sx", "sy", "sxx", "syy", "sxy")
    same = F.struct(*[F.col(c) for c in fields])
    swapped = F.struct(*[F.col(c).alias(a) for c, a in
                         zip(("j", "i", "n", "sy", "sx", "syy", "sxx", "sxy"), fields)])
    pair = F.array(same, F.when(F.col("i") != F.col("j"), swapped))
    sums = (upper.select(F.explode(F.filter(pair, lambda x: x.isNotNull())).alias("p"))
            .select(*[F.col(f"p.{c}").alias(c) for c in fields]))
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    vx = n * F.col("sxx") - sx * sx
    vy = n * F.col("syy") - sy * sy
    cov = n * F.col("sxy") - sx * sy
    flat_x = vx <= F.lit(tolerance) * n * F.col("sxx")
    flat_y = vy <= F.lit(tolerance) * n * F.col("syy")
    r = (F.when(F.col("i") == F.col("j"), F.lit(1.0))
         .when((n < 2) | flat_x | flat_y, F.lit(None).cast("double"))
         .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy)))))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                       F.element_at(names, F.col("j") + 1).alias("col_b"),
                       r.alias("r"), n.cast("bigint").alias("n_pairs"))


def correlated_removals(columns: Sequence[str], r: dict[tuple[str, str], float | None],
                        threshold: float = 0.8, absolute: bool = False) -> list[tuple[str, str, int]]:
    """Greedy pass in list order: each kept column removes later kept columns with r > threshold.

    Signed by default, so a strong negative correlation never removes.
    Returns (removed column, removed by, step).
    """
    alive = list(columns)
    out: list[tuple[str, str, int]] = []
    pos = 0
    while pos < len(alive) and len(alive) > 1:
        head = alive[pos]
        survivors = alive[:pos + 1]
        for other in alive[pos + 1:]:
            v = r.get((head, other))
            if v is not None and (abs(v) if absolute else v) > threshold:
                out.append((other, head, len(out) + 1))
            else:
                survivors.append(other)
        alive = survivors
        pos += 1
    return out


def sparse_removals(df: DataFrame, columns: Sequence[str], threshold: float = 0.4) -> list[tuple]:
    """(column, nulls, removed) where removed means nulls > ceil(rows x threshold)."""
    n, nulls = null_counts(df.select(*columns))
    cut = math.ceil(n * threshold)
    return [(c, nulls[c], nulls[c] > cut) for c in columns]


# ---------------------------------------------------------- vocabulary

def encoder_vocabulary(df: DataFrame, columns: Sequence[str], threshold: float | int = 0.02,
                       n_rows: int | None = None) -> dict[str, list[str]]:
    """Frequent values per string column, less the first when they cover every distinct value.

    Null counts as a distinct value, so a column with nulls keeps its whole list.
    """
    if not columns:
        return {}
    cut = frequency_cut(df.count() if n_rows is None else n_rows, threshold)
    # One pass: per column, the distinct count (null is a value) and the frequent values.
    # A column has at most rows / cut frequent values, so each list stays small.
    frequent = F.when(F.col("value").isNotNull() & (F.col("n_rows") > cut),
                      F.struct((-F.col("n_rows")).alias("order"), F.col("value")))
    rows = (value_counts(df, columns).groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("n_distinct"), F.collect_list(frequent).alias("frequent"))
            .collect())
    freq: dict[str, list[str]] = {c: [] for c in columns}
    distinct: dict[str, int] = {c: 0 for c in columns}
    for r in rows:
        distinct[r["column_name"]] = r["n_distinct"]
        freq[r["column_name"]] = [v["value"] for v in sorted(r["frequent"],
                                                              key=lambda v: (v["order"], v["value"]))]
    vocab = {}
    for c in columns:
        values = freq[c]
        vocab[c] = values[1:] if values and len(values) == distinct[c] else values
    return vocab


class ColumnDropper(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Drops a fixed list of columns (the learned pruning choices) when present."""

    dropCols = Param(Params._dummy(), "dropCols", "columns to drop",
                     typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, dropCols=None):
        super().__init__()
        self._setDefault(dropCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*[c for c in self.getOrDefault("dropCols") if c in df.columns])
