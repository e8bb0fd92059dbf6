"""Class weights, exact stratified splits and fixed-size class samples.

Membership depends only on a seeded hash of the key: rows are ranked
within their class by ``xxhash64(seed, key)`` (ties by key) with the
distributed running totals, and cut at exact quotas.  No ``randomSplit``
or ``sampleBy``, whose sizes are only expected values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.operators.ranking import running_totals


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weight n / (k x n_c) of each class."""
    counts = class_counts(df, label)
    n, k = sum(counts.values()), len(counts)
    rows = [(c, m, n / (k * m)) for c, m in sorted(counts.items())]
    label_type = dict(df.dtypes)[label]
    return df.sparkSession.createDataFrame(rows, f"{label} {label_type}, n_rows bigint, weight double")


def weight_column(df: DataFrame, label: str, name: str = "weight") -> DataFrame:
    """Add the balanced per-row weight; the class table is tiny, so it is a literal map."""
    counts = class_counts(df, label)
    n, k = sum(counts.values()), len(counts)
    mapping = F.create_map(*[x for c, m in counts.items() for x in (F.lit(c), F.lit(n / (k * m)))])
    return df.withColumn(name, mapping[F.col(label)])


def split_quotas(counts: Mapping, share: float) -> dict:
    """Exact per-class quotas of the first part: floor shares, then largest remainders."""
    n = sum(counts.values())
    m = math.floor(share * n)
    base = {c: (m * nc) // n for c, nc in counts.items()}
    missing = m - sum(base.values())
    order = sorted(counts, key=lambda c: (-((m * counts[c]) % n), str(c)))
    for c in order[:missing]:
        base[c] += 1
    return base


def _ranked(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    h = F.xxhash64(F.lit(seed), F.col(key))
    one = df.select("*", h.alias("_h"), F.lit(1).cast("bigint").alias("_one"))
    return running_totals(one, [F.col("_h"), F.col(key)], ["_one"], groups=[label])


def _split(df: DataFrame, key: str, label: str, seed: int, quotas: Sequence[Mapping], names: Sequence[str],
           fold_col: str) -> DataFrame:
    """Name the part of every row: each part takes its quota of every class, the last one the rest.

    Only (label, key) is ranked.  The last key of each quota is a cut-off, and the rows themselves
    are compared with it, without a shuffle.  Rows that repeat a key stay together.
    """
    ends = [{c: sum(q[c] for q in quotas[:k + 1]) for c in quotas[0]} for k in range(len(quotas))]
    last = F.col("cum__one").isin(sorted({n for e in ends for n in e.values()}))
    cuts = {(r[label], r["cum__one"]): (r["_h"], r[key])
            for r in _ranked(df.select(key, label), key, label, seed).filter(last).collect()}
    place = F.struct(F.xxhash64(F.lit(seed), F.col(key)).alias("h"), F.col(key).alias("k"))
    key_type = df.schema[key].dataType
    fold = F.lit(names[-1])
    for end, name in reversed(list(zip(ends, names))):
        inside = F.lit(False)
        for c, n in end.items():
            if n:
                h, k = cuts[c, n]
                inside = inside | ((F.col(label) == c) & (place <= F.struct(F.lit(h).alias("h"), F.lit(k).cast(key_type).alias("k"))))
        fold = F.when(inside, F.lit(name)).otherwise(fold)
    return df.withColumn(fold_col, fold)


def stratified_split(df: DataFrame, key: str, label: str, share: float = 0.9, seed: int = 99,
                     names: Sequence[str] = ("train", "eval"), fold_col: str = "fold") -> DataFrame:
    """Every row with its part: the first gets floor(share x n) rows with exact class quotas."""
    return _split(df, key, label, seed, [split_quotas(class_counts(df, label), share)], names, fold_col)


def three_way_split(df: DataFrame, key: str, label: str, seed: int = 99,
                    first: float = 0.8, second: float = 0.5,
                    names: Sequence[str] = ("train", "valid", "test")) -> DataFrame:
    """train / valid / test: the quotas of ``first``, then those of ``second`` in what is left."""
    counts = class_counts(df, label)
    head = split_quotas(counts, first)
    middle = split_quotas({c: n - head[c] for c, n in counts.items()}, second)
    return _split(df, key, label, seed, [head, middle], names, "fold")


def class_sample(df: DataFrame, key: str, label: str, sizes: Mapping, seed: int = 99) -> DataFrame:
    """Exactly sizes[c] distinct rows of each class, seeded; asking for too many is an error."""
    counts = class_counts(df, label)
    for c, want in sizes.items():
        if want > counts.get(c, 0):
            raise ValueError(f"class {c!r} has {counts.get(c, 0)} rows, {want} requested")
    quota = F.create_map(*[x for c, q in sizes.items() for x in (F.lit(c), F.lit(q))])
    ranked = _ranked(df.filter(F.col(label).isin(list(sizes))), key, label, seed)
    return ranked.filter(F.col("cum__one") <= quota[F.col(label)]).select(*df.columns)
