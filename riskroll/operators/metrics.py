"""Evaluation of a score against a 0/1 label: AUC, confusion counts and curves.

Scores are first reduced to per-distinct-value counts (a partially
aggregated group-by), then ordered with the distributed running totals,
so nothing is ranked in one task.  Exact AUC counts tied pairs half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.operators.ranking import running_totals


def score_counts(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., score, pos, neg) per distinct non-null score."""
    return (df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
            .groupBy(*by, score)
            .agg(F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
                 F.count_if(F.col(label) != 1).cast("bigint").alias("neg")))


def exact_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., n_rows, n_positive, auc); auc null when a class is empty."""
    counts = score_counts(df, score, label, by)
    cum = running_totals(counts, [F.col(score).asc()], ["neg"], groups=list(by))
    below = F.col("cum_neg") - F.col("neg")
    per = cum.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos").cast("double") * (below + 0.5 * F.col("neg"))).alias("wins"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("wins") / (F.col("P").cast("double") * F.col("N")))
    return per.select(*by, (F.col("P") + F.col("N")).cast("bigint").alias("n_rows"),
                      F.col("P").cast("bigint").alias("n_positive"), auc.alias("auc"))


def binned_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = (),
               bins: int = 100_000) -> DataFrame:
    """AUC from equal-width score bins; the bin table is small, so its window is too.

    Pairs inside one bin count half, so the error is at most half the
    share of positive-negative pairs that share a bin.
    """
    valid = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    bounds = valid.groupBy(*by).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    if by:
        # One row per group: a broadcast hash join, the big side is not shuffled.
        binned = valid.join(F.broadcast(bounds), list(by))
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        r = bounds.collect()[0]
        binned, lo, hi = valid, F.lit(r["_lo"]), F.lit(r["_hi"])
    span = F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
    b = F.least(F.floor((F.col(score) - lo) / span * bins), F.lit(bins - 1)).cast("int")
    counts = (binned.groupBy(*by, b.alias("_bin"))
              .agg(F.count_if(F.col(label) == 1).alias("pos"),
                   F.count_if(F.col(label) != 1).alias("neg")))
    # At most `bins` rows per group: the ordering window is bounded.
    w = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    per = cum.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                               F.sum(F.col("pos").cast("double") * (F.col("below") + 0.5 * F.col("neg"))).alias("wins"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("wins") / (F.col("P").cast("double") * F.col("N")))
    return per.select(*by, (F.col("P") + F.col("N")).cast("bigint").alias("n_rows"),
                      F.col("P").cast("bigint").alias("n_positive"), auc.alias("auc"))


def confusion(df: DataFrame, predicted: Column, label: str, by: Sequence[str] = ()) -> DataFrame:
    """tn, fp, fn, tp and class-1 accuracy, precision, recall and F1 (0 on an empty denominator)."""
    y = F.col(label)
    grouped = df.groupBy(*by) if by else df.groupBy()
    agg = grouped.agg(F.count_if((predicted == 0) & (y == 0)).alias("tn"),
                 F.count_if((predicted == 1) & (y == 0)).alias("fp"),
                 F.count_if((predicted == 0) & (y == 1)).alias("fn"),
                 F.count_if((predicted == 1) & (y == 1)).alias("tp"))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    return agg.select(
        *by, "tn", "fp", "fn", "tp", ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall).alias("f1"))


def _descending_totals(df: DataFrame, score: str, label: str) -> DataFrame:
    counts = score_counts(df, score, label)
    return running_totals(counts, [F.col(score).desc()], ["pos", "neg"])


def roc_points(df: DataFrame, score: str, label: str) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus the (null, 0, 0) start."""
    cum = _descending_totals(df, score, label)
    totals = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).collect()[0]
    P, N = totals["P"] or 0, totals["N"] or 0
    pts = cum.select(F.col(score).cast("double").alias("threshold"),
                     F.try_divide(F.col("cum_neg").cast("double"), F.lit(float(N))).alias("fpr"),
                     F.try_divide(F.col("cum_pos").cast("double"), F.lit(float(P))).alias("tpr"))
    start = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(pts)


def pr_points(df: DataFrame, score: str, label: str) -> DataFrame:
    """(threshold, precision, recall) from the top score down to where recall first reaches 1.

    Positive means score >= threshold.  A final (null, 1, 0) row closes the curve.
    """
    cum = _descending_totals(df, score, label)
    P = cum.agg(F.sum("pos").alias("P")).collect()[0]["P"] or 0
    full = cum.filter(F.col("cum_pos") >= P).agg(F.max(score).alias("t")).collect()[0]["t"]
    kept = cum if full is None else cum.filter(F.col(score) >= F.lit(full))
    pts = kept.select(F.col(score).cast("double").alias("threshold"),
                      (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                      F.try_divide(F.col("cum_pos").cast("double"), F.lit(float(P))).alias("recall"))
    end = df.sparkSession.createDataFrame([(None, 1.0, 0.0)],
                                          "threshold double, precision double, recall double")
    return pts.unionByName(end)


def f_beta(precision: Column, recall: Column, beta: float) -> Column:
    b2 = beta * beta
    return F.coalesce(F.try_divide((1 + b2) * precision * recall, b2 * precision + recall), F.lit(0.0))


def best_f_beta(points: DataFrame, beta: float = 4.0) -> DataFrame:
    """The thresholded point with the largest F-beta; ties go to the lowest threshold."""
    scored = points.filter(F.col("threshold").isNotNull()).withColumn(
        "f_beta", f_beta(F.col("precision"), F.col("recall"), beta))
    return (scored.orderBy(F.desc("f_beta"), F.asc("threshold")).limit(1)
            .select("threshold", "f_beta", "precision", "recall"))
