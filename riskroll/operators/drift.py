"""Comparison of two samples of the same columns.

Values are counted per column over both samples at once, so a value that most rows share is one
row from the first aggregation on.  Numeric distances need the values in order; the running totals
come from a distributed sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.operators.ranking import running_totals


def _counts(train: DataFrame, test: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    """(column_name, value, n_train, n_test), null as its own value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(dtype).alias("value")) for c in columns])
    both = (train.select(F.inline(pairs)).withColumn("is_train", F.lit(True))
            .unionByName(test.select(F.inline(pairs)).withColumn("is_train", F.lit(False))))
    return both.groupBy("column_name", "value").agg(
        F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test")).checkpoint(eager=True)


def _share(count: str, total: str) -> Column:
    return F.try_divide(F.col(count).cast("double"), F.col(total).cast("double"))


def column_drift(train: DataFrame, test: DataFrame, nominal: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """(column_name, role, null_share_train, null_share_test, distance, n_unseen), a row for each column.

    distance is the largest gap between the cumulative shares of a numeric column, and half the sum
    of the gaps between the shares of a nominal one's values; null when a side has no value.
    n_unseen counts the test rows whose nominal value never occurs in train.
    """
    parts = []
    for role, columns, dtype in (("nominal", nominal, "string"), ("numeric", numeric, "double")):
        if not columns:
            continue
        counts = _counts(train, test, columns, dtype)
        seen = F.col("value").isNotNull()
        totals = counts.groupBy("column_name").agg(
            *[F.sum(f"n_{s}").alias(f"rows_{s}") for s in ("train", "test")],
            *[F.coalesce(F.sum(F.when(seen, F.col(f"n_{s}"))), F.lit(0)).alias(f"seen_{s}") for s in ("train", "test")])
        totals = F.broadcast(totals)  # a row for each column
        values = counts.filter(seen)
        if role == "numeric":
            values = running_totals(values, [F.col("value").asc()], ["n_train", "n_test"], groups=["column_name"])
            gap = F.abs(_share("cum_n_train", "seen_train") - _share("cum_n_test", "seen_test"))
            distance, unseen = F.max(gap), F.lit(None).cast("bigint")
        else:
            gap = F.abs(_share("n_train", "seen_train") - _share("n_test", "seen_test"))
            distance, unseen = F.sum(gap) / 2, F.sum(F.when(F.col("n_train") == 0, F.col("n_test")).otherwise(0))
        found = values.join(totals, "column_name").groupBy("column_name").agg(distance.alias("distance"), unseen.alias("n_unseen"))
        none_unseen = F.coalesce("n_unseen", F.lit(0)) if role == "nominal" else F.col("n_unseen")
        parts.append(totals.join(found, "column_name", "left").select(
            "column_name", F.lit(role).alias("role"),
            F.try_divide((F.col("rows_train") - F.col("seen_train")).cast("double"), F.col("rows_train").cast("double")).alias("null_share_train"),
            F.try_divide((F.col("rows_test") - F.col("seen_test")).cast("double"), F.col("rows_test").cast("double")).alias("null_share_test"), "distance", none_unseen.cast("bigint").alias("n_unseen")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
