"""Interquartile-range fences: capping and filtering outliers.

Fences are q1 - 1.5 IQR and q3 + 1.5 IQR from exact, linearly
interpolated quartiles of the non-null values.  Capping keeps every row
and leaves nulls null; filtering keeps rows inside the fences, inclusive,
and drops nulls.  ``IqrCapper`` learns the fences once, so scoring data
is capped with the training fences and never loses a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.operators.quantiles import exact_quantiles


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, tuple]:
    """{column: (lower, upper)}; (None, None) for a column without values."""
    out = {}
    for (_, c), (n, (q1, q3)) in exact_quantiles(df, columns, [0.25, 0.75]).items():
        out[c] = (None, None) if not n else (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def capped(c: str, lower: float | None, upper: float | None) -> Column:
    v = F.col(c)
    if lower is None:
        return v.alias(c)
    return F.when(v < lower, F.lit(lower)).when(v > upper, F.lit(upper)).otherwise(v).alias(c)


def cap_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    fences = iqr_fences(df, columns)
    return [capped(c, *fences[c]) for c in columns]


def inside_fences(df: DataFrame, column: str) -> Column:
    lower, upper = iqr_fences(df, [column])[column]
    if lower is None:
        return F.lit(False)
    return F.coalesce(F.col(column).between(lower, upper), F.lit(False))


class _FenceParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to cap",
                      typeConverter=TypeConverters.toListString)
    rowCols = Param(Params._dummy(), "rowCols", "columns whose outliers remove a training row",
                    typeConverter=TypeConverters.toListString)
    fences = Param(Params._dummy(), "fences", "learned {column: [lower, upper]}",
                   typeConverter=TypeConverters.identity)


class IqrCapper(Estimator, _FenceParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns IQR fences of the input and row columns; the model caps the input columns to theirs."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, rowCols: list[str] | None = None):
        super().__init__()
        self._setDefault(rowCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> IqrCapperModel:
        inputs, rows = self.getOrDefault("inputCols"), self.getOrDefault("rowCols")
        fences = iqr_fences(df, [*inputs, *rows])
        return IqrCapperModel(inputCols=inputs, rowCols=rows,
                              fences={c: list(v) for c, v in fences.items()})


class IqrCapperModel(Model, _FenceParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, rowCols: list[str] | None = None,
                 fences: dict | None = None):
        super().__init__()
        self._setDefault(rowCols=[])
        self._set(**self._input_kwargs)

    def training_rows(self, df: DataFrame) -> DataFrame:
        """The rows whose row columns lie within their fences; for training only, as scoring keeps every row."""
        fences = self.getOrDefault("fences")
        for c in self.getOrDefault("rowCols"):
            lower, upper = fences[c]
            df = df.filter(F.lit(False) if lower is None else F.col(c).between(lower, upper))
        return df

    def _transform(self, df: DataFrame) -> DataFrame:
        fences = self.getOrDefault("fences")
        return df.withColumns({c: capped(c, *fences[c]) for c in self.getOrDefault("inputCols") if c in df.columns})
