"""The model input matrix: scaled numeric columns, then one-hot columns, then flags.

``ModelMatrix`` learns min-max bounds of the numeric columns and a fixed
vocabulary of the string columns on its fitting rows.  The model builds
the feature vector with built-in expressions (no Python per row):

* numeric: (x - min) / (max - min), or x - min when max = min; no clipping,
  so scoring rows may fall outside [0, 1].  A missing value is filled with
  ``fillValue`` (below every training value) because tree learners need
  a number; ``complete`` tells whether any numeric input was missing.
* one-hot: 1 when the value equals the vocabulary value exactly; null,
  rare and unseen values give 0 for every level.
* flags (optional): 0/1 integer flags and engineered booleans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.operators import forest
from riskroll.operators.prep import encoder_vocabulary
from riskroll.operators.sampling import class_counts


def label_of(value: str) -> str:
    """Python twin of the category label expression, for column names."""
    out = value
    for ch in ",/:":
        out = out.replace(ch, "")
    out = out.replace("-", "_").replace(" ", "_")
    return out.replace("__", "_")


class _MatrixParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "scaled numeric inputs, in order",
                        typeConverter=TypeConverters.toListString)
    stringCols = Param(Params._dummy(), "stringCols", "one-hot encoded inputs, in order",
                       typeConverter=TypeConverters.toListString)
    flagCols = Param(Params._dummy(), "flagCols", "0/1 inputs passed through",
                     typeConverter=TypeConverters.toListString)
    threshold = Param(Params._dummy(), "threshold", "frequency share of a vocabulary value",
                      typeConverter=TypeConverters.toFloat)
    fillValue = Param(Params._dummy(), "fillValue", "value standing in for a missing numeric",
                      typeConverter=TypeConverters.toFloat)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column",
                      typeConverter=TypeConverters.toString)
    bounds = Param(Params._dummy(), "bounds", "learned {column: [min, max]}",
                   typeConverter=TypeConverters.identity)
    vocabulary = Param(Params._dummy(), "vocabulary", "learned {column: [values]}",
                       typeConverter=TypeConverters.identity)


class ModelMatrix(Estimator, _MatrixParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, numericCols=None, stringCols=None, flagCols=None, threshold=0.02,
                 fillValue=-1.0, outputCol="features"):
        super().__init__()
        self._setDefault(numericCols=[], stringCols=[], flagCols=[], threshold=0.02,
                         fillValue=-1.0, outputCol="features")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ModelMatrixModel:
        num = self.getOrDefault("numericCols")
        strings = self.getOrDefault("stringCols")
        row = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(num)],
                     *[F.max(c).alias(f"hi{i}") for i, c in enumerate(num)]).collect()[0] if num else {}
        bounds = {c: [row[f"lo{i}"], row[f"hi{i}"]] for i, c in enumerate(num)}
        vocab = encoder_vocabulary(df, strings, self.getOrDefault("threshold"))
        return ModelMatrixModel(numericCols=num, stringCols=strings,
                                flagCols=self.getOrDefault("flagCols"),
                                threshold=self.getOrDefault("threshold"),
                                fillValue=self.getOrDefault("fillValue"),
                                outputCol=self.getOrDefault("outputCol"),
                                bounds=bounds, vocabulary=vocab)


class ModelMatrixModel(Model, _MatrixParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, numericCols=None, stringCols=None, flagCols=None, threshold=0.02,
                 fillValue=-1.0, outputCol="features", bounds=None, vocabulary=None):
        super().__init__()
        self._setDefault(numericCols=[], stringCols=[], flagCols=[], threshold=0.02,
                         fillValue=-1.0, outputCol="features", bounds={}, vocabulary={})
        self._set(**self._input_kwargs)

    # ------------------------------------------------------------ layout
    def numeric_names(self) -> list[str]:
        return list(self.getOrDefault("numericCols"))

    def one_hot_levels(self) -> list[tuple[str, str, str]]:
        """(column, value, feature name) in column order, then vocabulary position."""
        vocab = self.getOrDefault("vocabulary")
        return [(c, v, f"{c}_{label_of(v)}") for c in self.getOrDefault("stringCols")
                for v in vocab.get(c, [])]

    def feature_names(self) -> list[str]:
        return (self.numeric_names() + [n for _, _, n in self.one_hot_levels()]
                + list(self.getOrDefault("flagCols")))

    # -------------------------------------------------------- expressions
    def scaled(self, c: str) -> Column:
        lo, hi = self.getOrDefault("bounds")[c]
        x = F.col(c).cast("double")
        if lo is None:
            return F.lit(None).cast("double")
        if hi == lo:
            return x - F.lit(lo)
        return (x - F.lit(lo)) / F.lit(hi - lo)

    def raw_values(self) -> list[Column]:
        """The matrix values with nulls where a numeric input is missing."""
        cols = [self.scaled(c) for c in self.numeric_names()]
        cols += [F.col(c).eqNullSafe(F.lit(v)).cast("double") for c, v, _ in self.one_hot_levels()]
        cols += [F.col(c).cast("int").cast("double") for c in self.getOrDefault("flagCols")]
        return cols

    def _transform(self, df: DataFrame) -> DataFrame:
        fill = F.lit(float(self.getOrDefault("fillValue")))
        values = [F.coalesce(v, fill) for v in self.raw_values()]
        numeric = [self.scaled(c) for c in self.numeric_names()]
        flags = [F.col(c) for c in self.getOrDefault("flagCols")]
        complete = F.lit(True)
        for v in numeric + flags:
            complete = complete & v.isNotNull()
        return df.withColumns({self.getOrDefault("outputCol"): array_to_vector(F.array(*values)),
                               "complete": complete})


# ------------------------------------------------------------ selection

class _SelectorParams(Params):
    nFeatures = Param(Params._dummy(), "nFeatures", "features kept", typeConverter=TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "input vector", typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "selected vector", typeConverter=TypeConverters.toString)
    featureNames = Param(Params._dummy(), "featureNames", "names of the input vector",
                         typeConverter=TypeConverters.toListString)
    seed = Param(Params._dummy(), "seed", "forest seed", typeConverter=TypeConverters.toInt)
    numTrees = Param(Params._dummy(), "numTrees", "forest size", typeConverter=TypeConverters.toInt)
    importances = Param(Params._dummy(), "importances", "learned importance per input feature",
                        typeConverter=TypeConverters.toListFloat)
    indices = Param(Params._dummy(), "indices", "kept input positions, ascending",
                    typeConverter=TypeConverters.toListInt)


def forest_importances(df: DataFrame, features_col: str, label_col: str, seed: int = 99,
                       num_trees: int = 100, max_depth: int = 30) -> list[float]:
    """Impurity importances of a deep class-weighted forest on all rows with no missing input."""
    rows = df.filter(F.col("complete")) if "complete" in df.columns else df
    counts = class_counts(rows, label_col)
    if len(counts) < 2:
        raise ValueError("fewer than two classes among the complete rows")
    n = sum(counts.values())
    weights = [n / (len(counts) * counts[c]) if c in counts else 0.0 for c in range(int(max(counts)) + 1)]
    return forest.importances(rows, features_col, label_col, weights, num_trees, max_depth, seed)


def top_positions(importances: Sequence[float], n: int) -> list[int]:
    """Positions of the n best features (ties by position), returned in matrix order."""
    order = sorted(range(len(importances)), key=lambda i: (-importances[i], i))
    return sorted(order[:n])


class TopFeatureSelector(Estimator, _SelectorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the N features a deep class-weighted forest ranks best, in their matrix order."""

    @keyword_only
    def __init__(self, nFeatures=45, featuresCol="features", labelCol="TARGET",
                 outputCol="selected", featureNames=None, seed=99, numTrees=100):
        super().__init__()
        self._setDefault(nFeatures=45, featuresCol="features", labelCol="TARGET",
                         outputCol="selected", featureNames=[], seed=99, numTrees=100)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> TopFeatureSelectorModel:
        imp = forest_importances(df, self.getOrDefault("featuresCol"), self.getOrDefault("labelCol"),
                                 self.getOrDefault("seed"), self.getOrDefault("numTrees"))
        return TopFeatureSelectorModel(
            nFeatures=self.getOrDefault("nFeatures"), featuresCol=self.getOrDefault("featuresCol"),
            labelCol=self.getOrDefault("labelCol"), outputCol=self.getOrDefault("outputCol"),
            featureNames=self.getOrDefault("featureNames"), seed=self.getOrDefault("seed"),
            numTrees=self.getOrDefault("numTrees"), importances=imp,
            indices=top_positions(imp, self.getOrDefault("nFeatures")))


class TopFeatureSelectorModel(Model, _SelectorParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, nFeatures=45, featuresCol="features", labelCol="TARGET",
                 outputCol="selected", featureNames=None, seed=99, numTrees=100,
                 importances=None, indices=None):
        super().__init__()
        self._setDefault(nFeatures=45, featuresCol="features", labelCol="TARGET",
                         outputCol="selected", featureNames=[], seed=99, numTrees=100,
                         importances=[], indices=[])
        self._set(**self._input_kwargs)

    def selected_names(self) -> list[str]:
        names = self.getOrDefault("featureNames")
        return [names[i] for i in self.getOrDefault("indices")] if names else []

    def _transform(self, df: DataFrame) -> DataFrame:
        slicer = VectorSlicer(inputCol=self.getOrDefault("featuresCol"),
                              outputCol=self.getOrDefault("outputCol"),
                              indices=self.getOrDefault("indices"))
        return slicer.transform(df)

