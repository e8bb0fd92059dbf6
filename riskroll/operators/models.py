"""Tree classifiers configured by name, and their class-1 probability.

A training configuration is ``{"n_features", "model", "hyperparameters"}``
with model one of ``xgb`` (boosted trees), ``rf`` (random forest) or
``dt`` (decision tree).  Settings are mapped to MLlib parameters where
MLlib has an equivalent; the rest are returned as notes so callers can
record them, never dropped silently.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.operators.boosting import PenalisedBoostedTrees

log = logging.getLogger(__name__)

# The published training configuration.
DEFAULT_TRAINING_CONFIG = {
    "n_features": 45, "model": "xgb",
    "hyperparameters": {"n_estimators": 125, "learning_rate": 0.1, "max_depth": 5,
                        "min_child_weight": 5, "reg_alpha": 2, "reg_lambda": 2,
                        "colsample_bytree": 0.6},
}

KNOWN_MODELS = ("xgb", "rf", "dt")

# Hyperparameters of boosted trees, the settings that take them, and their types.
_BOOSTING = [("n_estimators", "rounds", int), ("learning_rate", "rate", float), ("max_depth", "depth", int), ("min_child_weight", "child_weight", float),
             ("reg_alpha", "l1", float), ("reg_lambda", "l2", float), ("colsample_bytree", "column_share", float)]


@dataclass
class ClassifierSpec:
    estimator: object
    notes: list[str] = field(default_factory=list)


def check_model(config: dict) -> None:
    """An unknown model name is an error."""
    if config.get("model") not in KNOWN_MODELS:
        raise ValueError(f"unknown model {config.get('model')!r}; expected one of {KNOWN_MODELS}")


def build_classifier(config: dict, features_col: str = "selected", label_col: str = "TARGET",
                     weight_col: str | None = "weight", seed: int = 99,
                     n_rows: int | None = None) -> ClassifierSpec:
    """A classifier for the configuration, whose fit gives an MLlib model; unknown models are an error."""
    check_model(config)
    name = config["model"]
    hp = dict(config.get("hyperparameters", {}))
    notes: list[str] = []
    common = {"featuresCol": features_col, "labelCol": label_col, "seed": seed}
    if weight_col:
        common["weightCol"] = weight_col
    if name == "xgb":
        settings = {field: kind(hp.pop(key)) for key, field, kind in _BOOSTING if key in hp}
        est = PenalisedBoostedTrees(features_col, label_col, weight_col, seed=seed, **settings)
    elif name == "rf":
        kw = dict(numTrees=int(hp.pop("n_estimators", 100)), impurity=hp.pop("criterion", "gini"),
                  featureSubsetStrategy=str(hp.pop("max_features", "sqrt")),
                  subsamplingRate=float(hp.pop("max_samples", 1.0)),
                  maxDepth=int(hp.pop("max_depth", 30)))
        est = RandomForestClassifier(**common, **kw)
    else:
        kw = dict(impurity=hp.pop("criterion", "gini"), maxDepth=int(hp.pop("max_depth", 30)))
        est = DecisionTreeClassifier(**common, **kw)
    if "min_samples_leaf" in hp and name != "xgb":
        share = float(hp.pop("min_samples_leaf"))
        if n_rows is None:
            raise ValueError("min_samples_leaf as a share needs the training row count")
        est.setMinInstancesPerNode(max(1, math.ceil(share * n_rows)) if share < 1 else int(share))
    for key, value in hp.items():
        notes.append(f"{key}={value} is not supported and was not applied")
    for note in notes:
        log.warning(note)
    return ClassifierSpec(est, notes)


def decision_tree(config: str, n_rows: int, features_col: str = "selected",
                  label_col: str = "TARGET", weight_col: str | None = "weight",
                  seed: int = 99) -> DecisionTreeClassifier:
    """'baseline': depth 7, Gini; 'tuned': entropy, leaves of at least 1 % of the rows."""
    common = dict(featuresCol=features_col, labelCol=label_col, seed=seed)
    if weight_col:
        common["weightCol"] = weight_col
    if config == "baseline":
        return DecisionTreeClassifier(maxDepth=7, impurity="gini", **common)
    if config == "tuned":
        return DecisionTreeClassifier(maxDepth=30, impurity="entropy",
                                      minInstancesPerNode=math.ceil(0.01 * n_rows), **common)
    raise ValueError(f"unknown decision tree config {config!r}")


def random_forest(n_rows: int, features_col: str = "selected", label_col: str = "TARGET",
                  weight_col: str | None = "weight", seed: int = 99) -> RandomForestClassifier:
    """100 trees, entropy, log2 features per split, 80 % row samples, leaves >= 1 % of rows."""
    common = dict(featuresCol=features_col, labelCol=label_col, seed=seed)
    if weight_col:
        common["weightCol"] = weight_col
    return RandomForestClassifier(numTrees=100, impurity="entropy", featureSubsetStrategy="log2",
                                  subsamplingRate=0.8, maxDepth=30,
                                  minInstancesPerNode=math.ceil(0.01 * n_rows), **common)


def prob_one(col: str = "probability") -> Column:
    """Class-1 probability from an MLlib probability vector."""
    return vector_to_array(F.col(col)).getItem(1)
