"""Second-order boosted trees: small cases worked out by hand, and each setting's effect."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors

from riskroll.operators import boosting
from riskroll.operators.boosting import PenalisedBoostedTrees
from riskroll.operators.models import prob_one


def frame(spark, rows):
    """Rows of (features, label, weight)."""
    return spark.createDataFrame([(Vectors.dense([float(v) for v in x]), y, float(w)) for x, y, w in rows], ["features", "label", "w"])


def chances(model, df):
    return {tuple(r.features): r.p for r in model.transform(df).select("features", prob_one().alias("p")).collect()}


def logistic(x):
    return 1 / (1 + math.exp(-x))


def test_two_rounds_equal_a_hand_computation(spark):
    df = frame(spark, [([0], 0, 2), ([0], 0, 1), ([1], 1, 1), ([1], 1, 1)])
    model = PenalisedBoostedTrees(weightCol="w", rounds=2, rate=0.1, depth=1, l1=0.5, l2=1.0, child_weight=0.1).fit(df)
    # Round one starts at log-odds 0: each derivative is 0.5 and 0.25 times the weight.
    low, high = -0.1 * (1.5 - 0.5) / (0.75 + 1), 0.1 * (1.0 - 0.5) / (0.5 + 1)
    p, q = logistic(low), logistic(high)
    low -= 0.1 * (3 * p - 0.5) / (3 * p * (1 - p) + 1)
    high += 0.1 * (2 * (1 - q) - 0.5) / (2 * q * (1 - q) + 1)
    assert chances(model, df) == {(0.0,): pytest.approx(logistic(low), abs=1e-6), (1.0,): pytest.approx(logistic(high), abs=1e-6)}


def test_child_weight_and_penalties_stop_splits(spark):
    df = frame(spark, [([0], 0, 1), ([0], 0, 1), ([1], 1, 1), ([1], 1, 1)])
    half = {(0.0,): 0.5, (1.0,): 0.5}
    fit = lambda **settings: chances(PenalisedBoostedTrees(rounds=3, **settings).fit(df), df)
    assert fit(child_weight=0.51) == half and fit(child_weight=0.1, l1=1.0) == half
    assert fit(child_weight=0.5)[(1.0,)] > fit(child_weight=0.5, l2=10.0)[(1.0,)] > 0.5


def test_each_tree_sees_its_share_of_the_columns(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 9, (300, 4))
    df = frame(spark, [(row.tolist(), int(row.sum() > 16), 1) for row in x])
    model = PenalisedBoostedTrees(rounds=8, depth=3, column_share=0.5, child_weight=0.1).fit(df)
    used = [set(map(int, re.findall(r"feature (\d+)", tree.toDebugString))) for tree in model.trees]
    assert all(len(u) <= 2 for u in used) and set().union(*used) == {0, 1, 2, 3}


def test_saved_model_scores_alike_and_learns(spark, scratch_dir):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3)).round(2)
    df = frame(spark, [(row.tolist(), int(row[0] * row[1] > 0), 1) for row in x]).repartition(3)
    model = PenalisedBoostedTrees(rounds=30, depth=3, rate=0.3).fit(df)
    found = chances(model, df)
    assert np.mean([(found[tuple(row)] > 0.5) == (row[0] * row[1] > 0) for row in x]) > 0.95
    model.save(os.path.join(scratch_dir, "model"))
    assert chances(GBTClassificationModel.load(os.path.join(scratch_dir, "model")), df) == found
    assert sum(model.featureImportances.toArray()[:2]) > 0.8


def test_one_class_and_no_rows(spark):
    df = frame(spark, [([0], 1, 1), ([5], 1, 1)])
    assert set(chances(PenalisedBoostedTrees(rounds=5).fit(df), df)) == {(0.0,), (5.0,)}
    with pytest.raises(ValueError):
        PenalisedBoostedTrees().fit(df.limit(0))


def test_earlier_trees_are_applied_once_for_each_new_tree(spark, monkeypatch):
    applied, plain = spark.sparkContext.accumulator(0), boosting._scored

    def counted(trees):
        def run(block):
            applied.add(len(trees))
            return plain(trees)(block)

        return run

    monkeypatch.setattr(boosting, "_scored", counted)
    rng = np.random.default_rng(4)
    df = frame(spark, [(row.tolist(), int(row.sum() > 0), 1) for row in rng.normal(size=(200, 3))]).coalesce(1)
    PenalisedBoostedTrees(rounds=4, depth=3, child_weight=0.1).fit(df)
    assert applied.value == 0 + 1 + 2 + 3
