"""Importances of a forest that is grown on the executors, with its first levels over all rows or without."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from riskroll.operators import forest
from riskroll.operators.matrix import forest_importances


def frame(spark, x, y):
    return spark.createDataFrame([(Vectors.dense(row), int(label)) for row, label in zip(x.tolist(), y)], ["features", "label"]).repartition(3)


@pytest.fixture(scope="module")
def noisy(spark):
    """The label follows from features 0 and 1, and now and then from nothing; feature 4 has one value."""
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.random((3000, 3)), rng.integers(0, 2, 3000), np.ones(3000)])
    y = (2 * x[:, 0] + x[:, 1] > 1.9) ^ (rng.random(3000) < 0.05)
    return frame(spark, x, y).cache()


def test_where_trees_are_grown_changes_little(noisy):
    grow = lambda rows: np.array(forest.importances(noisy, "features", "label", [0.8, 1.3], trees=20, local_rows=rows))
    split, whole = grow(1000), grow(10_000)
    assert split == pytest.approx(whole, abs=0.05) and split.sum() == pytest.approx(1)
    assert split[0] > split[1] > split[2] > split[3] > split[4] == 0


def test_first_levels_find_what_separates_the_classes(spark):
    x = np.column_stack([np.arange(400) % 2, np.zeros(400)]).astype(float)
    df = frame(spark, x, x[:, 0])
    assert forest.importances(df, "features", "label", [1, 1], trees=5, local_rows=10) == [1, 0]


def test_the_driver_sees_no_tree(noisy, monkeypatch):
    """Rows that are hard to tell apart make large trees, of which only the top few nodes come to the driver."""
    seen = []
    monkeypatch.setattr(forest.Tree, "add", lambda self, *a, add=forest.Tree.add: seen.append(a) or add(self, *a))
    assert sum(forest.importances(noisy, "features", "label", [1, 1], trees=5, local_rows=1000)) == pytest.approx(1)
    assert 5 < len(seen) < 5 * 30


def test_importances_of_one_class_are_an_error(noisy):
    with pytest.raises(ValueError, match="fewer than two classes"):
        forest_importances(noisy.filter("label = 1"), "features", "label")
