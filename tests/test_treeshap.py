"""Tree Shapley values against the definition, enumerated over every feature subset.

For path-dependent TreeSHAP, the value of a subset S is the tree output
with features in S fixed to the row and every other split averaged by the
training cover of its children.  The test computes that directly from
the saved node table and sums the Shapley weights over all subsets.
"""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors

from riskroll.operators import treeshap


def _trees(spark, path):
    rows = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold").collect()
    trees = {}
    for r in rows:
        trees.setdefault(r[0], {})[r[1]] = r
    return trees


def _cond_value(nodes, nid, x, subset):
    node = nodes[nid]
    if node["leftChild"] < 0:
        return node["prediction"]
    f, t = node["featureIndex"], node["leftCategoriesOrThreshold"][0]
    left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
    if f in subset:
        return _cond_value(nodes, left["id"] if x[f] <= t else right["id"], x, subset)
    rows = [n["impurityStats"][0] if len(n["impurityStats"]) == 3 else sum(n["impurityStats"]) for n in (node, left, right)]
    return (rows[1] * _cond_value(nodes, left["id"], x, subset)
            + rows[2] * _cond_value(nodes, right["id"], x, subset)) / rows[0]


def _brute_shap(trees, weights, x, k, scale):
    def value(subset):
        return sum(scale * weights[t] * _cond_value(nodes, 0, x, subset) for t, nodes in trees.items())

    phi = np.zeros(k)
    for i in range(k):
        others = [j for j in range(k) if j != i]
        for size in range(k):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(k - size - 1) / math.factorial(k)
                phi[i] += w * (value(set(s) | {i}) - value(set(s)))
    return phi, value(set())


def _data(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(400):
        x = rng.normal(size=4)
        x[3] = round(x[3])  # a feature with many ties
        y = int(x[0] + 0.5 * x[1] * x[2] + rng.normal(scale=0.5) > 0)
        rows.append((Vectors.dense(x.tolist()), float(y)))
    return spark.createDataFrame(rows, ["features", "label"]), rng


@pytest.mark.parametrize("kind", ["boosted", "forest"])
def test_shap_matches_subset_enumeration(spark, scratch_dir, kind):
    df, rng = _data(spark)
    if kind == "boosted":
        model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(df)
        scale = 2.0
    else:
        model = RandomForestClassifier(numTrees=3, maxDepth=3, seed=1).fit(df)
        scale = 1.0
    path = os.path.join(scratch_dir, kind)
    model.save(path)
    explainer = treeshap.explainer_from_saved(spark, path, 4, output_scale=scale)
    trees = _trees(spark, path)
    meta = spark.read.parquet(f"{path}/treesMetadata")
    weights = {r[0]: float(r[1]) for r in meta.select(meta.columns[0], meta.columns[-1]).collect()}
    xs = rng.normal(size=(6, 4))
    xs[:, 3] = np.round(xs[:, 3])
    phi = treeshap.shap_matrix(explainer, xs)
    for row, got in zip(xs, phi):
        want, base = _brute_shap(trees, weights, row, 4, scale)
        assert got == pytest.approx(want, abs=1e-9)
        assert explainer.base_value == pytest.approx(base, abs=1e-9)


def test_boosted_shap_adds_up_to_the_log_odds(spark, scratch_dir):
    df, _ = _data(spark)
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=3).fit(df)
    path = os.path.join(scratch_dir, "gbt")
    model.save(path)
    explainer = treeshap.explainer_from_saved(spark, path, 4)
    from pyspark.sql import functions as F

    keyed = model.transform(df).withColumn("id", F.monotonically_increasing_id())
    out = treeshap.explain(keyed, "id", "features", None, ["a", "b", "c", "d"], explainer)
    sums = {r["id"]: r["s"] + r["b"] for r in
            out.groupBy("id").agg(F.sum("shap").alias("s"), F.first("base_value").alias("b")).collect()}
    for r in keyed.select("id", "probability").collect():
        p = float(r["probability"][1])
        assert sums[r["id"]] == pytest.approx(math.log(p / (1 - p)), abs=1e-8)
