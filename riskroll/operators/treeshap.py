"""Exact path-dependent TreeSHAP for MLlib tree ensembles, run on the executors.

Method (Lundberg, Erion and Lee, 2018, arXiv:1802.03888): for one leaf
whose path tests the unique features U, a row's contribution to feature
i depends only on which of U the row "follows" (its split tests on that
feature all agree with the path) and on the cover fractions z of the
path.  With at most a handful of unique features per path, the driver
tabulates the contributions of every follow-pattern once per leaf with
the EXTEND / UNWIND recursions of the paper, vectorised over patterns.
Executors then only compute each row's pattern index per leaf and add
the tabulated values, in numpy batches inside ``mapInPandas``.

Covers are the training weights reaching each node (the first entry of
the node's impurity statistics), so the base value is the cover-weighted
mean output.  For boosted trees the output is MLlib's log-odds, twice the
raw margin.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.session import ship_package

#: Paths that test more features are not tabulated; their contributions are computed from each batch's patterns.
TABULATED_FEATURES = 8


@dataclass
class LeafTable:
    features: np.ndarray      # unique feature indices on the path, shape (m,)
    tests: list               # (position in features, feature, threshold, goes_left)
    covers: np.ndarray        # cover fraction per feature, shape (m,)
    value: float              # scaled output of the leaf
    table: np.ndarray | None  # contribution per follow-pattern, shape (2**m, m), for short paths


@dataclass
class Explainer:
    leaves: list
    base_value: float
    n_features: int


def _extend(w: np.ndarray, length: int, z: float, o: np.ndarray) -> None:
    """EXTEND one feature onto path weights ``w`` (patterns x slots) holding ``length`` slots."""
    w[:, length] = 0.0
    if length == 0:
        w[:, 0] = 1.0
        return
    for i in range(length - 1, -1, -1):
        w[:, i + 1] += o * w[:, i] * (i + 1) / (length + 1)
        w[:, i] = z * w[:, i] * (length - i) / (length + 1)


def _unwound_sum(w: np.ndarray, length: int, z: float, o: np.ndarray) -> np.ndarray:
    """Total weight of the path with one feature (fractions z, o) unwound."""
    last = length - 1
    n = w[:, last].copy()
    total = np.zeros(w.shape[0])
    out = w[:, :last].copy()
    follow = o != 0
    with np.errstate(divide="ignore", invalid="ignore"):
        for j in range(last - 1, -1, -1):
            kept = n * (last + 1) / ((j + 1) * np.where(follow, o, 1.0))
            n_next = out[:, j] - kept * z * (last - j) / (last + 1)
            not_followed = out[:, j] * (last + 1) / (z * (last - j)) if z > 0 else np.zeros_like(n)
            out[:, j] = np.where(follow, kept, not_followed)
            n = np.where(follow, n_next, n)
            total += out[:, j]
    return total


def leaf_contributions(z: np.ndarray) -> np.ndarray:
    """Shapley weights per follow-pattern for a path with cover fractions ``z``.

    Returns (2**m, m): entry [p, i] times the leaf value is feature i's
    contribution for a row whose follow-bits are the binary digits of p.
    """
    m = len(z)
    return pattern_contributions(z, ((np.arange(2 ** m)[:, None] >> np.arange(m)[None, :]) & 1).astype(float))


def pattern_contributions(z: np.ndarray, o: np.ndarray) -> np.ndarray:
    """The Shapley weights of the given follow-patterns ``o`` (patterns x features of the path)."""
    n, m = o.shape
    w = np.zeros((n, m + 1))
    _extend(w, 0, 1.0, np.ones(n))
    for i in range(m):
        _extend(w, i + 1, z[i], o[:, i])
    out = np.zeros((n, m))
    for i in range(m):
        out[:, i] = _unwound_sum(w, m + 1, z[i], o[:, i]) * (o[:, i] - z[i])
    return out


def _cover(stats: list[float]) -> float:
    """Training weight of a node: the first statistic of a regression tree (weight, sum, sum of
    squares), or the sum over both classes of a classification tree."""
    return float(stats[0] if len(stats) == 3 else sum(stats))


def _tree_leaves(nodes: dict, scale: float) -> tuple[list[LeafTable], float]:
    """Leaf tables of one tree and its cover-weighted mean output (both scaled)."""
    leaves: list[LeafTable] = []
    root_cover = nodes[0]["cover"]
    expected = 0.0
    stack = [(0, [])]
    while stack:
        nid, path = stack.pop()
        node = nodes[nid]
        if node["left"] < 0:
            expected += node["cover"] / root_cover * node["value"] * scale
            feats: list[int] = []
            zs: list[float] = []
            tests = []
            for f, t, left, z in path:
                if f not in feats:
                    feats.append(f)
                    zs.append(1.0)
                k = feats.index(f)
                zs[k] *= z
                tests.append((k, f, t, left))
            covers, value = np.asarray(zs, dtype=float), node["value"] * scale
            table = leaf_contributions(covers) * value if 0 < len(feats) <= TABULATED_FEATURES else None
            leaves.append(LeafTable(np.asarray(feats, dtype=int), tests, covers, value, table))
            continue
        cover = node["cover"]
        lz = nodes[node["left"]]["cover"] / cover if cover > 0 else 0.0
        rz = nodes[node["right"]]["cover"] / cover if cover > 0 else 0.0
        stack.append((node["left"], path + [(node["feature"], node["threshold"], True, lz)]))
        stack.append((node["right"], path + [(node["feature"], node["threshold"], False, rz)]))
    return leaves, expected


def explainer_from_saved(spark: SparkSession, model_path: str, n_features: int,
                         output_scale: float = 2.0) -> Explainer:
    """Build the explainer from a saved MLlib tree-ensemble model.

    ``output_scale`` multiplies every tree's weighted output: 2 turns the
    boosted margin into log-odds.  The node table is as large as the model.
    """
    data = spark.read.parquet(f"{model_path}/data")
    rows = data.select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
                       "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
                       "nodeData.split.leftCategoriesOrThreshold").collect()
    meta = spark.read.parquet(f"{model_path}/treesMetadata")
    # Stored as (tree id, tree metadata, tree weight) tuples.
    tid_col, weight_col = meta.columns[0], meta.columns[-1]
    weights = {r[0]: float(r[1]) for r in meta.select(tid_col, weight_col).collect()}
    trees: dict[int, dict] = {}
    for r in rows:
        trees.setdefault(r["treeID"], {})[r["id"]] = {
            "value": r["prediction"], "cover": _cover(r["impurityStats"]),
            "left": r["leftChild"], "right": r["rightChild"], "feature": r["featureIndex"],
            "threshold": (r["leftCategoriesOrThreshold"] or [0.0])[0]}
    leaves, base = [], 0.0
    for tid, nodes in sorted(trees.items()):
        tree_leaves, expected = _tree_leaves(nodes, output_scale * weights[tid])
        leaves += tree_leaves
        base += expected
    return Explainer(leaves, base, n_features)


def shap_matrix(explainer: Explainer, x: np.ndarray) -> np.ndarray:
    """Contributions of every feature for the rows of ``x`` (rows x features)."""
    phi = np.zeros((x.shape[0], explainer.n_features))
    for leaf in explainer.leaves:
        if leaf.features.size == 0:
            continue
        follow = np.ones((x.shape[0], leaf.features.size), dtype=bool)
        for k, f, t, left in leaf.tests:
            follow[:, k] &= (x[:, f] <= t) if left else (x[:, f] > t)
        if leaf.table is None:
            patterns, idx = np.unique(follow, axis=0, return_inverse=True)
            phi[:, leaf.features] += (pattern_contributions(leaf.covers, patterns.astype(float)) * leaf.value)[idx.reshape(-1)]
            continue
        idx = follow.astype(np.int64) @ (1 << np.arange(leaf.features.size))
        phi[:, leaf.features] += leaf.table[idx]
    return phi


def explain(df: DataFrame, key: str, vector_col: str, raw_cols: list[str] | None,
            names: list[str], explainer: Explainer) -> DataFrame:
    """(key, feature_name, feature_value, shap, base_value) for every row and feature.

    ``vector_col`` holds the model input; ``raw_cols`` (optional, one per
    feature) hold the same values with nulls where the input was missing.
    """
    from pyspark.ml.functions import vector_to_array

    ship_package(df.sparkSession)
    k = len(names)
    # One array column each: element-wise extraction would repeat the input plan per feature.
    cols = [F.col(key), vector_to_array(F.col(vector_col)).alias("x")]
    if raw_cols:
        cols.append(F.array(*[F.col(c).cast("double") for c in raw_cols]).alias("r"))
    data = df.select(*cols)
    base = explainer.base_value
    key_type = dict(df.dtypes)[key]

    def run(batches):
        import pandas as pd

        for pdf in batches:
            n = len(pdf)
            x = np.stack(pdf["x"].to_numpy()).astype(float) if n else np.zeros((0, k))
            phi = shap_matrix(explainer, x)
            if raw_cols and n:
                values = np.array([[np.nan if v is None else v for v in row] for row in pdf["r"]],
                                  dtype=float)
            else:
                values = x
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), k),
                "feature_name": np.tile(np.asarray(names, dtype=object), n),
                "feature_value": values.reshape(-1),
                "shap": phi.reshape(-1),
                "base_value": np.full(n * k, base),
            })

    schema = (f"{key} {key_type}, feature_name string, feature_value double, shap double, "
              "base_value double")
    return data.mapInPandas(run, schema)
