"""Drift between samples, CSV delivery, outlier fences, derived measures and long SHAP paths."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from riskroll.operators import treeshap
from riskroll.operators.drift import column_drift
from riskroll.operators.outliers import IqrCapper
from riskroll.plans import delivery, history, measures, preparation
from riskroll.sources.schemas import OUTLIER_CAP_COLUMNS
from riskroll.sources.tables import read_table


def test_drift_of_small_samples(spark):
    kind = "kind string, size double, gone double"
    train = spark.createDataFrame([("a", 1.0, None), ("a", 2.0, None), ("b", 3.0, 1.0), (None, 4.0, 1.0)], kind)
    test = spark.createDataFrame([("a", 3.0, None), ("c", 4.0, None)], kind)
    got = {r["column_name"]: tuple(r)[1:] for r in column_drift(train, test, ["kind"], ["size", "gone"]).collect()}
    assert got["kind"] == ("nominal", 0.25, 0.0, pytest.approx((1 / 6 + 1 / 3 + 1 / 2) / 2), 1)
    assert got["size"] == ("numeric", 0.0, 0.0, 0.5, None)
    assert got["gone"] == ("numeric", 0.5, 1.0, None, None)


def test_outlier_fences_cap_columns_and_remove_training_rows(spark):
    rows = [(float(v) if v else None, float(i)) for i, v in enumerate([1, 2, 3, 4, 100, None])]
    df = spark.createDataFrame(rows, "v double, w double")
    model = IqrCapper(inputCols=["v"], rowCols=[]).fit(df)
    assert [r["v"] for r in model.transform(df).orderBy("w").collect()] == [1, 2, 3, 4, 7, None]
    rows_only = IqrCapper(inputCols=["w"], rowCols=["v"]).fit(df)
    assert sorted(r["v"] for r in rows_only.training_rows(df).collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outliers_of_scoring_rows_are_capped_and_all_stay(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = preparation.outlier_treated_applications(spark, data_dir).toPandas()
    test = read_table(spark, data_dir, "application_test").toPandas()
    train = read_table(spark, data_dir, "application_train").toPandas()
    assert (got["sample"] == "test").sum() == len(test)
    low, high = train["AMT_INCOME_TOTAL"].quantile([0.25, 0.75])
    inside = train["AMT_INCOME_TOTAL"].between(low - 1.5 * (high - low), high + 1.5 * (high - low))
    assert (got["sample"] == "train").sum() == inside.sum()
    for c in OUTLIER_CAP_COLUMNS:
        low, high = train[c].quantile([0.25, 0.75])
        want = test.set_index("SK_ID_CURR")[c].clip(low - 1.5 * (high - low), high + 1.5 * (high - low))
        own = got[got["sample"] == "test"].set_index("SK_ID_CURR")[c]
        np.testing.assert_allclose(np.sort(own.to_numpy(float)), np.sort(want.to_numpy(float)), rtol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_from_csv_equal_those_from_the_tables(spark, data_root, scratch_dir, folder):
    data_dir = f"{data_root}/{folder}"
    got = Counter(tuple(r) for r in delivery.csv_source_roundtrip(spark, data_dir, scratch_dir).collect())
    train = [("train", *r) for r in history.applicant_feature_table(spark, data_dir).collect()]
    test = [("test", r[0], None, *r[1:]) for r in history.scoring_feature_table(spark, data_dir).collect()]
    assert got == Counter(train + test)


def test_profile_of_an_expression_over_some_rows(spark, sf0001):
    got = {r["measure"]: r for r in measures.numeric_profile_of_expression(spark, sf0001).collect()}
    assert set(got) == {m.name for m in measures.HISTORY_MEASURES}
    bureau = read_table(spark, sf0001, "bureau").toPandas()
    active = bureau[bureau["CREDIT_ACTIVE"] == "Active"]
    repaid = active["AMT_CREDIT_SUM"] - active["AMT_CREDIT_SUM_DEBT"]
    r = got["active_amount_repaid"]
    assert (r["n_rows"], r["n_values"], r["n_null"]) == (len(active), repaid.count(), repaid.isna().sum())
    assert [r["q1"], r["median"], r["q3"], r["mean"]] == pytest.approx([*repaid.quantile([0.25, 0.5, 0.75]), repaid.mean()])
    with pytest.raises(TypeError):
        measures.numeric_profile_of_expression(spark, sf0001, [measures.Measure("m", "bureau", "CREDIT_ACTIVE")])


def test_long_paths_give_the_tabulated_contributions(monkeypatch):
    nodes, depth = {}, 5  # one chain of splits, each on a feature of its own
    for k in range(depth):
        nodes[2 * k] = {"cover": 64.0 / 2**k, "left": 2 * k + 1, "right": 2 * k + 2, "feature": k, "threshold": 0.0, "value": 0.0}
        nodes[2 * k + 1] = {"cover": 32.0 / 2**k, "left": -1, "right": -1, "feature": -1, "threshold": 0.0, "value": float(k)}
    nodes[2 * depth] = {"cover": 64.0 / 2**depth, "left": -1, "right": -1, "feature": -1, "threshold": 0.0, "value": 9.0}
    x = np.random.default_rng(1).normal(size=(40, depth))
    found = []
    for most in (8, 0):
        monkeypatch.setattr(treeshap, "TABULATED_FEATURES", most)
        leaves, base = treeshap._tree_leaves(nodes, 1.0)
        found.append(treeshap.shap_matrix(treeshap.Explainer(leaves, base, depth), x))
    np.testing.assert_allclose(found[0], found[1], atol=1e-12)
