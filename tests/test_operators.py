"""Operators against brute-force answers on small rows built here, odd rows included."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskroll.functions.columns import category_label, clamp, nan_to_null, safe_ratio
from riskroll.operators import metrics, prep, profile, sampling
from riskroll.operators.quantiles import approx_quantiles, exact_quantiles
from riskroll.operators.ranking import global_positions, running_totals
from riskroll.operators.rollup import Measure, roll_up


def _interp_quantile(values, p):
    v = sorted(values)
    if not v:
        return None
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_quantiles_match_sorting(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        g = "hot" if i % 3 else rng.choice(["a", "b"])  # one group holds two thirds of the rows
        x = rng.choice([None, 1.0, 1.0, 2.5]) if i % 11 == 0 else rng.gauss(0, 10)
        y = None if i % 5 == 0 else float(rng.randint(-3, 3))  # many ties
        rows.append((g, x, y))
    rows.append(("empty", None, None))
    df = spark.createDataFrame(rows, "g string, x double, y double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, ["x", "y"], probs, by=["g"])
    for g in ["hot", "a", "b", "empty"]:
        for c, idx in (("x", 1), ("y", 2)):
            values = [r[idx] for r in rows if r[0] == g and r[idx] is not None]
            n, qs = got[((g,), c)]
            assert n == len(values)
            for p, q in zip(probs, qs):
                want = _interp_quantile(values, p)
                assert (q is None and want is None) or q == pytest.approx(want, abs=1e-9)


def test_approx_quantiles_within_rank_error(spark):
    values = [float(i) for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    n, qs = approx_quantiles(df, ["x"], [0.25, 0.5])["x"]
    assert n == 1000
    assert abs(qs[0] - 250) <= 2 and abs(qs[1] - 500) <= 2


def test_global_positions_are_a_permutation_in_order(spark):
    rows = [(i % 7, i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(5)
    out = global_positions(df, [F.col("k"), F.col("v")]).collect()
    assert sorted(r["position"] for r in out) == list(range(1, 501))
    by_pos = [(r["k"], r["v"]) for r in sorted(out, key=lambda r: r["position"])]
    assert by_pos == sorted(rows)


def test_running_totals_restart_per_group(spark):
    rows = [("a" if i % 4 else "b", i, i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, t int, v bigint").repartition(4)
    out = {(r["g"], r["t"]): r["cum_v"] for r in
           running_totals(df, [F.col("t")], ["v"], groups=["g"]).collect()}
    for g in ("a", "b"):
        total = 0
        for g2, t, v in sorted(r for r in rows if r[0] == g):
            total += v
            assert out[(g, t)] == total


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_counts_ties_as_half(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b"]), float(rng.randint(0, 20)), rng.randint(0, 1)) for _ in range(400)]
    rows += [("a", None, 1), ("b", 3.0, None), ("only_pos", 1.0, 1)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r["g"]: r for r in metrics.exact_auc(df, "s", "y", by=["g"]).collect()}
    for g in ("a", "b", "only_pos"):
        pairs = [(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None]
        want = _brute_auc(pairs)
        assert got[g]["n_rows"] == len(pairs)
        if want is None:
            assert got[g]["auc"] is None
        else:
            assert got[g]["auc"] == pytest.approx(want, abs=1e-12)
    binned = {r["g"]: r["auc"] for r in metrics.binned_auc(df, "s", "y", by=["g"], bins=1000).collect()}
    assert binned["a"] == pytest.approx(got["a"]["auc"], abs=1e-9)


def test_roc_and_pr_points_match_thresholding(spark):
    rng = random.Random(5)
    rows = [(float(rng.randint(0, 30)) / 10, rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "s double, y int")
    P = sum(y for _, y in rows)
    N = len(rows) - P
    roc = metrics.roc_points(df, "s", "y").collect()
    assert (roc[0]["threshold"], roc[0]["fpr"], roc[0]["tpr"]) == (None, 0.0, 0.0)
    for r in roc[1:]:
        t = r["threshold"]
        assert r["tpr"] == pytest.approx(sum(1 for s, y in rows if s >= t and y == 1) / P)
        assert r["fpr"] == pytest.approx(sum(1 for s, y in rows if s >= t and y == 0) / N)
    assert len(roc) == 1 + len({s for s, _ in rows})
    pr = metrics.pr_points(df, "s", "y").collect()
    for r in pr[:-1]:
        t = r["threshold"]
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y == 0)
        assert r["precision"] == pytest.approx(tp / (tp + fp))
        assert r["recall"] == pytest.approx(tp / P)
    assert (pr[-1]["threshold"], pr[-1]["precision"], pr[-1]["recall"]) == (None, 1.0, 0.0)
    best = metrics.best_f_beta(metrics.pr_points(df, "s", "y"), beta=4.0).collect()[0]

    def fb(p, r):
        return 0.0 if p == 0 and r == 0 else 17 * p * r / (16 * p + r)
    assert best["f_beta"] == pytest.approx(max(fb(r["precision"], r["recall"]) for r in pr[:-1]))


def test_confusion_counts(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1), (1, 1)]
    df = spark.createDataFrame(rows, "p int, y int")
    r = metrics.confusion(df, F.col("p"), "y").collect()[0]
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (2, 1, 1, 2)
    assert r["precision"] == pytest.approx(2 / 3) and r["recall"] == pytest.approx(2 / 3)
    empty = metrics.confusion(df.filter("y = 0"), F.col("p"), "y").collect()[0]
    assert empty["recall"] == 0.0 and empty["f1"] == 0.0


def test_stratified_split_has_exact_quotas_and_is_seeded(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id long, y int").repartition(6)
    split = sampling.stratified_split(df, "id", "y", share=0.9, seed=99)
    got = split.collect()
    assert sorted(r["id"] for r in got) == list(range(1, 1001))
    counts = {(r["fold"], r["y"]): 0 for r in got}
    for r in got:
        counts[(r["fold"], r["y"])] += 1
    quotas = sampling.split_quotas({0: 889, 1: 111}, 0.9)
    assert counts[("train", 0)] == quotas[0] and counts[("train", 1)] == quotas[1]
    assert quotas[0] + quotas[1] == 900
    again = {r["id"]: r["fold"] for r in sampling.stratified_split(df.repartition(3), "id", "y",
                                                                   share=0.9, seed=99).collect()}
    assert again == {r["id"]: r["fold"] for r in got}


def test_class_sample_takes_exact_sizes(spark):
    rows = [(i, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, y int")
    out = sampling.class_sample(df, "id", "y", {0: 40, 2: 7}).collect()
    assert sum(1 for r in out if r["y"] == 0) == 40
    assert sum(1 for r in out if r["y"] == 2) == 7
    assert len({r["id"] for r in out}) == 47
    with pytest.raises(ValueError):
        sampling.class_sample(df, "id", "y", {1: 101})


def test_class_weights_are_balanced(spark):
    df = spark.createDataFrame([(0,)] * 90 + [(1,)] * 10, "y int")
    w = {r["y"]: r["weight"] for r in sampling.class_weights(df, "y").collect()}
    assert w[0] == pytest.approx(100 / 180) and w[1] == pytest.approx(100 / 20)


def test_pairwise_correlation_uses_complete_pairs(spark):
    rng = np.random.default_rng(11)
    a = rng.normal(size=300)
    b = 2 * a + rng.normal(scale=0.1, size=300)
    c = rng.normal(size=300)
    rows = []
    for i in range(300):
        rows.append((None if i % 7 == 0 else float(a[i]), None if i % 5 == 0 else float(b[i]),
                     float(c[i]), 4.0))
    df = spark.createDataFrame(rows, "a double, b double, c double, k double")
    got = {(r["col_a"], r["col_b"]): (r["r"], r["n_pairs"])
           for r in prep.pairwise_correlation(df, ["a", "b", "c", "k"]).collect()}
    cols = {"a": 0, "b": 1, "c": 2, "k": 3}
    for x, y in itertools.product(cols, cols):
        pairs = [(r[cols[x]], r[cols[y]]) for r in rows
                 if r[cols[x]] is not None and r[cols[y]] is not None]
        r, n = got[(x, y)]
        assert n == len(pairs)
        if x == y:
            assert r == 1.0
        elif "k" in (x, y):
            assert r is None  # a constant column has no correlation
        else:
            want = np.corrcoef(np.array(pairs).T)[0, 1]
            assert r == pytest.approx(want, abs=1e-9)


def test_correlated_removals_are_greedy_in_order():
    r = {("a", "b"): 0.9, ("b", "a"): 0.9, ("a", "c"): 0.5, ("c", "a"): 0.5,
         ("b", "c"): 0.95, ("c", "b"): 0.95, ("a", "d"): -0.99, ("d", "a"): -0.99}
    out = prep.correlated_removals(["a", "b", "c", "d"], r, threshold=0.8)
    # b goes with a; c stays because b is already gone; a negative r never removes.
    assert [(x, by) for x, by, _ in out] == [("b", "a")]


def test_roll_up_keeps_the_spine_and_defaults(spark):
    spine = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    child = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, None), (9, 1.0)], "id int, v double")
    measures = [Measure("n", F.count(F.lit(1)), default=0, dtype="bigint"),
                Measure("total", F.sum("v"))]
    got = {r["id"]: (r["n"], r["total"]) for r in roll_up(spine, child, "id", measures).collect()}
    # Repeated child rows both count; the orphan key 9 is dropped; key 3 gets the defaults.
    assert got == {1: (2, 10.0), 2: (1, None), 3: (0, None)}


def test_column_helpers(spark):
    df = spark.createDataFrame([(float("nan"), 4.0, 0.0, " Some / label-x "),
                                (2.0, None, 2.0, None)], "a double, b double, c double, s string")
    r = df.select(nan_to_null("a").alias("a"), safe_ratio("b", "c").alias("ratio"),
                  clamp("b", 0.0, 3.0).alias("b"), category_label("s").alias("s")).collect()
    assert r[0]["a"] is None and r[1]["a"] == 2.0
    assert r[0]["ratio"] is None and r[1]["ratio"] is None
    assert r[0]["b"] == 3.0 and r[1]["b"] is None
    assert r[1]["s"] is None and r[0]["s"] is not None


def test_csv_tables_read_like_parquet(spark, sf0001, scratch_dir):
    import os

    from riskroll.plans import history

    # Write every source table as CSV (columns reversed, to show they match by name).
    csv_dir = os.path.join(scratch_dir, "csv")
    from riskroll.sources.schemas import SOURCE_TABLES
    for name in SOURCE_TABLES:
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        # Keep padded category values as they are (the writer trims them by default).
        (df.select(*reversed(df.columns)).coalesce(1).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(csv_dir, f"{name}.csv")))
    from_csv = history.applicant_feature_table(spark, csv_dir).collect()
    from_parquet = history.applicant_feature_table(spark, sf0001).collect()
    key = "SK_ID_CURR"
    a = {r[key]: r for r in from_csv}
    b = {r[key]: r for r in from_parquet}
    assert a.keys() == b.keys()
    for k in b:
        for c, v in b[k].asDict().items():
            w = a[k][c]
            assert (v is None and w is None) or w == pytest.approx(v, rel=1e-12), (k, c)


def test_exact_quantiles_with_a_value_that_most_rows_share(spark):
    values = [0.0] * 700 + [float(v) for v in range(1, 301)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    probs = [0.0, 0.25, 0.6999, 0.7, 0.75, 0.9, 1.0]
    n, got = exact_quantiles(df, ["x"], probs, cap=5)[((), "x")]
    assert n == 1000
    assert got == pytest.approx([_interp_quantile(values, p) for p in probs])


def test_class_sample_never_shrinks(spark, sf0001):
    from riskroll.plans import preparation

    with pytest.raises(ValueError):
        preparation.class_sample(spark, sf0001)
    sizes = preparation.class_sample(spark, sf0001, n_0=20, n_1=3).groupBy("TARGET").count().collect()
    assert {r["TARGET"]: r["count"] for r in sizes} == {0: 20, 1: 3}


def test_composite_key_duplicates(spark, odd_dir):
    from collections import Counter, defaultdict

    from riskroll.plans import profiling
    from riskroll.sources.tables import read_table

    found = {tuple(r)[:3]: tuple(r)[3:] for r in profiling.composite_key_duplicates(spark, odd_dir).collect()}
    want = {}
    for name, key in profiling.COMPOSITE_KEYS.items():
        rows = defaultdict(Counter)
        for r in read_table(spark, odd_dir, name).collect():
            rows[r[key[0]], r[key[1]]][tuple(r)] += 1
        want |= {(name, *k): (sum(c.values()), len(c)) for k, c in rows.items() if sum(c.values()) > 1}
    assert found == want and want


def test_classifier_settings():
    from riskroll.operators.models import build_classifier, check_model

    boosted = build_classifier({"model": "xgb", "hyperparameters": {"reg_alpha": 2, "min_child_weight": 5, "colsample_bytree": 0.6, "tree_method": "hist"}})
    assert (boosted.estimator.l1, boosted.estimator.child_weight, boosted.estimator.column_share) == (2, 5, 0.6)
    assert boosted.notes == ["tree_method=hist is not supported and was not applied"]
    leaves = {"model": "dt", "hyperparameters": {"min_samples_leaf": 0.01}}
    check_model(leaves)
    assert build_classifier(leaves, n_rows=1234).estimator.getMinInstancesPerNode() == 13
    with pytest.raises(ValueError):
        check_model({"model": "svm"})


def test_three_way_split_cuts_one_order_at_exact_quotas(spark):
    df = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(500)], "id long, y int")
    folds = {r["id"]: (r["y"], r["fold"]) for r in sampling.three_way_split(df, "id", "y", seed=3).collect()}
    assert len(folds) == 500
    head = sampling.split_quotas({0: 428, 1: 72}, 0.8)
    middle = sampling.split_quotas({c: n - head[c] for c, n in {0: 428, 1: 72}.items()}, 0.5)
    for c in (0, 1):
        assert list(folds.values()).count((c, "train")) == head[c]
        assert list(folds.values()).count((c, "valid")) == middle[c]
    two = {r["id"]: r["fold"] for r in sampling.stratified_split(df, "id", "y", 0.8, seed=3).collect()}
    assert {i for i, f in two.items() if f == "train"} == {i for i, (_, f) in folds.items() if f == "train"}


def test_histograms_respect_edges_groups_and_missing_values(spark):
    rows = [("a", 0.0, 5.0), ("a", 0.1, 5.0), ("a", 0.3, None), (None, 1.0, None), (None, 3.0, None), (None, 0.7, None)]
    df = spark.createDataFrame(rows, "g string, x double, y double").withColumn("z", F.lit(None).cast("double"))
    got = [(r["column_name"], r["bin"], r["lower"], r["upper"], r["n_rows"]) for r in profile.histograms(df, ["x", "y", "z"], 10).collect()]
    want = []
    for c, lo, hi, values in (("x", 0.0, 3.0, [r[1] for r in rows]), ("y", 4.5, 5.5, [5.0, 5.0])):
        for b in range(10):
            low, high = lo + b * (hi - lo) / 10, lo + (b + 1) * (hi - lo) / 10
            want.append((c, b, low, high, sum(low <= v < high or (b == 9 and v == hi) for v in values)))
    assert sorted(got) == want
    grouped = profile.histograms(df, ["x"], 2, by="g").collect()
    assert {(r["segment"], r["bin"]): r["n_rows"] for r in grouped} == {("a", 0): 2, ("a", 1): 1, (None, 0): 2, (None, 1): 1}


def test_null_counts_of_empty_tables_and_wrong_roles(spark):
    full = spark.createDataFrame([(1.0, "x"), (None, "")], "v double, s string")
    got = {(r["table_name"], r["column_name"]): (r["n_rows"], r["n_null"], r["null_share"])
           for r in profile.column_null_counts({"full": full, "empty": full.limit(0)}).collect()}
    assert got == {("full", "v"): (2, 1, 0.5), ("full", "s"): (2, 0, 0.0), ("empty", "v"): (0, 0, None), ("empty", "s"): (0, 0, None)}
    with pytest.raises(TypeError):
        profile.numeric_profile(full, ["v", "s"])
    with pytest.raises(TypeError):
        profile.nominal_profile(full, ["v"])


def test_sketched_quantiles_are_exact_in_groups_and_with_nulls(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", None]), rng.choice([None, 0.0, rng.gauss(0, 1e6)]), float(rng.randint(0, 3))) for _ in range(20_000)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.999, 1.0]
    for (group, column), (n, got) in exact_quantiles(df, ["x", "y"], probs, by=["g"], cap=50).items():
        values = sorted(v for v in (r["xy".index(column) + 1] for r in rows if (r[0],) == group) if v is not None)
        assert n == len(values) and got == pytest.approx([_interp_quantile(values, p) for p in probs])


def test_a_rank_outside_its_bracket_is_found_in_the_next_pass(spark, monkeypatch):
    from riskroll.operators import quantiles

    monkeypatch.setattr(quantiles, "_sketched_borders", lambda df, by, wanted, counts: {key: [10.0, 20.0] for key in wanted})
    df = spark.range(1000).select(F.col("id").cast("double").alias("x"))
    assert exact_quantiles(df, ["x"], [0.0, 0.5, 1.0], cap=5) == {((), "x"): (1000, [0.0, 499.5, 999.0])}
