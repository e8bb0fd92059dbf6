"""End-to-end workflows: streams equal their batch jobs; a trained run scores, reloads and explains."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from riskroll.operators import credit
from riskroll.plans import explain, history, monitoring, scoring, training
from riskroll.sources.keyed import KeyedTable
from riskroll.sources.store import RunStore
from riskroll.sources.tables import read_table
from riskroll.streaming import installments
from riskroll.streaming import scoring as stream_scoring

KEY = "SK_ID_CURR"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(b, abs=1e-12))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payment_stream_equals_batch_and_survives_restart(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    work = os.path.join(scratch_dir, "stream")
    streamed = {r[KEY]: r for r in
                installments.installment_behaviour_stream(spark, data_dir, work, max_files=1).collect()}
    batch = {r[KEY]: r for r in history.installment_behaviour(spark, data_dir).collect()}
    assert streamed.keys() == batch.keys()
    for k, r in batch.items():
        for c in ("mean_day_of_payment_bf_deadline", "ratio_payment_short"):
            assert _close(streamed[k][c], r[c]), (k, c)
    # A second run finds nothing new in the checkpoint and leaves the table as it was.
    again = {r[KEY]: r for r in installments.installment_behaviour_stream(spark, data_dir, work).collect()}
    assert again == streamed


def test_stream_joins_stored_history_without_collecting_it(spark, sf0001, scratch_dir):
    blocks = stream_scoring.frozen_history(spark, sf0001, os.path.join(scratch_dir, "history"), RunStore(spark))
    applicants = read_table(spark, sf0001, "application_test")
    features = credit.assemble(applicants, blocks, with_label=False, include_ratio=False)
    assert "Broadcast" not in _plan(features) and _plan(features).count("SortMergeJoin") == len(blocks)
    assert features.count() == applicants.count()


@pytest.fixture(scope="module")
def trained(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    report = {r["fold"]: r for r in training.train_default_model(spark, data_dir).collect()}
    return data_dir, report


def test_training_reports_each_fold(trained):
    _, report = trained
    assert set(report) == {"train", "eval"}
    for r in report.values():
        assert 0.0 <= r["auc"] <= 1.0
        assert r["n_positive"] <= r["n_rows"]


def test_batch_and_stream_scores_agree(spark, trained):
    data_dir, _ = trained
    batch = {r[KEY]: (r["pred"], r["prob"]) for r in scoring.score_applicants(spark, data_dir).collect()}
    apps = spark.read.parquet(os.path.join(data_dir, "application_test.parquet"))
    assert len(batch) == apps.select(KEY).distinct().count()
    streamed = {r[KEY]: (r["pred"], r["prob"]) for r in
                stream_scoring.score_applicants_stream(spark, data_dir).collect()}
    assert streamed == batch
    threshold = RunStore(spark).latest_config()["probability_threshold"]
    assert all(pred == int(prob > threshold) for pred, prob in batch.values())


def test_every_column_splits_the_held_out_fold_into_segments(spark, trained):
    data_dir, report = trained
    rows = monitoring.error_by_segment(spark, data_dir).collect()
    sums = {}
    for r in rows:
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_rows"]
        own = sums.setdefault(r["column_name"], [0] * 4)
        sums[r["column_name"]] = [a + r[c] for a, c in zip(own, ("tn", "fp", "fn", "tp"))]
    assert len(sums) == 16 and len({tuple(s) for s in sums.values()}) == 1
    assert sum(next(iter(sums.values()))) == report["eval"]["n_rows"]


def test_saved_pipeline_reloads_to_the_same_scores(spark, trained):
    r = training.saved_model_roundtrip(spark).collect()[0]
    assert r["n_rows"] > 0 and r["n_different"] == 0


def test_reasons_join_labels_without_collecting_them(spark, trained):
    reasons = explain.prediction_reasons(spark)
    assert "Broadcast" not in _plan(reasons)
    assert reasons.filter("rank = 1").count() == trained[1]["eval"]["n_rows"]


def test_shap_values_add_up_to_the_model_log_odds(spark, trained):
    store, version, pipeline = explain.load_run(spark)
    shap = (explain.shap_values(spark).groupBy(KEY)
            .agg(F.sum("shap").alias("s"), F.first("base_value").alias("b")))
    scored = (pipeline.transform(spark.read.parquet(store.dataset_path(version))
                                 .filter(F.col("fold") == "eval"))
              .select(KEY, F.col("probability")))
    got = {r[KEY]: r["s"] + r["b"] for r in shap.collect()}
    assert got
    for r in scored.collect():
        p = float(r["probability"][1])
        assert got[r[KEY]] == pytest.approx(math.log(p / (1 - p)), abs=1e-7)


def test_payment_stream_of_a_folder_table_goes_on_with_new_files(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(os.path.join(source, "installments_payments.parquet"))
    table = os.path.join(scratch_dir, "installments_payments.parquet")
    applicants = spark.read.parquet(os.path.join(source, "application_train.parquet"))
    applicants.write.parquet(os.path.join(scratch_dir, "application_train.parquet"))
    work = os.path.join(scratch_dir, "stream")
    for part in range(3):  # each applicant's payments arrive over several runs
        rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == part).repartition(2).write.mode("append").parquet(table)
        streamed = {r[KEY]: r for r in
                    installments.installment_behaviour_stream(spark, scratch_dir, work, max_files=1).collect()}
    batch = {r[KEY]: r for r in history.installment_behaviour(spark, source).collect()}
    assert streamed.keys() == batch.keys()
    assert all(_close(streamed[k][c], r[c]) for k, r in batch.items()
               for c in ("mean_day_of_payment_bf_deadline", "ratio_payment_short"))


def test_streamed_sums_stay_one_row_an_applicant(spark, sf0001, scratch_dir):
    payments = spark.read.parquet(os.path.join(sf0001, "installments_payments.parquet"))
    table, sums = os.path.join(scratch_dir, "installments_payments.parquet"), os.path.join(scratch_dir, "sums")
    for part in range(3):
        payments.filter(F.pmod(F.xxhash64(*payments.columns), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(table)
    installments.run(spark, scratch_dir, sums, os.path.join(scratch_dir, "checkpoint"), max_files=1)
    stored = KeyedTable(spark, sums, KEY)
    rows = lambda df: sorted(map(tuple, df.select(KEY, "n_rows", "n_short").collect()))
    assert len(stored.deliveries()) >= 3 and rows(stored.read()) == rows(installments.running_sums(payments))


def test_importances_are_shares_of_the_models_gain(spark, trained):
    _, _, pipeline = explain.load_run(spark)
    shares = dict(zip(pipeline.stages[-2].selected_names(), pipeline.stages[-1].featureImportances.toArray()))
    found = [(r.feature_name, r.importance, r["rank"]) for r in explain.model_importances(spark).collect()]
    best = sorted(shares.items(), key=lambda p: (-p[1], p[0]))[:20]
    assert sum(shares.values()) == pytest.approx(1) and found == [(n, pytest.approx(v), k + 1) for k, (n, v) in enumerate(best)]


def test_summaries_of_contributions_follow_from_them(spark, trained):
    shap = explain.shap_values(spark).toPandas()
    mean = shap.shap.abs().groupby(shap.feature_name).mean()
    best = sorted(mean.items(), key=lambda p: (-p[1], p[0]))[:20]
    summary = sorted(explain.shap_summary(spark).collect(), key=lambda r: r["rank"])
    assert [(r.feature_name, r.mean_abs_shap) for r in summary] == [(n, pytest.approx(v)) for n, v in best]
    top = shap[shap.feature_name == summary[0].feature_name].dropna()
    assert summary[0].direction == pytest.approx(top.feature_value.corr(top.shap), abs=1e-9)

    feature, partner = summary[0].feature_name, summary[1].feature_name
    low, high = top.feature_value.min(), top.feature_value.max()
    place = ((top.feature_value - low) / ((high - low) / 20)).astype(int).clip(upper=19)
    other = shap[shap.feature_name == partner].set_index(KEY).feature_value
    found = {r.bin: r for r in explain.shap_dependence(spark, feature=feature, partner=partner).collect()}
    assert set(found) == set(place) and sum(r.n_rows for r in found.values()) == len(top)
    for k, rows in top.groupby(place):
        assert found[k].mean_shap == pytest.approx(rows.shap.mean()) and found[k].partner == partner
        mean_other = other[rows[KEY]].mean()
        assert found[k].partner_mean == (None if math.isnan(mean_other) else pytest.approx(mean_other))

    someone = shap[KEY].min()
    own = shap[shap[KEY] == someone]
    reasons = sorted((r for r in explain.prediction_reasons(spark, k=3).collect() if r[KEY] == someone), key=lambda r: r["rank"])
    assert [r.feature_name for r in reasons] == [n for _, n in sorted(zip(-own.shap.abs(), own.feature_name))][:3]
    margin = own.base_value.iloc[0] + own.shap.sum()
    assert reasons[0].margin == pytest.approx(margin) and reasons[0].prob == pytest.approx(1 / (1 + math.exp(-margin)))
