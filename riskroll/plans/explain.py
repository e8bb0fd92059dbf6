"""Explain the published boosted model: importances and per-row tree Shapley values.

All jobs use the newest published run unless a run id is given.  The
explained rows are that run's 'eval' fold, read back from the run's
dataset, so the explanation grows with the data like the model does.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskroll.operators import treeshap
from riskroll.sources.schemas import KEY, LABEL
from riskroll.sources.store import RunStore

TOP = 20


def load_run(spark: SparkSession, run_id: str | None = None, store_root: str | None = None):
    store = RunStore(spark, store_root)
    version = run_id or store.latest_config()["version"]
    return store, version, PipelineModel.load(store.pipeline_path(version))


def _stage_path(store: RunStore, version: str, pipeline: PipelineModel, index: int) -> str:
    digits = len(str(len(pipeline.stages)))
    return os.path.join(store.pipeline_path(version), "stages",
                        f"{index:0{digits}d}_{pipeline.stages[index].uid}")


def model_importances(spark: SparkSession, data_dir: str | None = None, run_id: str | None = None,
                      store_root: str | None = None) -> DataFrame:
    """The 20 inputs with the largest share of the boosted model's total split gain."""
    _, _, pipeline = load_run(spark, run_id, store_root)
    selector, model = pipeline.stages[-2], pipeline.stages[-1]
    names = selector.selected_names()
    imp = [float(v) for v in model.featureImportances.toArray()]
    ranked = sorted(zip(names, imp), key=lambda p: (-p[1], p[0]))[:TOP]
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(ranked)],
                                 "feature_name string, importance double, rank int")


def explained_rows(spark: SparkSession, store: RunStore, version: str, pipeline: PipelineModel,
                   fold: str = "eval") -> DataFrame:
    """The fold's rows with the selected model input and the raw (null-keeping) values."""
    data = spark.read.parquet(store.dataset_path(version)).filter(F.col("fold") == fold)
    matrix, selector = pipeline.stages[-3:-1]
    prepared = PipelineModel(stages=pipeline.stages[:-1]).transform(data)
    raw = matrix.raw_values()
    picked = selector.getOrDefault("indices")
    return prepared.select(KEY, LABEL, "selected",
                           *[raw[i].alias(f"_raw{j}") for j, i in enumerate(picked)])


def shap_values(spark: SparkSession, data_dir: str | None = None, run_id: str | None = None,
                store_root: str | None = None, fold: str = "eval") -> DataFrame:
    """Per explained applicant and selected feature: value, log-odds contribution and base value."""
    store, version, pipeline = load_run(spark, run_id, store_root)
    names = pipeline.stages[-2].selected_names()
    explainer = treeshap.explainer_from_saved(spark, _stage_path(store, version, pipeline, len(pipeline.stages) - 1),
                                              len(names), output_scale=2.0)
    rows = explained_rows(spark, store, version, pipeline, fold)
    return treeshap.explain(rows, KEY, "selected", [f"_raw{j}" for j in range(len(names))],
                            names, explainer)


def _pearson(x: str, y: str) -> F.Column:
    """Pearson r over rows where both are present; null below two rows or for a constant."""
    sxx, syy = F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0),
                  F.regr_sxy(y, x) / F.sqrt(sxx * syy))


def shap_summary(spark: SparkSession, data_dir: str | None = None, run_id: str | None = None,
                 store_root: str | None = None) -> DataFrame:
    """Top 20 features by mean |shap|, with the correlation of value and contribution."""
    shap = shap_values(spark, data_dir, run_id, store_root)
    per = shap.groupBy("feature_name").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"),
                                           _pearson("feature_value", "shap").alias("direction"))
    return (per.orderBy(F.desc("mean_abs_shap"), F.asc("feature_name")).limit(TOP)
            .withColumn("rank", F.row_number().over(
                Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature_name"))).cast("int"))
            .select("feature_name", "rank", "mean_abs_shap", "direction"))


def shap_dependence(spark: SparkSession, data_dir: str | None = None, feature: str = "EXT_SOURCE_2",
                    partner: str = "EXT_SOURCE_3", bins: int = 20, run_id: str | None = None,
                    store_root: str | None = None) -> DataFrame:
    """Mean contribution of one feature per value bin, with a partner feature's mean per bin.

    ``partner='auto'`` picks the other feature whose value correlates most
    with the feature's contribution inside the bins (summed |r|, ties by name).
    """
    shap = shap_values(spark, data_dir, run_id, store_root).cache()
    own = shap.filter((F.col("feature_name") == feature) & F.col("feature_value").isNotNull())
    bounds = own.agg(F.min("feature_value").alias("lo"), F.max("feature_value").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "partner string, bin int, lower double, upper double, "
                                         "n_rows bigint, mean_shap double, partner_mean double")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("feature_value") - lo) / width), F.lit(bins - 1)).cast("int")
    own = own.select(KEY, b.alias("bin"), "shap")
    others = shap.filter(F.col("feature_name") != feature).select(
        KEY, F.col("feature_name").alias("partner"), F.col("feature_value").alias("pv"))
    if partner == "auto":
        # Both sides hold one row per (applicant, feature): the join is applicants x features.
        fit = (own.join(others, KEY).groupBy("partner", "bin").agg(_pearson("pv", "shap").alias("r"))
               .groupBy("partner").agg(F.sum(F.abs(F.coalesce("r", F.lit(0.0)))).alias("score")))
        best = fit.orderBy(F.desc("score"), F.asc("partner")).first()
        partner = best["partner"] if best else None
    chosen = others.filter(F.col("partner") == F.lit(partner)).select(KEY, "pv")
    out = (own.join(chosen, KEY, "left").groupBy("bin")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("shap").alias("mean_shap"),
                F.avg("pv").alias("partner_mean")))
    return out.select(F.lit(partner).cast("string").alias("partner"), "bin",
                      (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                      (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                      "n_rows", "mean_shap", "partner_mean")


def prediction_reasons(spark: SparkSession, data_dir: str | None = None, k: int = 10,
                       run_id: str | None = None, store_root: str | None = None) -> DataFrame:
    """Per explained applicant: base value, prediction, label and the k largest contributions."""
    store, version, _ = load_run(spark, run_id, store_root)
    shap = shap_values(spark, data_dir, run_id, store_root)
    # One row per applicant, in so small files that Spark would collect them on the driver and broadcast them.
    labels = spark.read.parquet(store.dataset_path(version)).select(KEY, LABEL).hint("merge")
    # Windows per applicant hold one row per model feature: bounded by the feature count.
    per_key = Window.partitionBy(KEY)
    ordered = per_key.orderBy(F.desc(F.abs("shap")), F.asc("feature_name"))
    ranked = (shap.withColumn("margin", F.col("base_value") + F.sum("shap").over(per_key))
              .withColumn("rank", F.row_number().over(ordered).cast("int"))
              .filter(F.col("rank") <= k))
    return (ranked.join(labels, KEY)
            .select(KEY, "rank", "feature_name", "feature_value", "shap", "base_value", "margin",
                    (1 / (1 + F.exp(-F.col("margin")))).alias("prob"), LABEL))
