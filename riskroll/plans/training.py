"""Train the default classifier end to end and publish it as one versioned run.

Steps: build the training features from the six raw tables, clean the
applications and prune correlated and sparse columns over all training
applicants, split 90/10 (exact class quotas, seed 99), fit the model
matrix, the top-N selector and the configured classifier on the train
fold, evaluate both folds, save everything under the run id and publish
the scoring config last.  Run as ``python -m riskroll.plans.training``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll import build_id
from riskroll.operators import metrics, prep, sampling
from riskroll.operators.matrix import ModelMatrix, TopFeatureSelector
from riskroll.operators.models import DEFAULT_TRAINING_CONFIG, build_classifier, check_model, prob_one
from riskroll.plans.preparation import training_choices
from riskroll.sources.schemas import KEY, LABEL
from riskroll.sources.store import RunStore, source_name

SCORING_THRESHOLD = 0.4   # published with the run, used by scoring
REPORT_THRESHOLD = 0.5    # used by the evaluation report

_METRICS_SCHEMA = ("run_id string, fold string, n_rows bigint, n_positive bigint, auc double, "
                   "accuracy double, precision double, recall double, f1 double")


def fit_run(spark: SparkSession, data_dir: str, store: RunStore, run_id: str,
            config: dict | None = None, seed: int = 99,
            handle_outliers: bool = False) -> tuple[PipelineModel, DataFrame, dict]:
    """Fit and save the pipeline of one run; returns it, the written folds and the run state."""
    config = config or DEFAULT_TRAINING_CONFIG
    check_model(config)  # an unknown model name fails before any work is done
    table, choices = training_choices(spark, data_dir, handle_outliers)
    dropper = prep.ColumnDropper(dropCols=choices.dropped())
    prepared = dropper.transform(choices.cleaner.transform(table))
    folds = sampling.stratified_split(prepared, KEY, LABEL, 0.9, seed, ("train", "eval"))
    folds.write.mode("overwrite").partitionBy("fold").parquet(store.dataset_path(run_id))
    data = spark.read.parquet(store.dataset_path(run_id))
    train = data.filter(F.col("fold") == "train")

    matrix = ModelMatrix(numericCols=choices.numeric(), stringCols=choices.strings()).fit(train)
    m_train = matrix.transform(train)
    selector = TopFeatureSelector(nFeatures=int(config.get("n_features", 45)),
                                  featureNames=matrix.feature_names(), seed=seed).fit(m_train)
    s_train = sampling.weight_column(selector.transform(m_train), LABEL, "weight")
    spec = build_classifier(config, "selected", LABEL, "weight", seed, n_rows=s_train.count())
    classifier = spec.estimator.fit(s_train)
    pipeline = PipelineModel(stages=[*([choices.capper] if choices.capper else []), choices.cleaner, dropper, matrix, selector, classifier])
    pipeline.write().overwrite().save(store.pipeline_path(run_id))

    state = {
        "run_id": run_id, "source": source_name(data_dir), "config": config,
        "unsupported_settings": spec.notes,
        "roles": {"numeric": choices.numeric(), "string": choices.strings()},
        "dropped": {"listed": choices.cleaner.getOrDefault("listedDrops"),
                    "near_constant": choices.cleaner.getOrDefault("nearConstant"),
                    "correlated": [c for c, _, _ in choices.correlated],
                    "sparse": [c for c, _, gone in choices.sparse if gone]},
        "fences": choices.capper.getOrDefault("fences") if choices.capper else {},
        "categories": choices.cleaner.getOrDefault("frequentValues"),
        "vocabulary": matrix.getOrDefault("vocabulary"),
        "selected_features": selector.selected_names(),
    }
    store.write_json(os.path.join(store.run_dir(run_id), "state"), state)
    return pipeline, data, state


def scores_path(store: RunStore, run_id: str) -> str:
    return os.path.join(store.run_dir(run_id), "scores")


def evaluate(pipeline: PipelineModel, data: DataFrame, run_id: str, path: str) -> DataFrame:
    """Per fold: exact quotas, exact AUC and class-1 metrics at prob > 0.5.

    The probabilities are written to path, as the pipeline gave them before it was saved.
    """
    pipeline.transform(data).select(KEY, "fold", LABEL, prob_one().alias("prob")).write.parquet(path)
    scored = data.sparkSession.read.parquet(path)
    auc = metrics.exact_auc(scored, "prob", LABEL, by=["fold"])
    rep = metrics.confusion(scored, (F.col("prob") > REPORT_THRESHOLD).cast("int"), LABEL, by=["fold"])
    return (auc.join(rep, "fold")
            .select(F.lit(run_id).alias("run_id"), "fold", "n_rows", "n_positive", "auc",
                    "accuracy", "precision", "recall", "f1"))


def train_default_model(spark: SparkSession, data_dir: str, config: dict | None = None,
                        seed: int = 99, store_root: str | None = None, handle_outliers: bool = False) -> DataFrame:
    """Train, evaluate, save and publish one run; one metrics row per fold.

    The outlier fences of handle_outliers are saved with the pipeline, so scoring applies the same.
    """
    store = RunStore(spark, store_root)
    run_id = store.new_run()
    pipeline, data, state = fit_run(spark, data_dir, store, run_id, config, seed, handle_outliers)
    report = evaluate(pipeline, data, run_id, scores_path(store, run_id)).collect()
    eval_auc = next((r["auc"] for r in report if r["fold"] == "eval"), None)
    store.append_history([(run_id, eval_auc, state["source"])],
                         "run_id string, eval_auc double, source string")
    store.publish(run_id, SCORING_THRESHOLD, source=state["source"], build=build_id())
    return spark.createDataFrame([tuple(r) for r in report], _METRICS_SCHEMA)


def main(argv: list[str] | None = None) -> None:
    from riskroll.session import build_session

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder holding the source tables")
    parser.add_argument("--store", help="run store root (default: spark.riskroll.store.dir)")
    args = parser.parse_args(argv)
    spark = build_session("riskroll-train")
    train_default_model(spark, args.data_dir, store_root=args.store).show(truncate=False)


if __name__ == "__main__":
    main()


def saved_model_roundtrip(spark: SparkSession, data_dir: str | None = None, run_id: str | None = None,
                          store_root: str | None = None) -> DataFrame:
    """Load a run's saved pipeline in a new session and compare its eval scores with those before saving.

    Returns one row: eval applicants scored and how many probabilities differ at all.
    """
    store = RunStore(spark, store_root)
    version = run_id or store.latest_config()["version"]
    loaded = PipelineModel.read().session(spark.newSession()).load(store.pipeline_path(version))
    rows = spark.read.parquet(store.dataset_path(version)).filter(F.col("fold") == "eval")
    a = spark.read.parquet(scores_path(store, version)).filter(F.col("fold") == "eval").select(KEY, F.col("prob").alias("p_before"))
    b = loaded.transform(rows).select(KEY, prob_one().alias("p_after"))
    return (a.join(b, KEY, "full_outer")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(~F.col("p_before").eqNullSafe(F.col("p_after"))).alias("n_different")))
