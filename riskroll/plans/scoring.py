"""Score applicants with the newest published pipeline and write the predictions.

The features are rebuilt with the recipe's fixed rules and the run's
saved choices; nothing is refitted.  Predictions are written partitioned
by run id, and a rerun replaces only its own partition.  Run as
``python -m riskroll.plans.scoring``.
"""

from __future__ import annotations

import argparse

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators.models import prob_one
from riskroll.plans.preparation import feature_frame
from riskroll.sources.schemas import KEY
from riskroll.sources.store import RunStore


def scored(pipeline: PipelineModel, features: DataFrame, threshold: float, run_id: str) -> DataFrame:
    """SK_ID_CURR, pred (prob > threshold, strictly), prob, run_id for every input row."""
    out = pipeline.transform(features).select(KEY, prob_one().alias("prob"))
    return out.select(KEY, (F.col("prob") > F.lit(threshold)).cast("int").alias("pred"), "prob",
                      F.lit(run_id).alias("run_id"))


def score_applicants(spark: SparkSession, data_dir: str, run_id: str | None = None,
                     store_root: str | None = None) -> DataFrame:
    """Predictions for every application_test applicant under the newest (or given) run."""
    store = RunStore(spark, store_root)
    config = store.config_of(run_id)
    version = config["version"]
    pipeline = PipelineModel.load(store.pipeline_path(version))
    features = feature_frame(spark, data_dir, "application_test", include_ratio=False)
    store.write_predictions(scored(pipeline, features, float(config["probability_threshold"]), version))
    return store.predictions(version).select(KEY, "pred", "prob", "run_id")


def main(argv: list[str] | None = None) -> None:
    from riskroll.session import build_session

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder holding the source tables")
    parser.add_argument("--store", help="run store root (default: spark.riskroll.store.dir)")
    args = parser.parse_args(argv)
    spark = build_session("riskroll-score")
    score_applicants(spark, args.data_dir, store_root=args.store).show()


if __name__ == "__main__":
    main()
