"""Jobs that watch a published model: inputs that shifted since training, and groups for which it errs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators import credit, metrics
from riskroll.operators.drift import column_drift
from riskroll.plans.preparation import feature_frame
from riskroll.plans.training import scores_path
from riskroll.session import checkpoint_dir
from riskroll.sources.schemas import KEY, LABEL, NOMINALS, NUMERICS, STRING_NOMINALS
from riskroll.sources.store import RunStore
from riskroll.sources.tables import read_table


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every application column and history feature differs between training and scoring applicants."""
    checkpoint_dir(spark)
    return column_drift(feature_frame(spark, data_dir), feature_frame(spark, data_dir, "application_test"),
                        NOMINALS + credit.BOOLEAN_FEATURES, NUMERICS + credit.NUMERIC_FEATURES)


def error_by_segment(spark: SparkSession, data_dir: str, run_id: str | None = None,
                     store_root: str | None = None) -> DataFrame:
    """Confusion counts and AUC of a run on its held-out fold, for each value of the text columns.

    The probabilities are those written when the run was evaluated; the categories are taken as
    delivered, also of columns that the model does not use.  Null is a value of its own.
    """
    checkpoint_dir(spark)
    store = RunStore(spark, store_root)
    config = store.config_of(run_id)
    scores = spark.read.parquet(scores_path(store, config["version"])).filter("fold = 'eval'").select(KEY, LABEL, "prob")
    applicants = read_table(spark, data_dir, "application_train").select(KEY, *STRING_NOMINALS)
    # The prefix tells a value from null, which grouping for the AUC does not take.
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias("segment"))
                      for c in STRING_NOMINALS])
    rows = scores.join(applicants, KEY).select(LABEL, "prob", F.inline(pairs))
    by = ["column_name", "segment"]
    predicted = (F.col("prob") > float(config["probability_threshold"])).cast("int")
    return (metrics.confusion(rows, predicted, LABEL, by).join(metrics.exact_auc(rows, "prob", LABEL, by), by)
            .select("column_name", F.expr("IF(segment = '', NULL, substring(segment, 2))").alias("value"), "n_rows",
                    "tn", "fp", "fn", "tp", "precision", "recall", "auc"))
