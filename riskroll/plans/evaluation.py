"""Jobs that evaluate the external scores as default predictors.

Risk is 1 - score, so a higher risk should mean a default.  Rows with a
missing score are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators import metrics
from riskroll.sources.schemas import LABEL
from riskroll.sources.tables import read_table

EXTERNAL_SCORES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def _risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(score_column, risk, TARGET) for every non-null external score."""
    app = read_table(spark, data_dir, "application_train")
    pairs = F.array(*[F.struct(F.lit(c).alias("score_column"), (1 - F.col(c)).alias("risk"))
                      for c in EXTERNAL_SCORES])
    return (app.select(LABEL, F.explode(pairs).alias("p"))
            .select("p.score_column", "p.risk", LABEL).filter(F.col("risk").isNotNull()))


def _one_risk(spark: SparkSession, data_dir: str, score: str) -> DataFrame:
    app = read_table(spark, data_dir, "application_train")
    return app.select((1 - F.col(score)).alias("risk"), LABEL).filter(F.col("risk").isNotNull())


def external_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC (ties half) of each external score."""
    return metrics.exact_auc(_risks(spark, data_dir), "risk", LABEL, by=["score_column"])


def external_score_auc_binned(spark: SparkSession, data_dir: str, bins: int = 100_000) -> DataFrame:
    """ROC AUC of each external score from binned counts, for very large inputs."""
    return metrics.binned_auc(_risks(spark, data_dir), "risk", LABEL, by=["score_column"], bins=bins)


def classification_report(spark: SparkSession, data_dir: str, score: str = "EXT_SOURCE_2",
                          threshold: float = 0.5) -> DataFrame:
    """Confusion counts and class-1 metrics of risk > threshold."""
    risks = _one_risk(spark, data_dir, score)
    return metrics.confusion(risks, (F.col("risk") > threshold).cast("int"), LABEL)


def roc_curve_points(spark: SparkSession, data_dir: str, score: str = "EXT_SOURCE_2") -> DataFrame:
    """ROC points at every distinct risk, collinear points kept."""
    return metrics.roc_points(_one_risk(spark, data_dir, score), "risk", LABEL)


def precision_recall_points(spark: SparkSession, data_dir: str, score: str = "EXT_SOURCE_2") -> DataFrame:
    """Precision-recall points, positive meaning risk at or above the threshold."""
    return metrics.pr_points(_one_risk(spark, data_dir, score), "risk", LABEL)


def best_fbeta_threshold(spark: SparkSession, data_dir: str, score: str = "EXT_SOURCE_2",
                         beta: float = 4.0) -> DataFrame:
    """The risk threshold with the largest F-beta (beta 4), ties to the lowest threshold."""
    return metrics.best_f_beta(precision_recall_points(spark, data_dir, score), beta)
