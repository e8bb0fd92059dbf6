"""Jobs that roll the history tables up to applicant features.

Each function takes the session and the folder holding the source tables
and returns a lazy DataFrame; nothing is collected.  The applicant spine
is application_train unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators import credit
from riskroll.sources.schemas import KEY
from riskroll.sources.tables import read_table


def bureau_month_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest month, status at that month and delinquent months per bureau credit."""
    return credit.bureau_month_status(read_table(spark, data_dir, "bureau_balance"))


def bureau_credits_clean(spark: SparkSession, data_dir: str,
                         applicants: str = "application_train") -> DataFrame:
    """Bureau credits of the applicants after currency, update-window and status rules."""
    months = credit.bureau_month_status(read_table(spark, data_dir, "bureau_balance"))
    return credit.bureau_credits_clean(read_table(spark, data_dir, "bureau"), months,
                                       read_table(spark, data_dir, applicants))


def bureau_features(spark: SparkSession, data_dir: str,
                    applicants: str = "application_train") -> DataFrame:
    """The nine bureau features per applicant."""
    return credit.bureau_features(read_table(spark, data_dir, applicants),
                                  read_table(spark, data_dir, "bureau"),
                                  read_table(spark, data_dir, "bureau_balance"))


def previous_applications_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-per-contract previous applications of the three loan types."""
    return credit.previous_applications_clean(read_table(spark, data_dir, "previous_application"))


def previous_application_features(spark: SparkSession, data_dir: str,
                                  applicants: str = "application_train") -> DataFrame:
    """The nine previous-application features per applicant."""
    return credit.previous_application_features(read_table(spark, data_dir, applicants),
                                                read_table(spark, data_dir, "previous_application"))


def pos_cash_past_due(spark: SparkSession, data_dir: str,
                      applicants: str = "application_train") -> DataFrame:
    """Past-due point-of-sale rows within six years per applicant."""
    return credit.pos_cash_past_due(read_table(spark, data_dir, applicants),
                                    read_table(spark, data_dir, "pos_cash_balance"))


def installment_behaviour(spark: SparkSession, data_dir: str,
                          applicants: str = "application_train") -> DataFrame:
    """Mean clamped payment delay and short-payment share per applicant."""
    return credit.installment_behaviour(read_table(spark, data_dir, applicants),
                                        read_table(spark, data_dir, "installments_payments"))


def credit_to_previous_ratio(spark: SparkSession, data_dir: str,
                             applicants: str = "application_train") -> DataFrame:
    """Requested credit over the largest previous credit, per applicant."""
    return credit.credit_to_previous_ratio(read_table(spark, data_dir, applicants),
                                           read_table(spark, data_dir, "previous_application"))


def feature_table(spark: SparkSession, data_dir: str, applicants: str = "application_train",
                  include_ratio: bool = True,
                  params: credit.CreditParams = credit.DEFAULT_PARAMS) -> DataFrame:
    """All engineered history features for the applicants of one application table."""
    with_label = applicants == "application_train"
    return credit.applicant_features(
        read_table(spark, data_dir, applicants), read_table(spark, data_dir, "bureau"),
        read_table(spark, data_dir, "bureau_balance"),
        read_table(spark, data_dir, "previous_application"),
        read_table(spark, data_dir, "pos_cash_balance"),
        read_table(spark, data_dir, "installments_payments"),
        with_label=with_label, include_ratio=include_ratio, params=params)


def applicant_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per training applicant: label plus the 22 history features."""
    return feature_table(spark, data_dir, "application_train")


def scoring_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scoring applicant with the 22 history features, built as for training."""
    return feature_table(spark, data_dir, "application_test")


def applicant_payment_timeline(spark: SparkSession, data_dir: str,
                               applicant: int = 100000) -> DataFrame:
    """Every payment row of one applicant in time order, with its position.

    The key filter is pushed into the scan.  One applicant can hold a large
    share of all payments, so positions come from a range-partitioned sort
    with per-partition offsets rather than a window over that one key.
    """
    from riskroll.operators.ranking import global_positions

    rows = read_table(spark, data_dir, "installments_payments").filter(F.col(KEY) == applicant)
    order = [F.col(c).asc_nulls_last() for c in
             ("DAYS_INSTALMENT", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "DAYS_ENTRY_PAYMENT",
              "AMT_PAYMENT")]
    return global_positions(rows, order, "position").select("position", *credit.INSTALMENT_COLUMNS)
