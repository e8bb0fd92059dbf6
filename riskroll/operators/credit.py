"""The credit feature recipe: history tables rolled up to one row per applicant.

Each history table is cleaned with fixed rules, aggregated per applicant
in one pass, and left-joined to the applicant spine with its no-history
defaults.  Nothing here is learned from data, so training and scoring
build their features with the same code.

Feature names keep the spellings the downstream model artefacts use
(for example ``is_bereau_history``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.functions.columns import clamp, is_true, positive_to_null, safe_ratio
from riskroll.operators.rollup import Measure, aggregate, attach
from riskroll.sources.schemas import KEY, LABEL


@dataclass(frozen=True)
class CreditParams:
    """Windows, tolerances and category sets of the recipe."""

    month_window: int = 72            # bureau and POS months kept: MONTHS_BALANCE > -72
    update_window_days: int = 2190    # bureau updates kept: -2190 < DAYS_CREDIT_UPDATE <= 0
    decision_window_days: int = 270   # recent refusals / cancellations: DAYS_DECISION > -270
    payment_tolerance: float = 1e-3   # paid vs due tolerance
    delay_clamp_days: int = 31        # payment delay clamped to [-31, 31]
    currency: str = "currency 1"
    contract_types: tuple[str, ...] = ("Consumer loans", "Cash loans", "Revolving loans")
    drop_inconsistent_enddate: bool = False  # drop Active with end < 0 and Closed with end >= 0


DEFAULT_PARAMS = CreditParams()

# Monthly statuses that mean a payment delay band.
DELINQUENT_STATUSES = ["1", "2", "3", "4", "5"]

# Day-offset columns of previous applications where a positive value means "not applicable".
PREVIOUS_DAY_COLUMNS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
                        "DAYS_LAST_DUE", "DAYS_TERMINATION"]

BUREAU_FEATURES = ["is_bereau_history", "cnt_active_loan", "last_days_update",
                   "cnt_active_loan_past_due", "cnt_closed_loan_past_due",
                   "total_credit_day_overdue", "max_days_credit_enddate",
                   "min_days_enddate_fact", "total_amt_credit_sum_debt"]
PREVIOUS_FEATURES = ["is_prev_app_history", "is_all_loan_approved",
                     "is_loan_refused_within_curr_period", "is_loan_canceled_within_curr_period",
                     "latest_loan_approval", "ratio_last_appl_to_last_appr", "max_amt_credit",
                     "min_days_last_due", "is_req_ins_on_appr"]
POS_FEATURES = ["cnt_mth_past_due"]
INSTALMENT_FEATURES = ["mean_day_of_payment_bf_deadline", "ratio_payment_short"]
RATIO_FEATURES = ["ratio_max_amt_credit"]
HISTORY_FEATURES = (BUREAU_FEATURES + PREVIOUS_FEATURES + POS_FEATURES + INSTALMENT_FEATURES
                    + RATIO_FEATURES)
BOOLEAN_FEATURES = ["is_bereau_history", "is_prev_app_history", "is_all_loan_approved",
                    "is_loan_refused_within_curr_period", "is_loan_canceled_within_curr_period",
                    "is_req_ins_on_appr"]
NUMERIC_FEATURES = [f for f in HISTORY_FEATURES if f not in BOOLEAN_FEATURES]


# ---------------------------------------------------------------- bureau

def bureau_month_status(bureau_balance: DataFrame, params: CreditParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per credit with a month inside the window.

    ``month_latest_update`` is the latest month over all rows; ``status_ref``
    maps that month's status (greatest string on ties, null last) to
    Closed / Unknown / Active; ``count_month_dpd`` counts delinquent rows in
    the window, repeats included.
    """
    in_window = F.col("MONTHS_BALANCE") > -params.month_window
    text = F.col("STATUS")
    # Statuses in string order, null lowest.  Month and place make one number, whose maximum needs no sort of the rows.
    place = (F.when(text > "X", 5).when(text == "X", 4).when(text > "C", 3).when(text == "C", 2)
             .when(text.isNotNull(), 1).otherwise(0))
    agg = bureau_balance.groupBy("SK_ID_BUREAU").agg(
        F.max(F.col("MONTHS_BALANCE").cast("bigint") * 8 + place).alias("_latest"),
        F.count_if(in_window & text.isin(DELINQUENT_STATUSES)).alias("count_month_dpd"),
        F.count_if(in_window).alias("_n_in_window"),
    )
    latest_place = F.col("_latest").bitwiseAND(7)
    status = F.when(latest_place == 2, "Closed").when(latest_place == 4, "Unknown").otherwise("Active")
    return (agg.filter(F.col("_n_in_window") > 0)
            .select("SK_ID_BUREAU", F.shiftright("_latest", 3).alias("month_latest_update"),
                    status.alias("status_ref"), "count_month_dpd"))


def bureau_credits_clean(bureau: DataFrame, month_status: DataFrame,
                         applicants: DataFrame | None = None,
                         params: CreditParams = DEFAULT_PARAMS) -> DataFrame:
    """Credits in the home currency, recently updated, Active or Closed after reconciliation.

    ``applicants`` (a frame holding SK_ID_CURR) scopes the credits with a
    semi join; leave it out when a later left join to the spine scopes them.
    """
    upd = F.col("DAYS_CREDIT_UPDATE")
    credits = bureau.filter((F.col("CREDIT_CURRENCY") == params.currency)
                            & (upd > -params.update_window_days) & (upd <= 0))
    if applicants is not None:
        credits = credits.join(applicants.select(KEY), on=KEY, how="left_semi")
    credits = credits.join(month_status.select("SK_ID_BUREAU", "status_ref", "count_month_dpd"),
                           on="SK_ID_BUREAU", how="left")
    status = F.coalesce(F.col("status_ref"), F.col("CREDIT_ACTIVE"))
    credits = credits.withColumn("credit_status", status).filter(
        F.col("credit_status").isin("Active", "Closed"))
    if params.drop_inconsistent_enddate:
        end = F.col("DAYS_CREDIT_ENDDATE")
        bad = (((F.col("credit_status") == "Active") & (end < 0))
               | ((F.col("credit_status") == "Closed") & (end >= 0)))
        credits = credits.filter(~is_true(bad))
    return credits.select("SK_ID_BUREAU", KEY, "credit_status", "count_month_dpd",
                          "DAYS_CREDIT_UPDATE", "CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE",
                          "DAYS_ENDDATE_FACT", "AMT_CREDIT_SUM_DEBT")


def bureau_measures() -> list[Measure]:
    active = F.col("credit_status") == "Active"
    closed = F.col("credit_status") == "Closed"
    past_due = is_true(F.greatest(F.col("CREDIT_DAY_OVERDUE"), F.col("count_month_dpd")) > 0)
    n_active = F.count_if(active)
    n_closed = F.count_if(closed)
    return [
        Measure("is_bereau_history", F.lit(True), default=False),
        Measure("cnt_active_loan", n_active, default=0, dtype="bigint"),
        Measure("last_days_update", F.min("DAYS_CREDIT_UPDATE")),
        Measure("cnt_active_loan_past_due", F.when(n_active > 0, F.count_if(active & past_due))),
        Measure("cnt_closed_loan_past_due", F.when(n_closed > 0, F.count_if(closed & past_due))),
        Measure("total_credit_day_overdue",
                F.coalesce(F.sum("CREDIT_DAY_OVERDUE"), F.lit(0).cast("bigint"))),
        Measure("max_days_credit_enddate", F.max("DAYS_CREDIT_ENDDATE")),
        Measure("min_days_enddate_fact", F.min(F.when(closed, F.col("DAYS_ENDDATE_FACT")))),
        Measure("total_amt_credit_sum_debt",
                F.coalesce(F.sum("AMT_CREDIT_SUM_DEBT"), F.lit(0.0))),
    ]


# ------------------------------------------------------- previous loans

def previous_applications_clean(prev: DataFrame, params: CreditParams = DEFAULT_PARAMS) -> DataFrame:
    """Last application per contract of the three loan types; positive day offsets nulled."""
    kept = prev.filter(F.col("NAME_CONTRACT_TYPE").isin(*params.contract_types)
                       & (F.col("FLAG_LAST_APPL_PER_CONTRACT") == "Y"))
    return kept.select(
        "SK_ID_PREV", KEY, "NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS", "DAYS_DECISION",
        "AMT_CREDIT", "NFLAG_INSURED_ON_APPROVAL",
        *[positive_to_null(c).alias(c) for c in PREVIOUS_DAY_COLUMNS])


def previous_measures(params: CreditParams = DEFAULT_PARAMS) -> list[Measure]:
    status = F.col("NAME_CONTRACT_STATUS")
    approved = status == "Approved"
    recent = F.col("DAYS_DECISION") > -params.decision_window_days
    latest_approval = F.max(F.when(approved, F.col("DAYS_DECISION")))
    return [
        Measure("is_prev_app_history", F.lit(True), default=False),
        Measure("is_all_loan_approved", F.bool_and(is_true(approved)), default=False),
        Measure("is_loan_refused_within_curr_period",
                F.bool_or(is_true((status == "Refused") & recent)), default=False),
        Measure("is_loan_canceled_within_curr_period",
                F.bool_or(is_true((status == "Canceled") & recent)), default=False),
        Measure("latest_loan_approval", latest_approval),
        Measure("ratio_last_appl_to_last_appr", safe_ratio(F.max("DAYS_DECISION"), latest_approval)),
        Measure("max_amt_credit", F.max("AMT_CREDIT")),
        Measure("min_days_last_due", F.min("DAYS_LAST_DUE")),
        Measure("is_req_ins_on_appr",
                F.bool_or(is_true(F.col("NFLAG_INSURED_ON_APPROVAL") != 0)), default=False),
    ]


# ------------------------------------------------------ point of sale

def pos_in_window(pos: DataFrame, params: CreditParams = DEFAULT_PARAMS) -> DataFrame:
    return pos.filter(F.col("MONTHS_BALANCE") > -params.month_window)


def pos_measures() -> list[Measure]:
    # Rows are counted, not distinct months; no row in the window leaves null.
    return [Measure("cnt_mth_past_due", F.count_if(F.col("SK_DPD") > 0))]


# -------------------------------------------------------- instalments

INSTALMENT_COLUMNS = ["SK_ID_PREV", KEY, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER",
                      "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT"]


def instalment_rows(payments: DataFrame, params: CreditParams = DEFAULT_PARAMS) -> DataFrame:
    """Complete payment rows with the capped paid amount and the clamped delay."""
    complete = payments.dropna(how="any", subset=INSTALMENT_COLUMNS)
    due = F.col("AMT_INSTALMENT")
    paid = F.when(F.col("AMT_PAYMENT") - due > params.payment_tolerance, due).otherwise(
        F.col("AMT_PAYMENT"))
    delay = clamp(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT"),
                  -params.delay_clamp_days, params.delay_clamp_days)
    short = (paid - due < -params.payment_tolerance).cast("double")
    return complete.select(KEY, delay.alias("_delay"), short.alias("_short"))


def instalment_measures() -> list[Measure]:
    return [Measure("mean_day_of_payment_bf_deadline", F.avg("_delay")),
            Measure("ratio_payment_short", F.avg("_short"))]


# ------------------------------------------------------------ tables

def spine_of(applications: DataFrame, with_label: bool) -> DataFrame:
    cols = [KEY, LABEL] if with_label else [KEY]
    return applications.select(*cols)


def bureau_features(applications: DataFrame, bureau: DataFrame, bureau_balance: DataFrame,
                    params: CreditParams = DEFAULT_PARAMS) -> DataFrame:
    credits = bureau_credits_clean(bureau, bureau_month_status(bureau_balance, params), None, params)
    m = bureau_measures()
    return attach(applications.select(KEY), KEY, [(aggregate(credits, KEY, m), m)])


def previous_application_features(applications: DataFrame, prev: DataFrame,
                                  params: CreditParams = DEFAULT_PARAMS) -> DataFrame:
    m = previous_measures(params)
    block = aggregate(previous_applications_clean(prev, params), KEY, m)
    return attach(applications.select(KEY), KEY, [(block, m)])


def pos_cash_past_due(applications: DataFrame, pos: DataFrame,
                      params: CreditParams = DEFAULT_PARAMS) -> DataFrame:
    m = pos_measures()
    return attach(applications.select(KEY), KEY, [(aggregate(pos_in_window(pos, params), KEY, m), m)])


def installment_behaviour(applications: DataFrame, payments: DataFrame,
                          params: CreditParams = DEFAULT_PARAMS) -> DataFrame:
    m = instalment_measures()
    block = aggregate(instalment_rows(payments, params), KEY, m)
    return attach(applications.select(KEY), KEY, [(block, m)])


def credit_to_previous_ratio(applications: DataFrame, prev: DataFrame,
                             params: CreditParams = DEFAULT_PARAMS) -> DataFrame:
    m = [Measure("max_amt_credit", F.max("AMT_CREDIT"))]
    block = aggregate(previous_applications_clean(prev, params), KEY, m)
    out = attach(applications.select(KEY, "AMT_CREDIT"), KEY, [(block, m)])
    return out.select(KEY, safe_ratio("AMT_CREDIT", "max_amt_credit").alias("ratio_max_amt_credit"))


def history_blocks(bureau: DataFrame, bureau_balance: DataFrame, prev: DataFrame,
                   pos: DataFrame, payments: DataFrame,
                   params: CreditParams = DEFAULT_PARAMS) -> list[tuple[DataFrame, list[Measure]]]:
    """The four history tables aggregated to one row per applicant, with their measures.

    Every table is aggregated before any join, so repeated, orphan or
    out-of-spine rows never change a spine's row count.
    """
    credits = bureau_credits_clean(bureau, bureau_month_status(bureau_balance, params), None, params)
    return [
        (aggregate(credits, KEY, bureau_measures()), bureau_measures()),
        (aggregate(previous_applications_clean(prev, params), KEY, previous_measures(params)),
         previous_measures(params)),
        (aggregate(pos_in_window(pos, params), KEY, pos_measures()), pos_measures()),
        (aggregate(instalment_rows(payments, params), KEY, instalment_measures()),
         instalment_measures()),
    ]


def assemble(applications: DataFrame, blocks: list[tuple[DataFrame, list[Measure]]], *,
             with_label: bool = True, include_ratio: bool = True,
             keep_application_columns: bool = False) -> DataFrame:
    """Attach aggregated history blocks to an applicant spine (batch or streaming)."""
    spine_cols = [KEY, LABEL] if with_label else [KEY]
    if keep_application_columns:
        spine_cols = spine_cols + [c for c in applications.columns if c not in spine_cols]
    spine = applications.select(*spine_cols, F.col("AMT_CREDIT").alias("_amt_credit"))
    out = attach(spine, KEY, blocks)
    cols = [F.col(c) for c in spine_cols] + [F.col(c) for c in HISTORY_FEATURES[:-1]]
    if include_ratio:
        cols.append(safe_ratio("_amt_credit", "max_amt_credit").alias("ratio_max_amt_credit"))
    return out.select(*cols)


def applicant_features(applications: DataFrame, bureau: DataFrame, bureau_balance: DataFrame,
                       prev: DataFrame, pos: DataFrame, payments: DataFrame, *,
                       with_label: bool = True, include_ratio: bool = True,
                       keep_application_columns: bool = False,
                       params: CreditParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per applicant with the engineered history features."""
    blocks = history_blocks(bureau, bureau_balance, prev, pos, payments, params)
    return assemble(applications, blocks, with_label=with_label, include_ratio=include_ratio,
                    keep_application_columns=keep_application_columns)
