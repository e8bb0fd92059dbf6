-- Nine previous-application features per training applicant.
WITH p AS (
    SELECT SK_ID_CURR, NAME_CONTRACT_STATUS AS st, DAYS_DECISION, AMT_CREDIT, NFLAG_INSURED_ON_APPROVAL,
           CASE WHEN DAYS_LAST_DUE <= 0 THEN DAYS_LAST_DUE END AS last_due
    FROM previous_application
    WHERE NAME_CONTRACT_TYPE IN ('Consumer loans', 'Cash loans', 'Revolving loans')
      AND FLAG_LAST_APPL_PER_CONTRACT = 'Y'
), agg AS (
    SELECT SK_ID_CURR,
           bool_and(coalesce(st = 'Approved', false)) AS all_approved,
           bool_or(coalesce(st = 'Refused' AND DAYS_DECISION > -270, false)) AS refused,
           bool_or(coalesce(st = 'Canceled' AND DAYS_DECISION > -270, false)) AS canceled,
           max(CASE WHEN st = 'Approved' THEN DAYS_DECISION END) AS latest_loan_approval,
           max(DAYS_DECISION) AS latest_decision,
           max(AMT_CREDIT) AS max_amt_credit,
           min(last_due) AS min_days_last_due,
           bool_or(coalesce(NFLAG_INSURED_ON_APPROVAL <> 0, false)) AS insured
    FROM p GROUP BY SK_ID_CURR
)
SELECT t.SK_ID_CURR,
       a.SK_ID_CURR IS NOT NULL AS is_prev_app_history,
       coalesce(a.all_approved, false) AS is_all_loan_approved,
       coalesce(a.refused, false) AS is_loan_refused_within_curr_period,
       coalesce(a.canceled, false) AS is_loan_canceled_within_curr_period,
       CAST(a.latest_loan_approval AS BIGINT) AS latest_loan_approval,
       CASE WHEN a.latest_loan_approval = 0 THEN NULL
            ELSE CAST(a.latest_decision AS DOUBLE) / a.latest_loan_approval END AS ratio_last_appl_to_last_appr,
       a.max_amt_credit,
       a.min_days_last_due,
       coalesce(a.insured, false) AS is_req_ins_on_appr
FROM application_train t LEFT JOIN agg a USING (SK_ID_CURR)
