-- Nine bureau features per training applicant over the cleaned credits.
WITH latest AS (
    SELECT SK_ID_BUREAU, max(MONTHS_BALANCE) AS m FROM bureau_balance GROUP BY SK_ID_BUREAU
), latest_status AS (
    SELECT b.SK_ID_BUREAU, max(b.STATUS) AS status
    FROM bureau_balance b JOIN latest l ON b.SK_ID_BUREAU = l.SK_ID_BUREAU AND b.MONTHS_BALANCE = l.m
    GROUP BY b.SK_ID_BUREAU
), windowed AS (
    SELECT SK_ID_BUREAU,
           sum(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS count_month_dpd
    FROM bureau_balance WHERE MONTHS_BALANCE > -72 GROUP BY SK_ID_BUREAU
), month_status AS (
    SELECT w.SK_ID_BUREAU, w.count_month_dpd,
           CASE WHEN s.status = 'C' THEN 'Closed' WHEN s.status = 'X' THEN 'Unknown' ELSE 'Active' END AS status_ref
    FROM windowed w JOIN latest_status s USING (SK_ID_BUREAU)
), credits AS (
    SELECT b.SK_ID_CURR, coalesce(m.status_ref, b.CREDIT_ACTIVE) AS st,
           b.DAYS_CREDIT_UPDATE, b.CREDIT_DAY_OVERDUE, b.DAYS_CREDIT_ENDDATE, b.DAYS_ENDDATE_FACT,
           b.AMT_CREDIT_SUM_DEBT,
           CASE WHEN b.CREDIT_DAY_OVERDUE IS NULL AND m.count_month_dpd IS NULL THEN false
                WHEN b.CREDIT_DAY_OVERDUE IS NULL THEN m.count_month_dpd > 0
                WHEN m.count_month_dpd IS NULL THEN b.CREDIT_DAY_OVERDUE > 0
                ELSE greatest(b.CREDIT_DAY_OVERDUE, m.count_month_dpd) > 0 END AS past_due
    FROM bureau b LEFT JOIN month_status m USING (SK_ID_BUREAU)
    WHERE b.CREDIT_CURRENCY = 'currency 1'
      AND b.DAYS_CREDIT_UPDATE > -2190 AND b.DAYS_CREDIT_UPDATE <= 0
), kept AS (
    SELECT * FROM credits WHERE st IN ('Active', 'Closed')
), agg AS (
    SELECT SK_ID_CURR,
           sum(CASE WHEN st = 'Active' THEN 1 ELSE 0 END) AS n_active,
           sum(CASE WHEN st = 'Closed' THEN 1 ELSE 0 END) AS n_closed,
           sum(CASE WHEN st = 'Active' AND past_due THEN 1 ELSE 0 END) AS n_active_pd,
           sum(CASE WHEN st = 'Closed' AND past_due THEN 1 ELSE 0 END) AS n_closed_pd,
           min(DAYS_CREDIT_UPDATE) AS last_days_update,
           coalesce(sum(CREDIT_DAY_OVERDUE), 0) AS total_credit_day_overdue,
           max(DAYS_CREDIT_ENDDATE) AS max_days_credit_enddate,
           min(CASE WHEN st = 'Closed' THEN DAYS_ENDDATE_FACT END) AS min_days_enddate_fact,
           coalesce(sum(AMT_CREDIT_SUM_DEBT), 0.0) AS total_amt_credit_sum_debt
    FROM kept GROUP BY SK_ID_CURR
)
SELECT t.SK_ID_CURR,
       a.SK_ID_CURR IS NOT NULL AS is_bereau_history,
       CAST(coalesce(a.n_active, 0) AS BIGINT) AS cnt_active_loan,
       CAST(a.last_days_update AS BIGINT) AS last_days_update,
       CAST(CASE WHEN a.n_active > 0 THEN a.n_active_pd END AS BIGINT) AS cnt_active_loan_past_due,
       CAST(CASE WHEN a.n_closed > 0 THEN a.n_closed_pd END AS BIGINT) AS cnt_closed_loan_past_due,
       CAST(a.total_credit_day_overdue AS BIGINT) AS total_credit_day_overdue,
       CAST(a.max_days_credit_enddate AS DOUBLE) AS max_days_credit_enddate,
       CAST(a.min_days_enddate_fact AS DOUBLE) AS min_days_enddate_fact,
       CAST(a.total_amt_credit_sum_debt AS DOUBLE) AS total_amt_credit_sum_debt
FROM application_train t LEFT JOIN agg a USING (SK_ID_CURR)
