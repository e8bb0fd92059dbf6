-- Bureau credits of training applicants: currency 1, -2190 < update <= 0,
-- reconciled status Active or Closed.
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
    SELECT b.*, m.status_ref, m.count_month_dpd AS cmd
    FROM bureau b LEFT JOIN month_status m USING (SK_ID_BUREAU)
    WHERE b.SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train)
      AND b.CREDIT_CURRENCY = 'currency 1'
      AND b.DAYS_CREDIT_UPDATE > -2190 AND b.DAYS_CREDIT_UPDATE <= 0
)
SELECT SK_ID_BUREAU, SK_ID_CURR, coalesce(status_ref, CREDIT_ACTIVE) AS credit_status,
       CAST(cmd AS BIGINT) AS count_month_dpd, DAYS_CREDIT_UPDATE, CREDIT_DAY_OVERDUE,
       DAYS_CREDIT_ENDDATE, DAYS_ENDDATE_FACT, AMT_CREDIT_SUM_DEBT
FROM credits
WHERE coalesce(status_ref, CREDIT_ACTIVE) IN ('Active', 'Closed')
