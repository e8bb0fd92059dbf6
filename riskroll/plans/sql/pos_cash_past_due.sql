-- Past-due point-of-sale rows within 72 months per training applicant; null without rows in the window.
WITH agg AS (
    SELECT SK_ID_CURR, sum(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS n
    FROM pos_cash_balance WHERE MONTHS_BALANCE > -72 GROUP BY SK_ID_CURR
)
SELECT t.SK_ID_CURR, CAST(a.n AS BIGINT) AS cnt_mth_past_due
FROM application_train t LEFT JOIN agg a USING (SK_ID_CURR)
