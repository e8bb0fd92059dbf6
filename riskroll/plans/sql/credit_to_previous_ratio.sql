-- Requested credit over the largest cleaned previous credit; null on a null or zero divisor.
WITH agg AS (
    SELECT SK_ID_CURR, max(AMT_CREDIT) AS mx
    FROM previous_application
    WHERE NAME_CONTRACT_TYPE IN ('Consumer loans', 'Cash loans', 'Revolving loans')
      AND FLAG_LAST_APPL_PER_CONTRACT = 'Y'
    GROUP BY SK_ID_CURR
)
SELECT t.SK_ID_CURR,
       CASE WHEN a.mx = 0 OR (CAST(t.AMT_CREDIT AS VARCHAR) = 'nan') THEN NULL ELSE t.AMT_CREDIT / a.mx END AS ratio_max_amt_credit
FROM application_train t LEFT JOIN agg a USING (SK_ID_CURR)
