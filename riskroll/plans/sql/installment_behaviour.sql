-- Mean clamped delay and short-payment share over complete instalment rows, per training applicant.
WITH p AS (
    SELECT SK_ID_CURR, AMT_INSTALMENT AS due,
           CASE WHEN AMT_PAYMENT - AMT_INSTALMENT > 0.001 THEN AMT_INSTALMENT ELSE AMT_PAYMENT END AS paid,
           CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 31 THEN 31.0
                WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT < -31 THEN -31.0
                ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS delay
    FROM installments_payments
    WHERE SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL AND NUM_INSTALMENT_NUMBER IS NOT NULL
      AND NUM_INSTALMENT_VERSION IS NOT NULL AND NOT (CAST(NUM_INSTALMENT_VERSION AS VARCHAR) = 'nan')
      AND DAYS_INSTALMENT IS NOT NULL AND NOT (CAST(DAYS_INSTALMENT AS VARCHAR) = 'nan')
      AND DAYS_ENTRY_PAYMENT IS NOT NULL AND NOT (CAST(DAYS_ENTRY_PAYMENT AS VARCHAR) = 'nan')
      AND AMT_INSTALMENT IS NOT NULL AND NOT (CAST(AMT_INSTALMENT AS VARCHAR) = 'nan')
      AND AMT_PAYMENT IS NOT NULL AND NOT (CAST(AMT_PAYMENT AS VARCHAR) = 'nan')
), agg AS (
    SELECT SK_ID_CURR, avg(delay) AS m,
           avg(CASE WHEN paid - due < -0.001 THEN 1.0 ELSE 0.0 END) AS r
    FROM p GROUP BY SK_ID_CURR
)
SELECT t.SK_ID_CURR, a.m AS mean_day_of_payment_bf_deadline, a.r AS ratio_payment_short
FROM application_train t LEFT JOIN agg a USING (SK_ID_CURR)
