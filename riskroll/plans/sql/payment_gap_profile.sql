-- Short-payment amounts and payment-day gaps profiled over all instalment rows.
WITH m AS (
    SELECT 'amount_gap' AS measure, AMT_PAYMENT - AMT_INSTALMENT AS v FROM installments_payments
    WHERE AMT_PAYMENT IS NOT NULL AND AMT_INSTALMENT IS NOT NULL AND AMT_PAYMENT - AMT_INSTALMENT < 0.001
    UNION ALL
    SELECT 'day_gap', DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT FROM installments_payments
    WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL
)
SELECT measure, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max, count(*) FILTER (WHERE v < -2) AS n_below_minus_2
FROM m GROUP BY measure
