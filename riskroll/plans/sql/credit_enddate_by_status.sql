-- Planned end date of bureau credits profiled per reported status.
SELECT CREDIT_ACTIVE, count(*) AS n_rows, count(DAYS_CREDIT_ENDDATE) AS n_values,
       avg(DAYS_CREDIT_ENDDATE) AS mean, stddev_samp(DAYS_CREDIT_ENDDATE) AS std,
       min(DAYS_CREDIT_ENDDATE) AS min,
       quantile_cont(DAYS_CREDIT_ENDDATE, 0.25) AS q1, quantile_cont(DAYS_CREDIT_ENDDATE, 0.5) AS median,
       quantile_cont(DAYS_CREDIT_ENDDATE, 0.75) AS q3, max(DAYS_CREDIT_ENDDATE) AS max,
       count(*) FILTER (WHERE DAYS_CREDIT_ENDDATE < 0) AS n_negative,
       count(*) FILTER (WHERE DAYS_CREDIT_ENDDATE >= 0) AS n_nonnegative
FROM bureau GROUP BY CREDIT_ACTIVE
