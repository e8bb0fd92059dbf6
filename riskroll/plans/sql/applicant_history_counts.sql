-- Rows per applicant in each history table; 0 for none.
WITH spine AS (
    SELECT SK_ID_CURR, 'train' AS sample FROM application_train
    UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test
), b AS (SELECT SK_ID_CURR, count(*) AS n FROM bureau GROUP BY 1),
bb AS (
    SELECT r.SK_ID_CURR, count(*) AS n FROM bureau_balance m JOIN bureau r USING (SK_ID_BUREAU) GROUP BY 1
), p AS (SELECT SK_ID_CURR, count(*) AS n FROM previous_application GROUP BY 1),
pc AS (SELECT SK_ID_CURR, count(*) AS n FROM pos_cash_balance GROUP BY 1),
ip AS (SELECT SK_ID_CURR, count(*) AS n FROM installments_payments GROUP BY 1)
SELECT s.SK_ID_CURR, s.sample,
       coalesce(b.n, 0) AS n_bureau, coalesce(bb.n, 0) AS n_bureau_balance,
       coalesce(p.n, 0) AS n_previous, coalesce(pc.n, 0) AS n_pos, coalesce(ip.n, 0) AS n_installments
FROM spine s LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN bb USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR)
LEFT JOIN pc USING (SK_ID_CURR) LEFT JOIN ip USING (SK_ID_CURR)
