-- Per bureau credit with a month inside the 72-month window: latest month,
-- status at that month (greatest string on ties), delinquent rows in the window.
WITH latest AS (
    SELECT SK_ID_BUREAU, max(MONTHS_BALANCE) AS month_latest_update
    FROM bureau_balance GROUP BY SK_ID_BUREAU
), latest_status AS (
    SELECT b.SK_ID_BUREAU, max(b.STATUS) AS status
    FROM bureau_balance b JOIN latest l
      ON b.SK_ID_BUREAU = l.SK_ID_BUREAU AND b.MONTHS_BALANCE = l.month_latest_update
    GROUP BY b.SK_ID_BUREAU
), windowed AS (
    SELECT SK_ID_BUREAU,
           count(*) AS n_in_window,
           sum(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS count_month_dpd
    FROM bureau_balance WHERE MONTHS_BALANCE > -72 GROUP BY SK_ID_BUREAU
)
SELECT w.SK_ID_BUREAU,
       CAST(l.month_latest_update AS BIGINT) AS month_latest_update,
       CASE WHEN s.status = 'C' THEN 'Closed' WHEN s.status = 'X' THEN 'Unknown' ELSE 'Active' END AS status_ref,
       CAST(w.count_month_dpd AS BIGINT) AS count_month_dpd
FROM windowed w JOIN latest l USING (SK_ID_BUREAU) JOIN latest_status s USING (SK_ID_BUREAU)
