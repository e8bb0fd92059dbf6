-- Credit-months reported more than once and whether their statuses disagree.
SELECT SK_ID_BUREAU, MONTHS_BALANCE, count(*) AS n_rows, count(DISTINCT STATUS) AS n_status,
       count(DISTINCT STATUS) > 1 AS is_conflict
FROM bureau_balance GROUP BY SK_ID_BUREAU, MONTHS_BALANCE HAVING count(*) > 1
