-- Value counts of the history tables' category columns with each value's share of its table.
WITH v AS (
    SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, CREDIT_ACTIVE AS value,
           (SELECT count(*) FROM bureau) AS total FROM bureau
    UNION ALL SELECT 'bureau', 'CREDIT_CURRENCY', CREDIT_CURRENCY, (SELECT count(*) FROM bureau) FROM bureau
    UNION ALL SELECT 'bureau', 'CREDIT_TYPE', CREDIT_TYPE, (SELECT count(*) FROM bureau) FROM bureau
    UNION ALL SELECT 'bureau_balance', 'STATUS', STATUS, (SELECT count(*) FROM bureau_balance) FROM bureau_balance
    UNION ALL SELECT 'previous_application', 'NAME_CONTRACT_TYPE', NAME_CONTRACT_TYPE,
                     (SELECT count(*) FROM previous_application) FROM previous_application
    UNION ALL SELECT 'previous_application', 'NAME_CONTRACT_STATUS', NAME_CONTRACT_STATUS,
                     (SELECT count(*) FROM previous_application) FROM previous_application
    UNION ALL SELECT 'previous_application', 'FLAG_LAST_APPL_PER_CONTRACT', FLAG_LAST_APPL_PER_CONTRACT,
                     (SELECT count(*) FROM previous_application) FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', 'NAME_CONTRACT_STATUS', NAME_CONTRACT_STATUS,
                     (SELECT count(*) FROM pos_cash_balance) FROM pos_cash_balance
)
SELECT table_name, column_name, value, count(*) AS n_rows, count(*) / any_value(total) AS share
FROM v GROUP BY table_name, column_name, value
