-- Duplicate keys, orphan keys, applicants without history and train/test overlap.
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test)
SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS key_column, 'duplicate_key' AS check_name,
       count(*) AS n_rows, count(*) - count(DISTINCT SK_ID_CURR) AS n_bad FROM application_train
UNION ALL SELECT 'application_test', 'SK_ID_CURR', 'duplicate_key', count(*), count(*) - count(DISTINCT SK_ID_CURR) FROM application_test
UNION ALL SELECT 'bureau', 'SK_ID_BUREAU', 'duplicate_key', count(*), count(*) - count(DISTINCT SK_ID_BUREAU) FROM bureau
UNION ALL SELECT 'previous_application', 'SK_ID_PREV', 'duplicate_key', count(*), count(*) - count(DISTINCT SK_ID_PREV) FROM previous_application
UNION ALL SELECT 'bureau_balance', 'SK_ID_BUREAU', 'orphan_key', count(*),
       count(*) FILTER (WHERE SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau)) FROM bureau_balance
UNION ALL SELECT 'pos_cash_balance', 'SK_ID_PREV', 'orphan_key', count(*),
       count(*) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application)) FROM pos_cash_balance
UNION ALL SELECT 'installments_payments', 'SK_ID_PREV', 'orphan_key', count(*),
       count(*) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application)) FROM installments_payments
UNION ALL SELECT 'bureau', 'SK_ID_CURR', 'orphan_key', count(*),
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)) FROM bureau
UNION ALL SELECT 'previous_application', 'SK_ID_CURR', 'orphan_key', count(*),
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)) FROM previous_application
UNION ALL SELECT 'pos_cash_balance', 'SK_ID_CURR', 'orphan_key', count(*),
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)) FROM pos_cash_balance
UNION ALL SELECT 'installments_payments', 'SK_ID_CURR', 'orphan_key', count(*),
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)) FROM installments_payments
UNION ALL SELECT 'bureau', 'SK_ID_CURR', 'no_history', count(*),
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM bureau)) FROM application_train
UNION ALL SELECT 'previous_application', 'SK_ID_CURR', 'no_history', count(*),
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM previous_application)) FROM application_train
UNION ALL SELECT 'pos_cash_balance', 'SK_ID_CURR', 'no_history', count(*),
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM pos_cash_balance)) FROM application_train
UNION ALL SELECT 'installments_payments', 'SK_ID_CURR', 'no_history', count(*),
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM installments_payments)) FROM application_train
UNION ALL SELECT 'application_test', 'SK_ID_CURR', 'train_test_overlap', count(*),
       count(*) FILTER (WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train)) FROM application_test
