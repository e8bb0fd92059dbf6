-- Positive day offsets of previous applications counted per column and value.
WITH v AS (
    SELECT 'DAYS_FIRST_DRAWING' AS column_name, DAYS_FIRST_DRAWING AS value FROM previous_application
    UNION ALL SELECT 'DAYS_FIRST_DUE', DAYS_FIRST_DUE FROM previous_application
    UNION ALL SELECT 'DAYS_LAST_DUE_1ST_VERSION', DAYS_LAST_DUE_1ST_VERSION FROM previous_application
    UNION ALL SELECT 'DAYS_LAST_DUE', DAYS_LAST_DUE FROM previous_application
    UNION ALL SELECT 'DAYS_TERMINATION', DAYS_TERMINATION FROM previous_application
)
SELECT column_name, value, count(*) AS n_rows FROM v
WHERE value > 0 AND NOT (CAST(value AS VARCHAR) = 'nan') GROUP BY column_name, value
