-- String category values counted more than round(0.03 x rows), most frequent first.
WITH v AS (
    SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS value FROM application_train
    UNION ALL SELECT 'CODE_GENDER', CODE_GENDER FROM application_train
    UNION ALL SELECT 'FLAG_OWN_CAR', FLAG_OWN_CAR FROM application_train
    UNION ALL SELECT 'FLAG_OWN_REALTY', FLAG_OWN_REALTY FROM application_train
    UNION ALL SELECT 'NAME_TYPE_SUITE', NAME_TYPE_SUITE FROM application_train
    UNION ALL SELECT 'NAME_INCOME_TYPE', NAME_INCOME_TYPE FROM application_train
    UNION ALL SELECT 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE FROM application_train
    UNION ALL SELECT 'NAME_FAMILY_STATUS', NAME_FAMILY_STATUS FROM application_train
    UNION ALL SELECT 'NAME_HOUSING_TYPE', NAME_HOUSING_TYPE FROM application_train
    UNION ALL SELECT 'OCCUPATION_TYPE', OCCUPATION_TYPE FROM application_train
    UNION ALL SELECT 'WEEKDAY_APPR_PROCESS_START', WEEKDAY_APPR_PROCESS_START FROM application_train
    UNION ALL SELECT 'ORGANIZATION_TYPE', ORGANIZATION_TYPE FROM application_train
    UNION ALL SELECT 'FONDKAPREMONT_MODE', FONDKAPREMONT_MODE FROM application_train
    UNION ALL SELECT 'HOUSETYPE_MODE', HOUSETYPE_MODE FROM application_train
    UNION ALL SELECT 'WALLSMATERIAL_MODE', WALLSMATERIAL_MODE FROM application_train
    UNION ALL SELECT 'EMERGENCYSTATE_MODE', EMERGENCYSTATE_MODE FROM application_train
), c AS (
    SELECT column_name, value, count(*) AS n_rows FROM v WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, value, n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value ASC) AS INTEGER) AS rank
FROM c WHERE n_rows > round_even((SELECT count(*) FROM application_train) * 0.03, 0)
