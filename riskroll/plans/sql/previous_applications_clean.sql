-- Last-per-contract previous applications of the three loan types; positive day offsets become null.
SELECT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_TYPE, NAME_CONTRACT_STATUS, DAYS_DECISION, AMT_CREDIT,
       NFLAG_INSURED_ON_APPROVAL,
       CASE WHEN DAYS_FIRST_DRAWING <= 0 THEN DAYS_FIRST_DRAWING END AS DAYS_FIRST_DRAWING,
       CASE WHEN DAYS_FIRST_DUE <= 0 THEN DAYS_FIRST_DUE END AS DAYS_FIRST_DUE,
       CASE WHEN DAYS_LAST_DUE_1ST_VERSION <= 0 THEN DAYS_LAST_DUE_1ST_VERSION END AS DAYS_LAST_DUE_1ST_VERSION,
       CASE WHEN DAYS_LAST_DUE <= 0 THEN DAYS_LAST_DUE END AS DAYS_LAST_DUE,
       CASE WHEN DAYS_TERMINATION <= 0 THEN DAYS_TERMINATION END AS DAYS_TERMINATION
FROM previous_application
WHERE NAME_CONTRACT_TYPE IN ('Consumer loans', 'Cash loans', 'Revolving loans')
  AND FLAG_LAST_APPL_PER_CONTRACT = 'Y'
