-- Every payment of the house account in time order (ties in all order keys are interchangeable).
SELECT row_number() OVER (ORDER BY DAYS_INSTALMENT NULLS LAST, SK_ID_PREV NULLS LAST,
           NUM_INSTALMENT_NUMBER NULLS LAST, DAYS_ENTRY_PAYMENT NULLS LAST, AMT_PAYMENT NULLS LAST) AS position,
       SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT,
       DAYS_ENTRY_PAYMENT, AMT_INSTALMENT, AMT_PAYMENT
FROM installments_payments WHERE SK_ID_CURR = 100000
