-- Precision-recall points of risk = 1 - EXT_SOURCE_2 down to where recall first reaches 1.
WITH c AS (
    SELECT 1 - EXT_SOURCE_2 AS t, count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET <> 1) AS neg
    FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL GROUP BY 1
), w AS (
    SELECT t, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn,
           sum(pos) OVER () AS P FROM c
), cut AS (SELECT max(t) AS full_t FROM w WHERE cp >= P)
SELECT t AS threshold, cp / (cp + cn) AS precision, CASE WHEN P = 0 THEN NULL ELSE cp / P END AS recall
FROM w, cut WHERE cut.full_t IS NULL OR t >= cut.full_t
UNION ALL SELECT CAST(NULL AS DOUBLE), 1.0, 0.0
