-- ROC points of risk = 1 - EXT_SOURCE_2 at every distinct risk, plus the origin.
WITH c AS (
    SELECT 1 - EXT_SOURCE_2 AS t, count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET <> 1) AS neg
    FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL GROUP BY 1
), w AS (
    SELECT t, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn,
           sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM c
)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT t, CASE WHEN N = 0 THEN NULL ELSE cn / N END, CASE WHEN P = 0 THEN NULL ELSE cp / P END FROM w
