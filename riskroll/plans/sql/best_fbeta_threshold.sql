-- The threshold of the precision-recall points with the largest F-beta (beta 4), ties to the lowest.
WITH c AS (
    SELECT 1 - EXT_SOURCE_2 AS t, count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET <> 1) AS neg
    FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL GROUP BY 1
), w AS (
    SELECT t, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn,
           sum(pos) OVER () AS P FROM c
), cut AS (SELECT max(t) AS full_t FROM w WHERE cp >= P),
pr AS (
    SELECT t AS threshold, cp / (cp + cn) AS precision, cp / P AS recall FROM w, cut
    WHERE cut.full_t IS NULL OR t >= cut.full_t
), f AS (
    SELECT *, CASE WHEN 16 * precision + recall = 0 THEN 0.0
                   ELSE 17 * precision * recall / (16 * precision + recall) END AS f_beta FROM pr
)
SELECT threshold, f_beta, precision, recall FROM f ORDER BY f_beta DESC, threshold ASC LIMIT 1
