-- Exact ROC AUC of each external score (risk = 1 - score), ties counting half.
WITH r AS (
    SELECT 'EXT_SOURCE_1' AS score_column, 1 - EXT_SOURCE_1 AS risk, TARGET FROM application_train WHERE EXT_SOURCE_1 IS NOT NULL
    UNION ALL SELECT 'EXT_SOURCE_2', 1 - EXT_SOURCE_2, TARGET FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
    UNION ALL SELECT 'EXT_SOURCE_3', 1 - EXT_SOURCE_3, TARGET FROM application_train WHERE EXT_SOURCE_3 IS NOT NULL
), c AS (
    SELECT score_column, risk, count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET <> 1) AS neg
    FROM r GROUP BY score_column, risk
), w AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY score_column ORDER BY risk
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c
)
SELECT score_column, sum(pos + neg) AS n_rows, sum(pos) AS n_positive,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM w GROUP BY score_column
