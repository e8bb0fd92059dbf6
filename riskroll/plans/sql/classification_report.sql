-- Confusion counts of (1 - EXT_SOURCE_2) > 0.5 and the class-1 metrics.
WITH p AS (
    SELECT CASE WHEN 1 - EXT_SOURCE_2 > 0.5 THEN 1 ELSE 0 END AS pred, TARGET
    FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
), c AS (
    SELECT count(*) FILTER (WHERE pred = 0 AND TARGET = 0) AS tn, count(*) FILTER (WHERE pred = 1 AND TARGET = 0) AS fp,
           count(*) FILTER (WHERE pred = 0 AND TARGET = 1) AS fn, count(*) FILTER (WHERE pred = 1 AND TARGET = 1) AS tp
    FROM p
), m AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT tn, fp, fn, tp, CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
       precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
