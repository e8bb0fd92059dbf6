-- Balanced class weights n / (k x n_c).
SELECT TARGET, count(*) AS n_rows,
       (SELECT count(*) FROM application_train) / ((SELECT count(DISTINCT TARGET) FROM application_train) * count(*)) AS weight
FROM application_train GROUP BY TARGET
