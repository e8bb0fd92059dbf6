-- Class balance of the default label.
SELECT TARGET, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM application_train GROUP BY TARGET
