-- Ten-bin histograms of active credits' planned end dates, credit cards against the rest.
WITH v AS (
    SELECT CASE WHEN CREDIT_TYPE = 'Credit card' THEN 'Credit card' ELSE 'Other' END AS segment,
           DAYS_CREDIT_ENDDATE AS x
    FROM bureau WHERE CREDIT_ACTIVE = 'Active' AND DAYS_CREDIT_ENDDATE IS NOT NULL
), r AS (
    SELECT segment, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM v GROUP BY segment
), b AS (
    SELECT r.segment, g.bin, r.lo + g.bin * (r.hi - r.lo) / 10 AS lower,
           r.lo + (g.bin + 1) * (r.hi - r.lo) / 10 AS upper
    FROM r, (SELECT range AS bin FROM range(10)) g
)
SELECT b.segment, CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper,
       (SELECT count(*) FROM v WHERE v.segment = b.segment AND v.x >= b.lower
            AND (v.x < b.upper OR b.bin = 9)) AS n_rows
FROM b
