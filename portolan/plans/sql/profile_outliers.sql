WITH vals AS (
SELECT 'i94age' AS column_name, i94age AS v FROM arrivals
UNION ALL
SELECT 'biryear' AS column_name, biryear AS v FROM arrivals
UNION ALL
SELECT 'stay_days' AS column_name, depdate - arrdate AS v FROM arrivals
), clean AS (SELECT * FROM vals WHERE v IS NOT NULL AND NOT isnan(v)),
q AS (SELECT column_name, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM clean GROUP BY 1),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT b.column_name, b.n, b.q1, b.q3, b.lower, b.upper,
       (SELECT count(*) FROM clean c WHERE c.column_name = b.column_name AND c.v < b.lower) AS n_below,
       (SELECT count(*) FROM clean c WHERE c.column_name = b.column_name AND c.v > b.upper) AS n_above
FROM b
