WITH ports AS (SELECT DISTINCT code FROM {cities}),
d AS (SELECT DISTINCT * FROM arrivals),
per AS (
    SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month,
           count(*) AS n_rows, count(DISTINCT cic_id) AS n_distinct_ids,
           count(*) FILTER (WHERE i94port IS NULL) AS n_null_port,
           count(*) FILTER (WHERE i94port IS NOT NULL AND i94port NOT IN (SELECT code FROM ports)) AS n_unknown_port,
           count(*) FILTER (WHERE gender IS NULL) AS n_null_gender,
           count(*) FILTER (WHERE depdate < arrdate) AS n_dep_before_arr
    FROM arrivals GROUP BY ALL
),
dist AS (SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month, count(*) AS n FROM d GROUP BY ALL)
SELECT per.year, per.month, per.n_rows, per.n_distinct_ids, per.n_rows - dist.n AS n_exact_repeats,
       per.n_null_port, per.n_unknown_port, per.n_null_gender, per.n_dep_before_arr
FROM per JOIN dist ON dist.year = per.year AND dist.month = per.month
