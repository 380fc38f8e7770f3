WITH d AS (
    SELECT i94yr, i94mon,
           CASE WHEN floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arr,
           CASE WHEN regexp_full_match(dtadfile, '\d{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS logged
    FROM arrivals
)
SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE arr < make_date(CAST(trunc(i94yr) AS INTEGER), CAST(trunc(i94mon) AS INTEGER), 1)) AS n_before_month,
       count(*) FILTER (WHERE logged - arr > 7) AS n_lag_over_7,
       CAST(max(logged - arr) AS INTEGER) AS max_lag
FROM d GROUP BY ALL
