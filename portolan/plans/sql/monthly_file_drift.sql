-- Zero is one value, whatever its sign.
WITH long AS (SELECT file, column_name, CASE v WHEN '-0.0' THEN '0.0' ELSE v END AS v FROM (UNPIVOT (SELECT i94yr * 100 + i94mon AS file, CAST(COLUMNS(*) AS VARCHAR) FROM arrivals)
              ON COLUMNS(* EXCLUDE (file)) INTO NAME column_name VALUE v)),
files AS (SELECT i94yr * 100 + i94mon AS file, count(*) AS n_rows FROM arrivals GROUP BY 1),
names AS (SELECT DISTINCT column_name FROM (DESCRIBE arrivals)),
held AS (SELECT file, column_name, count(*) AS present, count(DISTINCT v) AS n_values FROM long WHERE v <> 'nan' GROUP BY ALL),
firsts AS (SELECT file, column_name, count(*) AS n_new FROM
           (SELECT column_name, v, min(file) AS file FROM long WHERE v <> 'nan' GROUP BY ALL) GROUP BY ALL),
per AS (SELECT file, column_name, n_rows, n_rows - coalesce(present, 0) AS n_null, coalesce(n_values, 0) AS n_values,
               coalesce(n_new, 0) AS n_new_values
        FROM files CROSS JOIN names LEFT JOIN held USING (file, column_name) LEFT JOIN firsts USING (file, column_name))
SELECT CAST(file // 100 AS INTEGER) AS year, CAST(file % 100 AS INTEGER) AS month, column_name, n_rows, n_null, n_values, n_new_values,
       sum(n_null) OVER w / sum(n_rows) OVER w AS earlier_null_share
FROM per WINDOW w AS (PARTITION BY column_name ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
