WITH monthly AS (
    SELECT i94port AS port, CAST(trunc(i94yr) AS INTEGER) * 12 + CAST(trunc(i94mon) AS INTEGER) - 1 AS m,
           count(DISTINCT cic_id) AS arrivals
    FROM arrivals WHERE i94port IS NOT NULL GROUP BY ALL
), latest AS (SELECT max(m) AS last FROM monthly)
SELECT port, CAST(floor((last + 1) / 12) AS INTEGER) AS year, CAST((last + 1) % 12 + 1 AS INTEGER) AS month,
       sum(CASE last - m WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 2 THEN 1 ELSE 0 END * arrivals) / 6.0 AS forecast_arrivals,
       CAST(sum(CASE WHEN m = last THEN arrivals ELSE 0 END) AS BIGINT) AS last_month_arrivals
FROM monthly, latest GROUP BY port, last
