WITH d AS (
    SELECT CASE WHEN floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
           i94mode, cic_id
    FROM arrivals
)
SELECT CAST(isodow(arrival_date) AS INTEGER) AS weekday, i94mode AS mode, count(DISTINCT cic_id) AS arrivals
FROM d WHERE arrival_date IS NOT NULL GROUP BY ALL
