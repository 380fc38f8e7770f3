WITH d AS (
    SELECT CASE WHEN floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
           cic_id
    FROM arrivals
), c AS (
    SELECT arrival_date, count(DISTINCT cic_id) AS arrivals FROM d WHERE arrival_date IS NOT NULL GROUP BY 1
)
SELECT arrival_date, arrivals,
       CAST(sum(arrivals) OVER (ORDER BY arrival_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total,
       sum(arrivals) OVER (ORDER BY arrival_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM c
