WITH d AS (
    SELECT i94port AS port,
           CASE WHEN floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
           cic_id
    FROM arrivals
), c AS (
    SELECT port, arrival_date, count(DISTINCT cic_id) AS arrivals
    FROM d WHERE port IS NOT NULL AND arrival_date IS NOT NULL GROUP BY ALL
), s AS (
    SELECT *, CAST(count(*) OVER (PARTITION BY port) AS HUGEINT) AS n,
           CAST(sum(arrivals) OVER (PARTITION BY port) AS HUGEINT) AS s1,
           CAST(sum(arrivals * arrivals) OVER (PARTITION BY port) AS HUGEINT) AS s2
    FROM c
)
SELECT port, arrival_date, arrivals,
       (arrivals - s1 / n) / (sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE)) / n) AS z
FROM s
WHERE n * s2 - s1 * s1 > 0 AND n * arrivals - s1 > 0
  AND (n * arrivals - s1) * (n * arrivals - s1) > 9 * (n * s2 - s1 * s1)
