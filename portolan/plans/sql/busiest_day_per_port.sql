WITH d AS (
    SELECT i94port AS port,
           CASE WHEN floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
           cic_id
    FROM arrivals
), c AS (
    SELECT port, arrival_date, count(DISTINCT cic_id) AS arrivals
    FROM d WHERE port IS NOT NULL AND arrival_date IS NOT NULL GROUP BY ALL
)
SELECT port, arrival_date, arrivals FROM (
    SELECT *, row_number() OVER (PARTITION BY port ORDER BY arrivals DESC, arrival_date ASC) AS rn FROM c
) r WHERE rn = 1
