SELECT year, month, CAST(rank AS INTEGER) AS rank, port, arrivals FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY arrivals DESC, port ASC) AS rank
    FROM (
        SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month,
               i94port AS port, count(DISTINCT cic_id) AS arrivals
        FROM arrivals WHERE i94port IS NOT NULL GROUP BY ALL
    ) c
) r WHERE rank <= 10
