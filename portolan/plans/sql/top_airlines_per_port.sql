SELECT port, CAST(rank AS INTEGER) AS rank, airline, arrivals FROM (
    SELECT *, row_number() OVER (PARTITION BY port ORDER BY arrivals DESC, airline ASC) AS rank
    FROM (
        SELECT i94port AS port, airline, count(DISTINCT cic_id) AS arrivals
        FROM arrivals WHERE i94port IS NOT NULL AND airline IS NOT NULL GROUP BY ALL
    ) c
) r WHERE rank <= 3
