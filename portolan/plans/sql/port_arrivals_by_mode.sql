SELECT i94port AS port, i94mode AS mode, count(DISTINCT cic_id) AS arrivals FROM arrivals GROUP BY ALL
