SELECT i94port AS port, count(DISTINCT cic_id) AS n_records,
       count(DISTINCT CASE WHEN matflag = 'M' THEN cic_id END) AS n_matched,
       CAST(count(DISTINCT CASE WHEN matflag = 'M' THEN cic_id END) AS DOUBLE) / count(DISTINCT cic_id) AS match_rate
FROM arrivals GROUP BY i94port
