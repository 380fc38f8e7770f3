SELECT cic_id, count(*) AS n_rows FROM arrivals GROUP BY cic_id HAVING count(*) > 1 OR cic_id IS NULL
