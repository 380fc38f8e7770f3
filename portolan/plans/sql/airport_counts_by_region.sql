SELECT iso_region, type, count(DISTINCT ident) AS n_airports FROM airport_codes GROUP BY ALL
