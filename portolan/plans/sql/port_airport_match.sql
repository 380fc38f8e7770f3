WITH a AS (
    SELECT iata_code,
           count(DISTINCT ident) AS n_airports,
           count(DISTINCT CASE WHEN iso_country = 'US' AND type <> 'closed' THEN ident END) AS n_us_open,
           count(DISTINCT CASE WHEN type = 'large_airport' THEN ident END) AS n_large
    FROM airport_codes WHERE iata_code IS NOT NULL GROUP BY 1
)
SELECT ci.code AS port, ci.city, ci.state,
       coalesce(a.n_airports, 0) AS n_airports, coalesce(a.n_us_open, 0) AS n_us_open, coalesce(a.n_large, 0) AS n_large
FROM {cities} ci LEFT JOIN a ON a.iata_code = ci.code
