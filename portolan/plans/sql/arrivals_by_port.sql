WITH p AS (SELECT i94port AS port, count(DISTINCT cic_id) AS arrivals FROM arrivals GROUP BY 1),
demo AS (
    SELECT upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS ck, state_code,
           max(
             CASE WHEN regexp_full_match(trim(male_population), '[+-]?\d+') THEN CAST(trim(male_population) AS BIGINT) END
             + CASE WHEN regexp_full_match(trim(female_population), '[+-]?\d+') THEN CAST(trim(female_population) AS BIGINT) END
           ) AS pop
    FROM city_demographics GROUP BY ALL
),
ap AS (
    SELECT iata_code, count(DISTINCT ident) AS n FROM airport_codes
    WHERE iso_country = 'US' AND type <> 'closed' AND iata_code IS NOT NULL GROUP BY 1
)
SELECT p.port, ci.city, ci.state, p.arrivals, demo.pop AS population, coalesce(ap.n, 0) AS n_airports
FROM p
LEFT JOIN {cities} ci ON ci.code = p.port
LEFT JOIN demo ON demo.ck = upper(ci.city) AND demo.state_code = ci.state
LEFT JOIN ap ON ap.iata_code = p.port
