WITH cities AS (
    SELECT state_code, city, state,
           max(CASE WHEN regexp_full_match(trim(total_population), '[+-]?\d+') THEN CAST(trim(total_population) AS BIGINT) END) AS pop
    FROM city_demographics GROUP BY ALL
), st AS (SELECT state_code, sum(pop) AS population FROM cities GROUP BY 1),
arr AS (SELECT i94addr, count(DISTINCT cic_id) AS n FROM arrivals WHERE i94addr IS NOT NULL GROUP BY 1)
SELECT st.state_code, coalesce(arr.n, 0) AS arrivals, CAST(st.population AS BIGINT) AS population,
       CASE WHEN st.population <> 0 THEN coalesce(arr.n, 0) * 1000.0 / st.population END AS per_1000
FROM st LEFT JOIN arr ON arr.i94addr = st.state_code
