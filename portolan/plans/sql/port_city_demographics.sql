WITH demo AS (
    SELECT upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS ck, state_code,
           max(CASE WHEN regexp_full_match(trim(median_age), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(median_age) AS DOUBLE) END) AS median_age,
           max(CASE WHEN regexp_full_match(trim(total_population), '[+-]?\d+') THEN CAST(trim(total_population) AS BIGINT) END) AS tp,
           max(CASE WHEN regexp_full_match(trim(foreign_born), '[+-]?\d+') THEN CAST(trim(foreign_born) AS BIGINT) END) AS fb
    FROM city_demographics GROUP BY ALL
)
SELECT ci.code AS port, ci.city, ci.state, demo.median_age, demo.tp AS total_population,
       CASE WHEN demo.tp <> 0 THEN CAST(demo.fb AS DOUBLE) / demo.tp END AS foreign_born_share
FROM {cities} ci JOIN demo ON demo.ck = upper(ci.city) AND demo.state_code = ci.state
