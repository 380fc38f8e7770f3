WITH d AS (
    SELECT city, state_code, race,
           CASE WHEN regexp_full_match(trim(total_population), '[+-]?\d+') THEN CAST(trim(total_population) AS BIGINT) END AS tp,
           CASE WHEN regexp_full_match(trim("count"), '[+-]?\d+') THEN CAST(trim("count") AS BIGINT) END AS n
    FROM city_demographics
)
SELECT city, state_code, max(tp) AS total_population,
       max(CASE WHEN race = 'White' THEN n END) AS white,
       max(CASE WHEN race = 'Hispanic or Latino' THEN n END) AS hispanic_or_latino,
       max(CASE WHEN race = 'Black or African-American' THEN n END) AS black_or_african_american,
       max(CASE WHEN race = 'Asian' THEN n END) AS asian,
       max(CASE WHEN race = 'American Indian and Alaska Native' THEN n END) AS american_indian_and_alaska_native
FROM d GROUP BY city, state_code
