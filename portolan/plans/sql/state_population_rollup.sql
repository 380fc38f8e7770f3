WITH c AS (
    SELECT state_code, city, state,
           max(CASE WHEN regexp_full_match(trim(total_population), '[+-]?\d+') THEN CAST(trim(total_population) AS BIGINT) END) AS tp,
           max(CASE WHEN regexp_full_match(trim(male_population), '[+-]?\d+') THEN CAST(trim(male_population) AS BIGINT) END) AS mp,
           max(CASE WHEN regexp_full_match(trim(female_population), '[+-]?\d+') THEN CAST(trim(female_population) AS BIGINT) END) AS fp,
           max(CASE WHEN regexp_full_match(trim(foreign_born), '[+-]?\d+') THEN CAST(trim(foreign_born) AS BIGINT) END) AS fb,
           max(CASE WHEN regexp_full_match(trim(number_of_veterans), '[+-]?\d+') THEN CAST(trim(number_of_veterans) AS BIGINT) END) AS vt
    FROM city_demographics GROUP BY ALL
)
SELECT state_code, count(*) AS n_cities, CAST(sum(tp) AS BIGINT) AS total_population,
       CAST(sum(mp) AS BIGINT) AS male_population, CAST(sum(fp) AS BIGINT) AS female_population,
       CAST(sum(fb) AS BIGINT) AS foreign_born, CAST(sum(vt) AS BIGINT) AS veterans
FROM c GROUP BY state_code
