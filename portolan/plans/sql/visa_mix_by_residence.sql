SELECT country,
       count(DISTINCT CASE WHEN i94visa = 1 THEN cic_id END) AS n_business,
       count(DISTINCT CASE WHEN i94visa = 2 THEN cic_id END) AS n_pleasure,
       count(DISTINCT CASE WHEN i94visa = 3 THEN cic_id END) AS n_student,
       count(DISTINCT cic_id) AS n_total,
       CAST(count(DISTINCT CASE WHEN i94visa = 2 THEN cic_id END) AS DOUBLE) / count(DISTINCT cic_id) AS pleasure_share
FROM (
    SELECT c.country, a.i94visa, a.cic_id
    FROM arrivals a LEFT JOIN {countries} c ON TRY_CAST(c.code AS BIGINT) = a.i94res
) t
GROUP BY country
