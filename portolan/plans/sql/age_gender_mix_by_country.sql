SELECT c.country, a.gender,
       CASE WHEN a.i94age >= 0 AND a.i94age < 18 THEN '0-17'
            WHEN a.i94age >= 18 AND a.i94age < 35 THEN '18-34'
            WHEN a.i94age >= 35 AND a.i94age < 55 THEN '35-54'
            WHEN a.i94age >= 55 AND a.i94age <= 120 THEN '55-120'
            ELSE 'unknown' END AS age_band,
       count(DISTINCT a.cic_id) AS arrivals
FROM arrivals a LEFT JOIN {countries} c ON TRY_CAST(c.code AS BIGINT) = a.i94cit
GROUP BY ALL
