WITH rec AS (SELECT cic_id, min(arrdate) AS arr, max(depdate) AS dep FROM arrivals GROUP BY cic_id),
codes AS (SELECT DISTINCT cic_id, i94cit FROM arrivals),
labelled AS (
    SELECT DISTINCT codes.cic_id, c.country, r.dep - r.arr AS stay
    FROM codes JOIN rec r USING (cic_id)
    LEFT JOIN {countries} c ON TRY_CAST(c.code AS BIGINT) = codes.i94cit
    WHERE r.dep - r.arr >= 0
)
SELECT country, count(*) AS n_stays, avg(stay) AS mean_days, quantile_cont(stay, 0.5) AS median_days,
       min(stay) AS min_days, max(stay) AS max_days
FROM labelled GROUP BY country
