WITH rec AS (
    SELECT cic_id,
           max(CASE WHEN regexp_full_match(dtaddto, '\d{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END) AS lim,
           max(depdate) AS dep
    FROM arrivals GROUP BY cic_id
), rec_dated AS (
    SELECT cic_id, lim,
           CASE WHEN floor(dep) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(dep) AS INTEGER) END AS dep_date
    FROM rec WHERE lim IS NOT NULL
), cits AS (SELECT DISTINCT cic_id, i94cit FROM arrivals)
SELECT c.country,
       count(DISTINCT r.cic_id) AS n_records,
       count(DISTINCT CASE WHEN r.dep_date > r.lim THEN r.cic_id END) AS n_late_departure,
       count(DISTINCT CASE WHEN r.dep_date IS NULL AND r.lim < DATE '2016-12-31' THEN r.cic_id END) AS n_no_departure
FROM rec_dated r JOIN cits USING (cic_id)
LEFT JOIN {countries} c ON TRY_CAST(c.code AS BIGINT) = cits.i94cit
GROUP BY c.country
