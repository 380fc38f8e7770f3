WITH rec AS (
    SELECT cic_id,
           max(CASE WHEN regexp_full_match(dtaddto, '\d{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END) AS lim,
           max(depdate) AS dep
    FROM arrivals GROUP BY cic_id
), flagged AS (
    SELECT cic_id,
           coalesce((CASE WHEN floor(dep) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(dep) AS INTEGER) END) > lim
                    OR ((CASE WHEN floor(dep) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(dep) AS INTEGER) END) IS NULL
                        AND lim < DATE '2016-12-31'), false) AS o
    FROM rec WHERE lim IS NOT NULL
), visas AS (SELECT DISTINCT cic_id, visatype FROM arrivals)
SELECT v.visatype, count(*) AS n_records, count(*) FILTER (WHERE f.o) AS n_overstays,
       CAST(count(*) FILTER (WHERE f.o) AS DOUBLE) / count(*) AS overstay_rate
FROM flagged f JOIN visas v USING (cic_id) GROUP BY v.visatype
