WITH rows AS (SELECT cic_id, i94yr * 100 + i94mon AS file, depdate, i94port, i94addr, c.country
              FROM arrivals LEFT JOIN (SELECT TRY_CAST(code AS BIGINT) AS n, max_by(country, id) AS country FROM {countries} GROUP BY 1) c
              ON i94cit = c.n WHERE cic_id IS NOT NULL),
pairs AS (SELECT 'port' AS view, i94port AS value, cic_id, min(file) AS file FROM rows GROUP BY ALL
          UNION ALL SELECT 'state', i94addr, cic_id, min(file) FROM rows GROUP BY ALL
          UNION ALL SELECT 'country', country, cic_id, min(file) FROM rows GROUP BY ALL),
gone AS (SELECT cic_id, min(file) AS left_file FROM rows WHERE depdate IS NOT NULL GROUP BY 1)
SELECT CAST(f.file // 100 AS INTEGER) AS year, CAST(f.file % 100 AS INTEGER) AS month, view, value,
       count(*) AS arrivals, count(*) FILTER (WHERE left_file <= f.file) AS departed
FROM (SELECT DISTINCT file FROM rows) f JOIN pairs p ON p.file <= f.file LEFT JOIN gone USING (cic_id)
GROUP BY ALL
