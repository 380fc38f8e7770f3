SELECT CAST(bit_count(GROUPING(country, visatype, month)) AS INTEGER) AS level,
       country, visatype, month, count(DISTINCT cic_id) AS arrivals
FROM (
    SELECT c.country, a.visatype, CAST(trunc(a.i94mon) AS INTEGER) AS month, a.cic_id
    FROM arrivals a LEFT JOIN {countries} c ON TRY_CAST(c.code AS BIGINT) = a.i94cit
) t
GROUP BY ROLLUP (country, visatype, month)
