SELECT c.country, CAST(trunc(a.i94yr) AS INTEGER) AS year, CAST(trunc(a.i94mon) AS INTEGER) AS month,
       a.visatype, count(DISTINCT a.cic_id) AS arrivals
FROM arrivals a LEFT JOIN {countries} c ON TRY_CAST(c.code AS BIGINT) = a.i94cit
GROUP BY ALL
