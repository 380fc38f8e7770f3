SELECT CAST(GROUPING(mode, visa) AS INTEGER) AS grouping_id, mode, visa, count(DISTINCT cic_id) AS arrivals
FROM (SELECT i94mode AS mode, i94visa AS visa, cic_id FROM arrivals) t
GROUP BY CUBE (mode, visa)
