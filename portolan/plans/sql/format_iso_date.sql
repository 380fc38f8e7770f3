SELECT sas_day,
       CASE WHEN floor(sas_day) BETWEEN -715509 AND 2936549
            THEN strftime(DATE '1960-01-01' + CAST(floor(sas_day) AS INTEGER), '%Y-%m-%d') END AS iso_date
FROM (SELECT arrdate AS sas_day FROM arrivals UNION SELECT depdate FROM arrivals) d
WHERE sas_day IS NOT NULL
