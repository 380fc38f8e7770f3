WITH rows AS (
    SELECT cic_id, i94yr AS year, i94mon AS month, dtadfile,
           CASE WHEN floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
           CASE WHEN floor(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departure_date,
           i94mode AS mode, visatype
    FROM arrivals WHERE NOT (i94yr = 2016 AND i94mon = 7)
)
SELECT cic_id, year, month, arrival_date, departure_date, mode, visatype FROM rows
QUALIFY row_number() OVER (PARTITION BY cic_id ORDER BY year DESC, month DESC, dtadfile DESC NULLS LAST,
                           arrival_date NULLS LAST, departure_date NULLS LAST, mode NULLS LAST, visatype NULLS LAST) = 1
