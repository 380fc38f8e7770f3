WITH rows AS (SELECT cic_id, make_date(CAST(i94yr AS INTEGER), CAST(i94mon AS INTEGER), 1) AS valid_from, dtadfile,
                     CASE WHEN floor(depdate) BETWEEN -715510 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departure_date,
                     visatype, i94cit AS cit, i94res AS res, i94visa AS visa, i94age AS age, occup AS occupation, gender,
                     i94addr AS address, insnum AS INS_number FROM arrivals WHERE cic_id IS NOT NULL),
files AS (SELECT * EXCLUDE (dtadfile) FROM rows QUALIFY row_number() OVER (PARTITION BY cic_id, valid_from ORDER BY dtadfile DESC NULLS LAST,
          departure_date NULLS LAST, visatype NULLS LAST, cit NULLS LAST, res NULLS LAST, visa NULLS LAST, age NULLS LAST,
          occupation NULLS LAST, gender NULLS LAST, address NULLS LAST, INS_number NULLS LAST) = 1),
began AS (SELECT * FROM (SELECT *, row(departure_date, visatype, cit, res, visa, age, occupation, gender, address, INS_number) AS s FROM files)
          WINDOW w AS (PARTITION BY cic_id ORDER BY valid_from) QUALIFY row_number() OVER w = 1 OR s IS DISTINCT FROM lag(s) OVER w)
SELECT cic_id, valid_from, lead(valid_from) OVER (PARTITION BY cic_id ORDER BY valid_from) AS valid_to, * EXCLUDE (cic_id, valid_from, s)
FROM began
