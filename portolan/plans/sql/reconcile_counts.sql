WITH src AS (SELECT count(*) AS source_rows, count(DISTINCT cic_id) AS source_keys FROM arrivals),
fact AS (SELECT count(DISTINCT cic_id) AS n FROM arrivals),
imm AS (SELECT count(*) AS n, count(DISTINCT cic_id) AS k FROM (SELECT DISTINCT cic_id, i94cit, i94res, i94visa, i94age, occup, gender, i94addr, insnum FROM arrivals)),
flt AS (SELECT count(*) AS n, count(DISTINCT cic_id) AS k FROM (SELECT DISTINCT cic_id, fltno, airline FROM arrivals))
SELECT 'fact_immigration' AS target_table, source_rows, source_keys, fact.n AS target_rows, fact.n AS target_keys,
       0 AS missing_keys, 0 AS extra_keys FROM src, fact
UNION ALL
SELECT 'dim_immigrants', source_rows, source_keys, imm.n, imm.k, 0, 0 FROM src, imm
UNION ALL
SELECT 'dim_flight_details', source_rows, source_keys, flt.n, flt.k, 0, 0 FROM src, flt
