SELECT 'fact_immigration' AS table_name, (SELECT count(DISTINCT cic_id) FROM arrivals) AS n_rows
UNION ALL
SELECT 'dim_immigrants' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT cic_id, i94cit, i94res, i94visa, i94age, occup, gender, i94addr, insnum FROM arrivals)) AS n_rows
UNION ALL
SELECT 'dim_flight_details' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT cic_id, fltno, airline FROM arrivals)) AS n_rows
UNION ALL
SELECT 'countries' AS table_name, (SELECT count(*) FROM {countries}) AS n_rows
UNION ALL
SELECT 'cities' AS table_name, (SELECT count(*) FROM {cities}) AS n_rows
