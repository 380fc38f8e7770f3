SELECT 'fact_immigration' AS table_name, (SELECT count(DISTINCT cic_id) FROM arrivals) AS n_rows, CASE WHEN (SELECT count(DISTINCT cic_id) FROM arrivals) > 0 THEN 'ok' ELSE 'empty' END AS status
UNION ALL
SELECT 'dim_immigrants' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT cic_id, i94cit, i94res, i94visa, i94age, occup, gender, i94addr, insnum FROM arrivals)) AS n_rows, CASE WHEN (SELECT count(*) FROM (SELECT DISTINCT cic_id, i94cit, i94res, i94visa, i94age, occup, gender, i94addr, insnum FROM arrivals)) > 0 THEN 'ok' ELSE 'empty' END AS status
UNION ALL
SELECT 'dim_flight_details' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT cic_id, fltno, airline FROM arrivals)) AS n_rows, CASE WHEN (SELECT count(*) FROM (SELECT DISTINCT cic_id, fltno, airline FROM arrivals)) > 0 THEN 'ok' ELSE 'empty' END AS status
UNION ALL
SELECT 'countries' AS table_name, (SELECT count(*) FROM {countries}) AS n_rows, CASE WHEN (SELECT count(*) FROM {countries}) > 0 THEN 'ok' ELSE 'empty' END AS status
UNION ALL
SELECT 'cities' AS table_name, (SELECT count(*) FROM {cities}) AS n_rows, CASE WHEN (SELECT count(*) FROM {cities}) > 0 THEN 'ok' ELSE 'empty' END AS status
UNION ALL
SELECT 'city_demography' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT city, state, state_code, male_population, female_population, foreign_born, number_of_veterans, race FROM city_demographics)) AS n_rows, CASE WHEN (SELECT count(*) FROM (SELECT DISTINCT city, state, state_code, male_population, female_population, foreign_born, number_of_veterans, race FROM city_demographics)) > 0 THEN 'ok' ELSE 'empty' END AS status
UNION ALL
SELECT 'city_stats' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT city, state_code, median_age, average_household_size, "count" FROM city_demographics)) AS n_rows, CASE WHEN (SELECT count(*) FROM (SELECT DISTINCT city, state_code, median_age, average_household_size, "count" FROM city_demographics)) > 0 THEN 'ok' ELSE 'empty' END AS status
UNION ALL
SELECT 'airports_dim' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT ident, type, name, continent, gps_code, iata_code, local_code, iso_country FROM airport_codes WHERE iso_country = 'US' AND type <> 'closed')) AS n_rows, CASE WHEN (SELECT count(*) FROM (SELECT DISTINCT ident, type, name, continent, gps_code, iata_code, local_code, iso_country FROM airport_codes WHERE iso_country = 'US' AND type <> 'closed')) > 0 THEN 'ok' ELSE 'empty' END AS status
UNION ALL
SELECT 'airports_stats' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT ident, elevation_ft, coordinates FROM airport_codes WHERE iso_country = 'US' AND type <> 'closed')) AS n_rows, CASE WHEN (SELECT count(*) FROM (SELECT DISTINCT ident, elevation_ft, coordinates FROM airport_codes WHERE iso_country = 'US' AND type <> 'closed')) > 0 THEN 'ok' ELSE 'empty' END AS status
