SELECT 'city_demography' AS table_name, 'male_population' AS column_name, 'bigint' AS target_type, count("male_population") AS n_values, count(*) FILTER (WHERE "male_population" IS NOT NULL AND NOT regexp_full_match(regexp_replace("male_population", '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.0*)?|\.0+)')) AS n_failed FROM (SELECT DISTINCT city, state, state_code, male_population, female_population, foreign_born, number_of_veterans, race FROM city_demographics) t
UNION ALL
SELECT 'city_demography' AS table_name, 'female_population' AS column_name, 'bigint' AS target_type, count("female_population") AS n_values, count(*) FILTER (WHERE "female_population" IS NOT NULL AND NOT regexp_full_match(regexp_replace("female_population", '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.0*)?|\.0+)')) AS n_failed FROM (SELECT DISTINCT city, state, state_code, male_population, female_population, foreign_born, number_of_veterans, race FROM city_demographics) t
UNION ALL
SELECT 'city_demography' AS table_name, 'foreign_born' AS column_name, 'bigint' AS target_type, count("foreign_born") AS n_values, count(*) FILTER (WHERE "foreign_born" IS NOT NULL AND NOT regexp_full_match(regexp_replace("foreign_born", '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.0*)?|\.0+)')) AS n_failed FROM (SELECT DISTINCT city, state, state_code, male_population, female_population, foreign_born, number_of_veterans, race FROM city_demographics) t
UNION ALL
SELECT 'city_demography' AS table_name, 'number_of_veterans' AS column_name, 'bigint' AS target_type, count("number_of_veterans") AS n_values, count(*) FILTER (WHERE "number_of_veterans" IS NOT NULL AND NOT regexp_full_match(regexp_replace("number_of_veterans", '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.0*)?|\.0+)')) AS n_failed FROM (SELECT DISTINCT city, state, state_code, male_population, female_population, foreign_born, number_of_veterans, race FROM city_demographics) t
UNION ALL
SELECT 'city_stats' AS table_name, 'count' AS column_name, 'bigint' AS target_type, count("count") AS n_values, count(*) FILTER (WHERE "count" IS NOT NULL AND NOT regexp_full_match(regexp_replace("count", '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.0*)?|\.0+)')) AS n_failed FROM (SELECT DISTINCT city, state_code, median_age, average_household_size, "count" FROM city_demographics) t
UNION ALL
SELECT 'city_stats' AS table_name, 'median_age' AS column_name, 'double' AS target_type, count("median_age") AS n_values, count(*) FILTER (WHERE "median_age" IS NOT NULL AND NOT regexp_full_match(regexp_replace("median_age", '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')) AS n_failed FROM (SELECT DISTINCT city, state_code, median_age, average_household_size, "count" FROM city_demographics) t
UNION ALL
SELECT 'city_stats' AS table_name, 'average_household_size' AS column_name, 'double' AS target_type, count("average_household_size") AS n_values, count(*) FILTER (WHERE "average_household_size" IS NOT NULL AND NOT regexp_full_match(regexp_replace("average_household_size", '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')) AS n_failed FROM (SELECT DISTINCT city, state_code, median_age, average_household_size, "count" FROM city_demographics) t
UNION ALL
SELECT 'airports_stats' AS table_name, 'elevation_ft' AS column_name, 'bigint' AS target_type, count("elevation_ft") AS n_values, count(*) FILTER (WHERE "elevation_ft" IS NOT NULL AND NOT regexp_full_match(regexp_replace("elevation_ft", '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.0*)?|\.0+)')) AS n_failed FROM (SELECT DISTINCT ident, elevation_ft, coordinates FROM airport_codes WHERE iso_country = 'US' AND type <> 'closed') t
