SELECT 'arrivals' AS table_name, 'cic_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "cic_id" IS NULL OR isnan("cic_id")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "cic_id" IS NULL OR isnan("cic_id")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94yr' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94yr" IS NULL OR isnan("i94yr")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "i94yr" IS NULL OR isnan("i94yr")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mon' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94mon" IS NULL OR isnan("i94mon")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "i94mon" IS NULL OR isnan("i94mon")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94cit' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94cit" IS NULL OR isnan("i94cit")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "i94cit" IS NULL OR isnan("i94cit")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94res' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94res" IS NULL OR isnan("i94res")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "i94res" IS NULL OR isnan("i94res")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94port' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94port" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "i94port" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'arrdate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "arrdate" IS NULL OR isnan("arrdate")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "arrdate" IS NULL OR isnan("arrdate")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mode' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94mode" IS NULL OR isnan("i94mode")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "i94mode" IS NULL OR isnan("i94mode")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94addr' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94addr" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "i94addr" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'depdate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "depdate" IS NULL OR isnan("depdate")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "depdate" IS NULL OR isnan("depdate")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94age' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94age" IS NULL OR isnan("i94age")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "i94age" IS NULL OR isnan("i94age")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94visa' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "i94visa" IS NULL OR isnan("i94visa")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "i94visa" IS NULL OR isnan("i94visa")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'count' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "count" IS NULL OR isnan("count")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "count" IS NULL OR isnan("count")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtadfile' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "dtadfile" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "dtadfile" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visapost' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "visapost" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "visapost" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'occup' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "occup" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "occup" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepa' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "entdepa" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "entdepa" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepd' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "entdepd" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "entdepd" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepu' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "entdepu" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "entdepu" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'matflag' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "matflag" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "matflag" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'biryear' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "biryear" IS NULL OR isnan("biryear")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "biryear" IS NULL OR isnan("biryear")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtaddto' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "dtaddto" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "dtaddto" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'gender' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "gender" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "gender" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'insnum' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "insnum" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "insnum" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'airline' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "airline" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "airline" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'admnum' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "admnum" IS NULL OR isnan("admnum")) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "admnum" IS NULL OR isnan("admnum")) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'fltno' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fltno" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "fltno" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visatype' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "visatype" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "visatype" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM arrivals
UNION ALL
SELECT 'label_lines' AS table_name, 'line_no' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "line_no" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "line_no" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM label_lines
UNION ALL
SELECT 'label_lines' AS table_name, 'line' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "line" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "line" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM label_lines
UNION ALL
SELECT 'city_demographics' AS table_name, 'city' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "city" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "city" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'state' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "state" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "state" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'median_age' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "median_age" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "median_age" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'male_population' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "male_population" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "male_population" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'female_population' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "female_population" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "female_population" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'total_population' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "total_population" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "total_population" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'number_of_veterans' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "number_of_veterans" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "number_of_veterans" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'foreign_born' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "foreign_born" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "foreign_born" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'average_household_size' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "average_household_size" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "average_household_size" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'state_code' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "state_code" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "state_code" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'race' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "race" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "race" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'count' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "count" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "count" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM city_demographics
UNION ALL
SELECT 'airport_codes' AS table_name, 'ident' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "ident" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "ident" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'type' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "type" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "type" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "name" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "name" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'elevation_ft' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "elevation_ft" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "elevation_ft" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'continent' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "continent" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "continent" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iso_country' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "iso_country" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "iso_country" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iso_region' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "iso_region" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "iso_region" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'municipality' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "municipality" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "municipality" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'gps_code' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "gps_code" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "gps_code" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iata_code' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "iata_code" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "iata_code" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'local_code' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "local_code" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "local_code" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'coordinates' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "coordinates" IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE "coordinates" IS NULL) AS DOUBLE) / count(*) END AS null_share FROM airport_codes
