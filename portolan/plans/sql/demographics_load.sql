SELECT 'city_demography' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT city, state, state_code, male_population, female_population, foreign_born, number_of_veterans, race FROM city_demographics)) AS n_rows
UNION ALL
SELECT 'city_stats' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT city, state_code, median_age, average_household_size, "count" FROM city_demographics)) AS n_rows
