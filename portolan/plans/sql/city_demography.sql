SELECT DISTINCT city, state, state_code, male_population, female_population, foreign_born, number_of_veterans, race
FROM city_demographics
