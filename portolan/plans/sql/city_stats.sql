SELECT DISTINCT city, state_code, median_age, average_household_size, "count" FROM city_demographics
