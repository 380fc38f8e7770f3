SELECT * FROM (VALUES
    ('fact_immigration', 1, 'cic_id', 'double', 'cic_id', 'double', true),
    ('fact_immigration', 2, 'year', 'double', 'year', 'double', true),
    ('fact_immigration', 3, 'month', 'double', 'month', 'double', true),
    ('fact_immigration', 4, 'arrival_date', 'date', 'arrival_date', 'date', true),
    ('fact_immigration', 5, 'departure_date', 'date', 'departure_date', 'date', true),
    ('fact_immigration', 6, 'mode', 'double', 'mode', 'double', true),
    ('fact_immigration', 7, 'visatype', 'string', 'visatype', 'string', true),
    ('dim_immigrants', 1, 'id', 'bigint', 'id', 'bigint', true),
    ('dim_immigrants', 2, 'cic_id', 'double', 'cic_id', 'double', true),
    ('dim_immigrants', 3, 'cit', 'double', 'cit', 'double', true),
    ('dim_immigrants', 4, 'res', 'double', 'res', 'double', true),
    ('dim_immigrants', 5, 'visa', 'double', 'visa', 'double', true),
    ('dim_immigrants', 6, 'age', 'double', 'age', 'double', true),
    ('dim_immigrants', 7, 'occupation', 'string', 'occupation', 'string', true),
    ('dim_immigrants', 8, 'gender', 'string', 'gender', 'string', true),
    ('dim_immigrants', 9, 'address', 'string', 'address', 'string', true),
    ('dim_immigrants', 10, 'INS_number', 'string', 'INS_number', 'string', true),
    ('dim_flight_details', 1, 'id', 'bigint', 'id', 'bigint', true),
    ('dim_flight_details', 2, 'cic_id', 'double', 'cic_id', 'double', true),
    ('dim_flight_details', 3, 'flight_number', 'string', 'flight_number', 'string', true),
    ('dim_flight_details', 4, 'airline', 'string', 'airline', 'string', true),
    ('countries', 1, 'id', 'bigint', 'id', 'bigint', true),
    ('countries', 2, 'code', 'string', 'code', 'string', true),
    ('countries', 3, 'country', 'string', 'country', 'string', true),
    ('cities', 1, 'id', 'bigint', 'id', 'bigint', true),
    ('cities', 2, 'code', 'string', 'code', 'string', true),
    ('cities', 3, 'city', 'string', 'city', 'string', true),
    ('cities', 4, 'state', 'string', 'state', 'string', true),
    ('city_demography', 1, 'city', 'string', 'city', 'string', true),
    ('city_demography', 2, 'state', 'string', 'state', 'string', true),
    ('city_demography', 3, 'state_code', 'string', 'state_code', 'string', true),
    ('city_demography', 4, 'male_population', 'string', 'male_population', 'string', true),
    ('city_demography', 5, 'female_population', 'string', 'female_population', 'string', true),
    ('city_demography', 6, 'foreign_born', 'string', 'foreign_born', 'string', true),
    ('city_demography', 7, 'number_of_veterans', 'string', 'number_of_veterans', 'string', true),
    ('city_demography', 8, 'race', 'string', 'race', 'string', true),
    ('city_stats', 1, 'city', 'string', 'city', 'string', true),
    ('city_stats', 2, 'state_code', 'string', 'state_code', 'string', true),
    ('city_stats', 3, 'median_age', 'string', 'median_age', 'string', true),
    ('city_stats', 4, 'average_household_size', 'string', 'average_household_size', 'string', true),
    ('city_stats', 5, 'count', 'string', 'count', 'string', true),
    ('airports_dim', 1, 'ident', 'string', 'ident', 'string', true),
    ('airports_dim', 2, 'type', 'string', 'type', 'string', true),
    ('airports_dim', 3, 'name', 'string', 'name', 'string', true),
    ('airports_dim', 4, 'continent', 'string', 'continent', 'string', true),
    ('airports_dim', 5, 'gps_code', 'string', 'gps_code', 'string', true),
    ('airports_dim', 6, 'iata_code', 'string', 'iata_code', 'string', true),
    ('airports_dim', 7, 'local_code', 'string', 'local_code', 'string', true),
    ('airports_dim', 8, 'iso_country', 'string', 'iso_country', 'string', true),
    ('airports_stats', 1, 'ident', 'string', 'ident', 'string', true),
    ('airports_stats', 2, 'elevation_ft', 'string', 'elevation_ft', 'string', true),
    ('airports_stats', 3, 'coordinates', 'string', 'coordinates', 'string', true)
) AS t(table_name, position, expected_name, expected_type, actual_name, actual_type, passed)
