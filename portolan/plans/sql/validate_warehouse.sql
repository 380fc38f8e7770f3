SELECT * FROM (VALUES
    ('fact_immigration', 'schema', true),
    ('fact_immigration', 'not_empty', true),
    ('dim_immigrants', 'schema', true),
    ('dim_immigrants', 'not_empty', true),
    ('dim_flight_details', 'schema', true),
    ('dim_flight_details', 'not_empty', true),
    ('countries', 'schema', true),
    ('countries', 'not_empty', true),
    ('cities', 'schema', true),
    ('cities', 'not_empty', true),
    ('city_demography', 'schema', true),
    ('city_demography', 'not_empty', true),
    ('city_stats', 'schema', true),
    ('city_stats', 'not_empty', true),
    ('airports_dim', 'schema', true),
    ('airports_dim', 'not_empty', true),
    ('airports_stats', 'schema', true),
    ('airports_stats', 'not_empty', true)
) AS t(table_name, check_name, passed)
