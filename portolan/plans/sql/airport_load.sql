SELECT 'airports_dim' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT ident, type, name, continent, gps_code, iata_code, local_code, iso_country FROM airport_codes WHERE iso_country = 'US' AND type <> 'closed')) AS n_rows
UNION ALL
SELECT 'airports_stats' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT ident, elevation_ft, coordinates FROM airport_codes WHERE iso_country = 'US' AND type <> 'closed')) AS n_rows
