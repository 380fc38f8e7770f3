SELECT ident, type, name, elevation_ft, continent, iso_country, iso_region, municipality,
       gps_code, iata_code, local_code, coordinates
FROM airport_codes WHERE iata_code IS NOT NULL
