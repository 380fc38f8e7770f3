SELECT DISTINCT ident, type, name, continent, gps_code, iata_code, local_code, iso_country
FROM airport_codes WHERE iso_country = 'US' AND type <> 'closed'
