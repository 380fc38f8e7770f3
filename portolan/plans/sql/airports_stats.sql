SELECT DISTINCT ident, elevation_ft, coordinates
FROM airport_codes WHERE iso_country = 'US' AND type <> 'closed'
