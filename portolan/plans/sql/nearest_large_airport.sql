WITH a AS (
    SELECT DISTINCT ident, type,
           TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS lon,
           TRY_CAST(trim(substr(coordinates, strpos(coordinates, ',') + 1)) AS DOUBLE) AS lat
    FROM airport_codes WHERE iso_country = 'US' AND type <> 'closed'
), known AS (
    SELECT * FROM a WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
), pairs AS (
    SELECT p.ident, q.ident AS nearest_ident,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(q.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin(radians(q.lon - p.lon) / 2), 2)))) AS distance_km
    FROM known p JOIN known q ON q.type = 'large_airport' AND q.ident <> p.ident
), best AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY ident ORDER BY round(distance_km, 9), nearest_ident) = 1
)
SELECT ident, nearest_ident, distance_km FROM a LEFT JOIN best USING (ident)
