WITH a AS (SELECT DISTINCT ident, coordinates, elevation_ft FROM airport_codes),
p AS (
    SELECT ident, elevation_ft,
           regexp_replace(split_part(coordinates, ',', 1), '^\s+|\s+$', '', 'g') AS lon_t,
           CASE WHEN strpos(coordinates, ',') > 0 THEN regexp_replace(substr(coordinates, strpos(coordinates, ',') + 1), '^\s+|\s+$', '', 'g') END AS lat_t
    FROM a
), n AS (
    SELECT ident, elevation_ft,
           CASE WHEN regexp_full_match(lon_t, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(lon_t AS DOUBLE) END AS lon,
           CASE WHEN regexp_full_match(lat_t, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(lat_t AS DOUBLE) END AS lat
    FROM p
)
SELECT ident,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon END AS longitude,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lat END AS latitude,
       CASE WHEN regexp_full_match(trim(elevation_ft), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(elevation_ft) AS DOUBLE) * 0.3048 END AS elevation_m
FROM n
