WITH ports AS (SELECT DISTINCT code FROM {cities}),
valid AS (
    SELECT DISTINCT CAST(TRY_CAST(code AS BIGINT) AS DOUBLE) AS code_num FROM {countries}
    WHERE TRY_CAST(code AS BIGINT) IS NOT NULL
      AND NOT (starts_with(country, 'INVALID') OR starts_with(country, 'No Country Code') OR starts_with(country, 'Collapsed'))
)
SELECT * FROM (
    SELECT a.*,
           CASE WHEN a.i94port IS NULL OR a.i94port NOT IN (SELECT code FROM ports) THEN 'port'
                WHEN a.i94cit IS NULL OR a.i94cit NOT IN (SELECT code_num FROM valid) THEN 'cit'
                WHEN a.i94res IS NULL OR a.i94res NOT IN (SELECT code_num FROM valid) THEN 'res' END AS reason
    FROM arrivals a
) t WHERE reason IS NOT NULL
