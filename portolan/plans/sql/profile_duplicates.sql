SELECT 'arrivals' AS table_name, 'cic_id' AS key_columns,
       (SELECT count(*) FROM arrivals) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM arrivals)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT cic_id FROM arrivals)) AS n_distinct_keys,
       (SELECT count(*) FROM arrivals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arrivals)) AS n_surplus_rows,
       (SELECT count(*) FROM (SELECT cic_id FROM (SELECT DISTINCT * FROM arrivals) GROUP BY ALL HAVING count(*) > 1)) AS n_conflicting_keys
UNION ALL
SELECT 'label_lines' AS table_name, 'line_no' AS key_columns,
       (SELECT count(*) FROM label_lines) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM label_lines)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT line_no FROM label_lines)) AS n_distinct_keys,
       (SELECT count(*) FROM label_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM label_lines)) AS n_surplus_rows,
       (SELECT count(*) FROM (SELECT line_no FROM (SELECT DISTINCT * FROM label_lines) GROUP BY ALL HAVING count(*) > 1)) AS n_conflicting_keys
UNION ALL
SELECT 'city_demographics' AS table_name, 'city,state,race' AS key_columns,
       (SELECT count(*) FROM city_demographics) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM city_demographics)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT city, state, race FROM city_demographics)) AS n_distinct_keys,
       (SELECT count(*) FROM city_demographics) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city_demographics)) AS n_surplus_rows,
       (SELECT count(*) FROM (SELECT city, state, race FROM (SELECT DISTINCT * FROM city_demographics) GROUP BY ALL HAVING count(*) > 1)) AS n_conflicting_keys
UNION ALL
SELECT 'airport_codes' AS table_name, 'ident' AS key_columns,
       (SELECT count(*) FROM airport_codes) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM airport_codes)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT ident FROM airport_codes)) AS n_distinct_keys,
       (SELECT count(*) FROM airport_codes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM airport_codes)) AS n_surplus_rows,
       (SELECT count(*) FROM (SELECT ident FROM (SELECT DISTINCT * FROM airport_codes) GROUP BY ALL HAVING count(*) > 1)) AS n_conflicting_keys
