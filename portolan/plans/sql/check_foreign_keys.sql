WITH imm AS (SELECT DISTINCT cic_id, i94cit AS cit, i94res AS res, i94visa, i94age, occup, gender, i94addr, insnum FROM arrivals),
flt AS (SELECT DISTINCT cic_id, fltno, airline FROM arrivals),
fact AS (SELECT DISTINCT cic_id FROM arrivals),
codes AS (SELECT DISTINCT CAST(TRY_CAST(code AS BIGINT) AS DOUBLE) AS code_num FROM {countries} WHERE TRY_CAST(code AS BIGINT) IS NOT NULL)
SELECT 'dim_immigrants' AS child_table, 'cit' AS child_column, 'countries' AS parent_table, 'code' AS parent_column,
       count(*) AS n_orphan_rows, count(DISTINCT cit) AS n_orphan_values
FROM imm WHERE cit IS NOT NULL AND cit NOT IN (SELECT code_num FROM codes)
UNION ALL
SELECT 'dim_immigrants', 'res', 'countries', 'code', count(*), count(DISTINCT res)
FROM imm WHERE res IS NOT NULL AND res NOT IN (SELECT code_num FROM codes)
UNION ALL
SELECT 'dim_immigrants', 'cic_id', 'fact_immigration', 'cic_id', count(*), count(DISTINCT cic_id)
FROM imm WHERE cic_id IS NOT NULL AND cic_id NOT IN (SELECT cic_id FROM fact WHERE cic_id IS NOT NULL)
UNION ALL
SELECT 'dim_flight_details', 'cic_id', 'fact_immigration', 'cic_id', count(*), count(DISTINCT cic_id)
FROM flt WHERE cic_id IS NOT NULL AND cic_id NOT IN (SELECT cic_id FROM fact WHERE cic_id IS NOT NULL)
