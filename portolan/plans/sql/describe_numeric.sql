SELECT 'cic_id' AS column_name, count("cic_id") AS n, avg("cic_id") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "cic_id" AS v, avg("cic_id") OVER () AS m FROM arrivals WHERE "cic_id" IS NOT NULL AND NOT isnan("cic_id"))) AS stddev, min("cic_id") AS min,
       quantile_cont("cic_id", 0.25) AS q25, quantile_cont("cic_id", 0.5) AS q50, quantile_cont("cic_id", 0.75) AS q75, max("cic_id") AS max
FROM arrivals WHERE "cic_id" IS NOT NULL AND NOT isnan("cic_id")
UNION ALL
SELECT 'i94yr' AS column_name, count("i94yr") AS n, avg("i94yr") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "i94yr" AS v, avg("i94yr") OVER () AS m FROM arrivals WHERE "i94yr" IS NOT NULL AND NOT isnan("i94yr"))) AS stddev, min("i94yr") AS min,
       quantile_cont("i94yr", 0.25) AS q25, quantile_cont("i94yr", 0.5) AS q50, quantile_cont("i94yr", 0.75) AS q75, max("i94yr") AS max
FROM arrivals WHERE "i94yr" IS NOT NULL AND NOT isnan("i94yr")
UNION ALL
SELECT 'i94mon' AS column_name, count("i94mon") AS n, avg("i94mon") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "i94mon" AS v, avg("i94mon") OVER () AS m FROM arrivals WHERE "i94mon" IS NOT NULL AND NOT isnan("i94mon"))) AS stddev, min("i94mon") AS min,
       quantile_cont("i94mon", 0.25) AS q25, quantile_cont("i94mon", 0.5) AS q50, quantile_cont("i94mon", 0.75) AS q75, max("i94mon") AS max
FROM arrivals WHERE "i94mon" IS NOT NULL AND NOT isnan("i94mon")
UNION ALL
SELECT 'i94cit' AS column_name, count("i94cit") AS n, avg("i94cit") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "i94cit" AS v, avg("i94cit") OVER () AS m FROM arrivals WHERE "i94cit" IS NOT NULL AND NOT isnan("i94cit"))) AS stddev, min("i94cit") AS min,
       quantile_cont("i94cit", 0.25) AS q25, quantile_cont("i94cit", 0.5) AS q50, quantile_cont("i94cit", 0.75) AS q75, max("i94cit") AS max
FROM arrivals WHERE "i94cit" IS NOT NULL AND NOT isnan("i94cit")
UNION ALL
SELECT 'i94res' AS column_name, count("i94res") AS n, avg("i94res") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "i94res" AS v, avg("i94res") OVER () AS m FROM arrivals WHERE "i94res" IS NOT NULL AND NOT isnan("i94res"))) AS stddev, min("i94res") AS min,
       quantile_cont("i94res", 0.25) AS q25, quantile_cont("i94res", 0.5) AS q50, quantile_cont("i94res", 0.75) AS q75, max("i94res") AS max
FROM arrivals WHERE "i94res" IS NOT NULL AND NOT isnan("i94res")
UNION ALL
SELECT 'arrdate' AS column_name, count("arrdate") AS n, avg("arrdate") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "arrdate" AS v, avg("arrdate") OVER () AS m FROM arrivals WHERE "arrdate" IS NOT NULL AND NOT isnan("arrdate"))) AS stddev, min("arrdate") AS min,
       quantile_cont("arrdate", 0.25) AS q25, quantile_cont("arrdate", 0.5) AS q50, quantile_cont("arrdate", 0.75) AS q75, max("arrdate") AS max
FROM arrivals WHERE "arrdate" IS NOT NULL AND NOT isnan("arrdate")
UNION ALL
SELECT 'i94mode' AS column_name, count("i94mode") AS n, avg("i94mode") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "i94mode" AS v, avg("i94mode") OVER () AS m FROM arrivals WHERE "i94mode" IS NOT NULL AND NOT isnan("i94mode"))) AS stddev, min("i94mode") AS min,
       quantile_cont("i94mode", 0.25) AS q25, quantile_cont("i94mode", 0.5) AS q50, quantile_cont("i94mode", 0.75) AS q75, max("i94mode") AS max
FROM arrivals WHERE "i94mode" IS NOT NULL AND NOT isnan("i94mode")
UNION ALL
SELECT 'depdate' AS column_name, count("depdate") AS n, avg("depdate") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "depdate" AS v, avg("depdate") OVER () AS m FROM arrivals WHERE "depdate" IS NOT NULL AND NOT isnan("depdate"))) AS stddev, min("depdate") AS min,
       quantile_cont("depdate", 0.25) AS q25, quantile_cont("depdate", 0.5) AS q50, quantile_cont("depdate", 0.75) AS q75, max("depdate") AS max
FROM arrivals WHERE "depdate" IS NOT NULL AND NOT isnan("depdate")
UNION ALL
SELECT 'i94age' AS column_name, count("i94age") AS n, avg("i94age") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "i94age" AS v, avg("i94age") OVER () AS m FROM arrivals WHERE "i94age" IS NOT NULL AND NOT isnan("i94age"))) AS stddev, min("i94age") AS min,
       quantile_cont("i94age", 0.25) AS q25, quantile_cont("i94age", 0.5) AS q50, quantile_cont("i94age", 0.75) AS q75, max("i94age") AS max
FROM arrivals WHERE "i94age" IS NOT NULL AND NOT isnan("i94age")
UNION ALL
SELECT 'i94visa' AS column_name, count("i94visa") AS n, avg("i94visa") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "i94visa" AS v, avg("i94visa") OVER () AS m FROM arrivals WHERE "i94visa" IS NOT NULL AND NOT isnan("i94visa"))) AS stddev, min("i94visa") AS min,
       quantile_cont("i94visa", 0.25) AS q25, quantile_cont("i94visa", 0.5) AS q50, quantile_cont("i94visa", 0.75) AS q75, max("i94visa") AS max
FROM arrivals WHERE "i94visa" IS NOT NULL AND NOT isnan("i94visa")
UNION ALL
SELECT 'count' AS column_name, count("count") AS n, avg("count") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "count" AS v, avg("count") OVER () AS m FROM arrivals WHERE "count" IS NOT NULL AND NOT isnan("count"))) AS stddev, min("count") AS min,
       quantile_cont("count", 0.25) AS q25, quantile_cont("count", 0.5) AS q50, quantile_cont("count", 0.75) AS q75, max("count") AS max
FROM arrivals WHERE "count" IS NOT NULL AND NOT isnan("count")
UNION ALL
SELECT 'biryear' AS column_name, count("biryear") AS n, avg("biryear") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "biryear" AS v, avg("biryear") OVER () AS m FROM arrivals WHERE "biryear" IS NOT NULL AND NOT isnan("biryear"))) AS stddev, min("biryear") AS min,
       quantile_cont("biryear", 0.25) AS q25, quantile_cont("biryear", 0.5) AS q50, quantile_cont("biryear", 0.75) AS q75, max("biryear") AS max
FROM arrivals WHERE "biryear" IS NOT NULL AND NOT isnan("biryear")
UNION ALL
SELECT 'admnum' AS column_name, count("admnum") AS n, avg("admnum") AS mean, (SELECT sqrt(sum((v - m) ** 2) / nullif(count(*) - 1, 0)) FROM (SELECT "admnum" AS v, avg("admnum") OVER () AS m FROM arrivals WHERE "admnum" IS NOT NULL AND NOT isnan("admnum"))) AS stddev, min("admnum") AS min,
       quantile_cont("admnum", 0.25) AS q25, quantile_cont("admnum", 0.5) AS q50, quantile_cont("admnum", 0.75) AS q75, max("admnum") AS max
FROM arrivals WHERE "admnum" IS NOT NULL AND NOT isnan("admnum")
