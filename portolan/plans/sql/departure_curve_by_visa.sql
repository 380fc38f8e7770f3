WITH stays AS (SELECT cic_id, CAST(coalesce(floor(max(depdate)), 20819) - floor(min(arrdate)) AS INTEGER) AS day, max(depdate) IS NOT NULL AS gone
               FROM arrivals GROUP BY 1),
pairs AS (SELECT visatype, day, gone FROM (SELECT DISTINCT cic_id, visatype FROM arrivals) JOIN stays USING (cic_id) WHERE day >= 0),
days AS (SELECT visatype, day, count(*) FILTER (WHERE gone) AS n_left, sum(count(*)) OVER (PARTITION BY visatype ORDER BY day DESC) AS n_at_risk
         FROM pairs GROUP BY 1, 2)
SELECT visatype, day, CAST(n_at_risk AS BIGINT) AS n_at_risk, n_left,
       product(1 - n_left / n_at_risk) OVER (PARTITION BY visatype ORDER BY day) AS share_present
FROM days WHERE n_left > 0
