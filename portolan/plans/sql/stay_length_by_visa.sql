WITH rec AS (SELECT cic_id, min(arrdate) AS arr, max(depdate) AS dep FROM arrivals GROUP BY cic_id),
pairs AS (SELECT DISTINCT cic_id, visatype FROM arrivals),
st AS (SELECT p.visatype, r.dep - r.arr AS stay FROM pairs p JOIN rec r USING (cic_id) WHERE r.dep - r.arr >= 0)
SELECT visatype, count(*) AS n_stays, avg(stay) AS mean_days, quantile_cont(stay, 0.5) AS median_days,
       min(stay) AS min_days, max(stay) AS max_days
FROM st GROUP BY visatype
