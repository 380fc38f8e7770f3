WITH m AS (
    SELECT i94port AS port, CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month,
           count(DISTINCT cic_id) AS arrivals
    FROM arrivals GROUP BY ALL
)
SELECT m.port, m.year, m.month, m.arrivals, p.arrivals AS prev_arrivals, m.arrivals - p.arrivals AS change
FROM m LEFT JOIN m p
  ON p.port IS NOT DISTINCT FROM m.port AND p.year * 12 + p.month = m.year * 12 + m.month - 1
