WITH d AS (SELECT DISTINCT * FROM arrivals),
n AS (SELECT cic_id, count(*) AS n_rows FROM arrivals GROUP BY cic_id)
SELECT d.cic_id, n.n_rows, count(*) AS n_distinct_rows,
       list_sort(list_filter([
        CASE WHEN count(DISTINCT i94yr) + max(CASE WHEN i94yr IS NULL THEN 1 ELSE 0 END) > 1 THEN 'i94yr' END,
        CASE WHEN count(DISTINCT i94mon) + max(CASE WHEN i94mon IS NULL THEN 1 ELSE 0 END) > 1 THEN 'i94mon' END,
        CASE WHEN count(DISTINCT i94cit) + max(CASE WHEN i94cit IS NULL THEN 1 ELSE 0 END) > 1 THEN 'i94cit' END,
        CASE WHEN count(DISTINCT i94res) + max(CASE WHEN i94res IS NULL THEN 1 ELSE 0 END) > 1 THEN 'i94res' END,
        CASE WHEN count(DISTINCT i94port) + max(CASE WHEN i94port IS NULL THEN 1 ELSE 0 END) > 1 THEN 'i94port' END,
        CASE WHEN count(DISTINCT arrdate) + max(CASE WHEN arrdate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'arrdate' END,
        CASE WHEN count(DISTINCT i94mode) + max(CASE WHEN i94mode IS NULL THEN 1 ELSE 0 END) > 1 THEN 'i94mode' END,
        CASE WHEN count(DISTINCT i94addr) + max(CASE WHEN i94addr IS NULL THEN 1 ELSE 0 END) > 1 THEN 'i94addr' END,
        CASE WHEN count(DISTINCT depdate) + max(CASE WHEN depdate IS NULL THEN 1 ELSE 0 END) > 1 THEN 'depdate' END,
        CASE WHEN count(DISTINCT i94age) + max(CASE WHEN i94age IS NULL THEN 1 ELSE 0 END) > 1 THEN 'i94age' END,
        CASE WHEN count(DISTINCT i94visa) + max(CASE WHEN i94visa IS NULL THEN 1 ELSE 0 END) > 1 THEN 'i94visa' END,
        CASE WHEN count(DISTINCT "count") + max(CASE WHEN "count" IS NULL THEN 1 ELSE 0 END) > 1 THEN 'count' END,
        CASE WHEN count(DISTINCT dtadfile) + max(CASE WHEN dtadfile IS NULL THEN 1 ELSE 0 END) > 1 THEN 'dtadfile' END,
        CASE WHEN count(DISTINCT visapost) + max(CASE WHEN visapost IS NULL THEN 1 ELSE 0 END) > 1 THEN 'visapost' END,
        CASE WHEN count(DISTINCT occup) + max(CASE WHEN occup IS NULL THEN 1 ELSE 0 END) > 1 THEN 'occup' END,
        CASE WHEN count(DISTINCT entdepa) + max(CASE WHEN entdepa IS NULL THEN 1 ELSE 0 END) > 1 THEN 'entdepa' END,
        CASE WHEN count(DISTINCT entdepd) + max(CASE WHEN entdepd IS NULL THEN 1 ELSE 0 END) > 1 THEN 'entdepd' END,
        CASE WHEN count(DISTINCT entdepu) + max(CASE WHEN entdepu IS NULL THEN 1 ELSE 0 END) > 1 THEN 'entdepu' END,
        CASE WHEN count(DISTINCT matflag) + max(CASE WHEN matflag IS NULL THEN 1 ELSE 0 END) > 1 THEN 'matflag' END,
        CASE WHEN count(DISTINCT biryear) + max(CASE WHEN biryear IS NULL THEN 1 ELSE 0 END) > 1 THEN 'biryear' END,
        CASE WHEN count(DISTINCT dtaddto) + max(CASE WHEN dtaddto IS NULL THEN 1 ELSE 0 END) > 1 THEN 'dtaddto' END,
        CASE WHEN count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) > 1 THEN 'gender' END,
        CASE WHEN count(DISTINCT insnum) + max(CASE WHEN insnum IS NULL THEN 1 ELSE 0 END) > 1 THEN 'insnum' END,
        CASE WHEN count(DISTINCT airline) + max(CASE WHEN airline IS NULL THEN 1 ELSE 0 END) > 1 THEN 'airline' END,
        CASE WHEN count(DISTINCT admnum) + max(CASE WHEN admnum IS NULL THEN 1 ELSE 0 END) > 1 THEN 'admnum' END,
        CASE WHEN count(DISTINCT fltno) + max(CASE WHEN fltno IS NULL THEN 1 ELSE 0 END) > 1 THEN 'fltno' END,
        CASE WHEN count(DISTINCT visatype) + max(CASE WHEN visatype IS NULL THEN 1 ELSE 0 END) > 1 THEN 'visatype' END
       ], lambda x: x IS NOT NULL)) AS columns
FROM d JOIN n ON n.cic_id IS NOT DISTINCT FROM d.cic_id
GROUP BY d.cic_id, n.n_rows
HAVING count(*) > 1
