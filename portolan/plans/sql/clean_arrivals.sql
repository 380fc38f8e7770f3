SELECT cic_id, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94age, i94visa,
       "count", dtadfile, entdepa, entdepd, matflag, biryear, dtaddto, gender, airline, admnum, fltno, visatype
FROM arrivals
WHERE (i94port IS NULL OR i94port NOT IN ('XXX', 'UNK'))
  AND COLUMNS(* EXCLUDE (insnum, entdepu, occup, visapost)) IS NOT NULL
  AND NOT isnan(cic_id) AND NOT isnan(i94yr) AND NOT isnan(i94mon) AND NOT isnan(i94cit) AND NOT isnan(i94res)
  AND NOT isnan(arrdate) AND NOT isnan(i94mode) AND NOT isnan(depdate) AND NOT isnan(i94age) AND NOT isnan(i94visa)
  AND NOT isnan("count") AND NOT isnan(biryear) AND NOT isnan(admnum)
