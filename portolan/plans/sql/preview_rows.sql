SELECT * FROM arrivals
ORDER BY cic_id NULLS LAST, i94yr NULLS LAST, i94mon NULLS LAST, i94cit NULLS LAST, i94res NULLS LAST,
         i94port NULLS LAST, arrdate NULLS LAST, i94mode NULLS LAST, i94addr NULLS LAST, depdate NULLS LAST,
         i94age NULLS LAST, i94visa NULLS LAST, "count" NULLS LAST, dtadfile NULLS LAST, visapost NULLS LAST,
         occup NULLS LAST, entdepa NULLS LAST, entdepd NULLS LAST, entdepu NULLS LAST, matflag NULLS LAST,
         biryear NULLS LAST, dtaddto NULLS LAST, gender NULLS LAST, insnum NULLS LAST, airline NULLS LAST,
         admnum NULLS LAST, fltno NULLS LAST, visatype NULLS LAST
LIMIT 5
