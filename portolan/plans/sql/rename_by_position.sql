SELECT cic_id, i94yr AS year, i94mon AS month, i94cit AS cit, i94res AS res, i94port AS port,
       arrdate AS arrival_date, i94mode AS mode, i94addr AS address, depdate AS departure_date, i94age AS age,
       i94visa AS visa, "count", dtadfile AS date_logged, visapost AS dept_visa_issuance, occup AS occupation,
       entdepa AS arrival_flag, entdepd AS departure_flag, entdepu AS update_flag, matflag AS match_flag,
       biryear AS birth_year, dtaddto AS max_stay_date, gender, insnum AS INS_number, airline,
       admnum AS admission_number, fltno AS flight_number, visatype
FROM arrivals
