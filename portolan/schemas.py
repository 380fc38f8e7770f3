"""Declared schemas: the raw sources and the nine warehouse tables.

Raw sources are always read through these declarations and selected by
column name, so an absent column fails loudly at plan time instead of
shifting data between columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 28 columns of a raw monthly arrivals file, in file order.
ARRIVAL_FIELDS: list[tuple[str, T.DataType]] = [
    ("cic_id", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D),
    ("i94port", S), ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D),
    ("i94age", D), ("i94visa", D), ("count", D), ("dtadfile", S), ("visapost", S),
    ("occup", S), ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S),
    ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S), ("airline", S),
    ("admnum", D), ("fltno", S), ("visatype", S),
]
ARRIVALS = struct(ARRIVAL_FIELDS)
ARRIVAL_COLUMNS = [n for n, _ in ARRIVAL_FIELDS]

# Warehouse names of the raw arrival columns, in the same order.
WAREHOUSE_NAMES = [
    "cic_id", "year", "month", "cit", "res", "port", "arrival_date", "mode",
    "address", "departure_date", "age", "visa", "count", "date_logged",
    "dept_visa_issuance", "occupation", "arrival_flag", "departure_flag",
    "update_flag", "match_flag", "birth_year", "max_stay_date", "gender",
    "INS_number", "airline", "admission_number", "flight_number", "visatype",
]
RENAME_MAP = dict(zip(ARRIVAL_COLUMNS, WAREHOUSE_NAMES))

LABEL_LINES = struct([("line_no", T.LongType()), ("line", S)])

DEMOGRAPHIC_COLUMNS = [
    "city", "state", "median_age", "male_population", "female_population",
    "total_population", "number_of_veterans", "foreign_born",
    "average_household_size", "state_code", "race", "count",
]
DEMOGRAPHICS = struct([(c, S) for c in DEMOGRAPHIC_COLUMNS])

AIRPORT_COLUMNS = [
    "ident", "type", "name", "elevation_ft", "continent", "iso_country",
    "iso_region", "municipality", "gps_code", "iata_code", "local_code", "coordinates",
]
AIRPORTS = struct([(c, S) for c in AIRPORT_COLUMNS])

# Line ranges [first, last) of the country and port sections of the label file.
COUNTRY_LINES = (10, 298)
PORT_LINES = (303, 962)
STATE_LINES = (974, 1029)

# Output schema of each warehouse table, in column order.
WAREHOUSE_TABLES: dict[str, list[tuple[str, str]]] = {
    "fact_immigration": [
        ("cic_id", "double"), ("year", "double"), ("month", "double"),
        ("arrival_date", "date"), ("departure_date", "date"), ("mode", "double"),
        ("visatype", "string"),
    ],
    "dim_immigrants": [
        ("id", "bigint"), ("cic_id", "double"), ("cit", "double"), ("res", "double"),
        ("visa", "double"), ("age", "double"), ("occupation", "string"),
        ("gender", "string"), ("address", "string"), ("INS_number", "string"),
    ],
    "dim_flight_details": [
        ("id", "bigint"), ("cic_id", "double"), ("flight_number", "string"),
        ("airline", "string"),
    ],
    "countries": [("id", "bigint"), ("code", "string"), ("country", "string")],
    "cities": [
        ("id", "bigint"), ("code", "string"), ("city", "string"), ("state", "string"),
    ],
    "city_demography": [
        ("city", "string"), ("state", "string"), ("state_code", "string"),
        ("male_population", "string"), ("female_population", "string"),
        ("foreign_born", "string"), ("number_of_veterans", "string"), ("race", "string"),
    ],
    "city_stats": [
        ("city", "string"), ("state_code", "string"), ("median_age", "string"),
        ("average_household_size", "string"), ("count", "string"),
    ],
    "airports_dim": [
        ("ident", "string"), ("type", "string"), ("name", "string"),
        ("continent", "string"), ("gps_code", "string"), ("iata_code", "string"),
        ("local_code", "string"), ("iso_country", "string"),
    ],
    "airports_stats": [
        ("ident", "string"), ("elevation_ft", "string"), ("coordinates", "string"),
    ],
}
TABLE_ORDER = list(WAREHOUSE_TABLES)
