"""Analytics over ports, cities, states and airports.

Joins follow one rule: every side is first aggregated to one row per join
key, so no join can multiply rows, and the large arrival side is reduced to
per-port or per-state counts before it meets any lookup.  The port lookup
comes from a bounded section of the label file and is broadcast; the other
sides are left to adaptive execution, which broadcasts them only when their
measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions.labels import strip_whitespace
from portolan.functions.numbers import parse_decimal, parse_integer
from portolan.operators.nearest import nearest_place
from portolan.plans import lookups
from portolan.plans.tables import us_open_airports
from portolan.sources.raw import read_airports, read_arrivals, read_demographics, read_label_lines

# Race groups reported as columns, with the output column of each.
RACE_COLUMNS = {
    "White": "white",
    "Hispanic or Latino": "hispanic_or_latino",
    "Black or African-American": "black_or_african_american",
    "Asian": "asian",
    "American Indian and Alaska Native": "american_indian_and_alaska_native",
}


def city_key(col: str | Column) -> Column:
    """Upper-cased, trimmed city name: the key that links port labels to demographics."""
    return F.upper(strip_whitespace(col))


def city_figures(demographics: DataFrame) -> DataFrame:
    """One row per (city key, state_code) with the city-level figures read as numbers.

    These figures repeat on every race row of a city; taking the maximum per key
    collapses the repeats and ignores unreadable values.
    """
    return demographics.groupBy(city_key("city").alias("city_key"), "state_code").agg(
        F.max(parse_integer("male_population") + parse_integer("female_population")).alias("male_female"),
        F.max(parse_decimal("median_age")).alias("median_age"),
        F.max(parse_integer("total_population")).alias("total_population"),
        F.max(parse_integer("foreign_born")).alias("foreign_born"),
    )


def airports_per_code(airports: DataFrame) -> DataFrame:
    """Distinct airports per IATA code: all, US open ones and large ones."""
    flagged = airports.where(F.col("iata_code").isNotNull()).select(
        "iata_code",
        "ident",
        (F.coalesce(F.col("iso_country") == "US", F.lit(False)) & F.coalesce(F.col("type") != "closed", F.lit(False))).alias("_us_open"),
        F.coalesce(F.col("type") == "large_airport", F.lit(False)).alias("_large"),
    )
    return flagged.groupBy("iata_code").agg(
        F.count_distinct("ident").alias("n_airports"),
        F.count_distinct(F.when(F.col("_us_open"), F.col("ident"))).alias("n_us_open"),
        F.count_distinct(F.when(F.col("_large"), F.col("ident"))).alias("n_large"),
    )


def arrivals_by_port(
    arrivals: DataFrame, cities: DataFrame, demographics: DataFrame, airports: DataFrame
) -> DataFrame:
    """Distinct records per port with its city and state, the city's male plus
    female population and the number of US open airports carrying the code."""
    per_port = arrivals.groupBy(F.col("i94port").alias("port")).agg(
        F.count_distinct("cic_id").alias("arrivals")
    )
    ports = F.broadcast(cities.select(F.col("code").alias("_code"), "city", "state"))
    with_city = per_port.join(ports, F.col("port") == F.col("_code"), "left")
    figures = city_figures(demographics).select("city_key", F.col("state_code").alias("_sc"), "male_female")
    with_pop = with_city.join(
        figures, (city_key("city") == F.col("city_key")) & (F.col("state") == F.col("_sc")), "left"
    )
    us_open = airports_per_code(airports).select(F.col("iata_code").alias("_iata"), "n_us_open")
    out = with_pop.join(us_open, F.col("port") == F.col("_iata"), "left")
    return out.select(
        "port", "city", "state", "arrivals",
        F.col("male_female").alias("population"),
        F.coalesce("n_us_open", F.lit(0)).cast("bigint").alias("n_airports"),
    )


def arrivals_by_state_per_capita(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct records per US state of address per 1,000 residents of its listed cities."""
    per_city = demographics.groupBy("state_code", "city", "state").agg(
        F.max(parse_integer("total_population")).alias("_pop")
    )
    per_state = per_city.groupBy("state_code").agg(F.sum("_pop").alias("population"))
    per_addr = arrivals.where(F.col("i94addr").isNotNull()).groupBy(F.col("i94addr").alias("_addr")).agg(
        F.count_distinct("cic_id").alias("_arrivals")
    )
    out = per_state.join(per_addr, F.col("state_code") == F.col("_addr"), "left")
    arrivals_n = F.coalesce("_arrivals", F.lit(0)).cast("bigint")
    return out.select(
        "state_code",
        arrivals_n.alias("arrivals"),
        F.col("population").cast("bigint").alias("population"),
        F.when(F.col("population") != 0, arrivals_n * 1000.0 / F.col("population")).alias("per_1000"),
    )


def state_population_rollup(demographics: DataFrame) -> DataFrame:
    """Population totals per state code over its listed cities, each city counted once."""
    measures = {
        "total_population": "total_population",
        "male_population": "male_population",
        "female_population": "female_population",
        "foreign_born": "foreign_born",
        "veterans": "number_of_veterans",
    }
    per_city = demographics.groupBy("state_code", "city", "state").agg(
        *[F.max(parse_integer(src)).alias(name) for name, src in measures.items()]
    )
    return per_city.groupBy("state_code").agg(
        F.count("*").alias("n_cities"),
        *[F.sum(name).cast("bigint").alias(name) for name in measures],
    )


def race_share_by_city(demographics: DataFrame) -> DataFrame:
    """One row per (city, state_code): total population and the count of each race group."""
    count = parse_integer("count")
    return demographics.groupBy("city", "state_code").agg(
        F.max(parse_integer("total_population")).alias("total_population"),
        *[F.max(F.when(F.col("race") == race, count)).alias(name) for race, name in RACE_COLUMNS.items()],
    )


def port_airport_match(cities: DataFrame, airports: DataFrame) -> DataFrame:
    """Per port of the label file: airports carrying its code, US open ones, large ones."""
    per_code = airports_per_code(airports).withColumnRenamed("iata_code", "_iata")
    out = cities.join(per_code, F.col("code") == F.col("_iata"), "left")
    zero = F.lit(0)
    return out.select(
        F.col("code").alias("port"), "city", "state",
        F.coalesce("n_airports", zero).cast("bigint").alias("n_airports"),
        F.coalesce("n_us_open", zero).cast("bigint").alias("n_us_open"),
        F.coalesce("n_large", zero).cast("bigint").alias("n_large"),
    )


def port_city_demographics(cities: DataFrame, demographics: DataFrame) -> DataFrame:
    """Median age, population and foreign-born share of each port city found in the demographics."""
    figures = city_figures(demographics)
    out = cities.join(
        figures, (city_key("city") == F.col("city_key")) & (F.col("state") == F.col("state_code")), "inner"
    )
    share = F.when(F.col("total_population") != 0, F.col("foreign_born") / F.col("total_population"))
    return out.select(
        F.col("code").alias("port"), "city", "state", "median_age", "total_population",
        share.alias("foreign_born_share"),
    )


def airport_counts_by_region(airports: DataFrame) -> DataFrame:
    """Distinct airports per (iso_region, type); a null type is a group of its own."""
    return airports.groupBy("iso_region", "type").agg(F.count_distinct("ident").alias("n_airports"))


def airport_coordinates_parsed(airports: DataFrame) -> DataFrame:
    """Numeric longitude, latitude and elevation in metres, one row per airport."""
    rows = airports.select("ident", "coordinates", "elevation_ft").distinct()
    lon = parse_decimal(F.substring_index("coordinates", ",", 1))
    rest = F.when(F.col("coordinates").contains(","), F.regexp_extract("coordinates", r"^[^,]*,([\s\S]*)$", 1))
    lat = parse_decimal(rest)
    both = lon.isNotNull() & lat.isNotNull()
    return rows.select(
        "ident",
        F.when(both, lon).alias("longitude"),
        F.when(both, lat).alias("latitude"),
        (parse_decimal("elevation_ft") * 0.3048).alias("elevation_m"),
    )


def nearest_large_airport(airports: DataFrame) -> DataFrame:
    """For each US airport that is not closed, the nearest other large one among them and its distance."""
    kept = us_open_airports(airports)
    position = airport_coordinates_parsed(kept).select(F.col("ident").alias("id"), "longitude", "latitude")
    large = kept.where(F.col("type") == "large_airport").select(F.col("ident").alias("id")).distinct()
    found = nearest_place(position, position.join(large, "id", "left_semi"))
    return found.select(F.col("id").alias("ident"), F.col("nearest_id").alias("nearest_ident"), "distance_km")


def airports_with_iata(airports: DataFrame) -> DataFrame:
    """Every airport row that carries an IATA code, repeats included."""
    return airports.where(F.col("iata_code").isNotNull())


def approx_top_ports(arrivals: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Ports holding at least `min_share` of all arrival rows, with their row counts.

    Rows are counted per port, combined map-side; the total comes from these counts.
    """
    counts = arrivals.groupBy(F.col("i94port").alias("port")).agg(F.count(F.lit(1)).alias("est_rows"))
    # One row per port code is left, so this window stays small.
    total = F.sum("est_rows").over(Window.partitionBy())
    large = counts.withColumn("_total", total).where(F.col("est_rows") >= min_share * F.col("_total"))
    return large.where(F.col("port").isNotNull()).select("port", "est_rows")


# ------------------------------------------------------------------ jobs


def _cities(spark: SparkSession, root: str) -> DataFrame:
    return lookups.cities(read_label_lines(spark, root))


def run_arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_port(
        read_arrivals(spark, root), _cities(spark, root), read_demographics(spark, root), read_airports(spark, root)
    )


def run_arrivals_by_state_per_capita(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_state_per_capita(read_arrivals(spark, root), read_demographics(spark, root))


def run_state_population_rollup(spark: SparkSession, root: str) -> DataFrame:
    return state_population_rollup(read_demographics(spark, root))


def run_race_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    return race_share_by_city(read_demographics(spark, root))


def run_port_airport_match(spark: SparkSession, root: str) -> DataFrame:
    return port_airport_match(_cities(spark, root), read_airports(spark, root))


def run_port_city_demographics(spark: SparkSession, root: str) -> DataFrame:
    return port_city_demographics(_cities(spark, root), read_demographics(spark, root))


def run_airport_counts_by_region(spark: SparkSession, root: str) -> DataFrame:
    return airport_counts_by_region(read_airports(spark, root))


def run_airport_coordinates_parsed(spark: SparkSession, root: str) -> DataFrame:
    return airport_coordinates_parsed(read_airports(spark, root))


def run_nearest_large_airport(spark: SparkSession, root: str) -> DataFrame:
    return nearest_large_airport(read_airports(spark, root))


def run_airports_with_iata(spark: SparkSession, root: str) -> DataFrame:
    return airports_with_iata(read_airports(spark, root))


def run_approx_top_ports(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_ports(read_arrivals(spark, root))
