"""Tables for analysts and downstream systems, derived from the raw sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan import schemas
from portolan.functions.dates import sas_days_to_date
from portolan.functions.numbers import parse_decimal, parse_integer
from portolan.operators.dedup import latest_by_key
from portolan.operators.profile import describe_values, long_values
from portolan.plans import lookups
from portolan.session import shared_dir
from portolan.sources.raw import read_airports, read_arrivals, read_demographics, read_label_lines

MODES = {1: "Air", 2: "Sea", 3: "Land", 9: "Not reported"}
VISAS = {1: "Business", 2: "Pleasure", 3: "Student"}
# What tells only about the delivery of a record, not about the record.
DELIVERY = {"cic_id", "i94yr", "i94mon", "dtadfile"}
WHOLE_MEASURES = ["male_population", "female_population", "foreign_born", "number_of_veterans", "count"]
REAL_MEASURES = ["median_age", "average_household_size"]


def _named(code: str, names: dict[int, str]) -> Column:
    out = F.lit(None).cast("string")
    for value, name in names.items():
        out = F.when(F.col(code) == value, name).otherwise(out)
    return out


def arrivals_flat_table(arrivals: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Every distinct arrival with its codes spelled out; a code without a label gives null."""
    countries = lookups.country_lookup(label_lines)
    ports = lookups.cities(label_lines).select(F.col("code").alias("_port"), F.col("city").alias("port_city"), F.col("state").alias("port_state"))
    states = lookups.label_pairs(label_lines, *schemas.STATE_LINES).select(F.col("code").alias("_state"), F.col("label").alias("address_state"))
    rows = lookups.with_country(arrivals, "i94cit", countries, "birth_country")
    rows = lookups.with_country(rows, "i94res", countries, "residence_country")
    # Both lookups are sections of the label file with a set number of lines.
    rows = rows.join(F.broadcast(ports), F.col("i94port") == F.col("_port"), "left")
    rows = rows.join(F.broadcast(states), F.col("i94addr") == F.col("_state"), "left")
    return rows.select(
        "cic_id", F.col("i94yr").alias("year"), F.col("i94mon").alias("month"),
        sas_days_to_date("arrdate").alias("arrival_date"), sas_days_to_date("depdate").alias("departure_date"),
        "birth_country", "residence_country", F.col("i94port").alias("port"), "port_city", "port_state", "address_state",
        _named("i94mode", MODES).alias("mode"), _named("i94visa", VISAS).alias("visa"), "visatype",
        F.col("i94age").alias("age"), "gender", "airline",
    ).distinct()


def monthly_change_feed(arrivals: DataFrame) -> DataFrame:
    """(year, month, cic_id, change) for each record that a monthly file adds ('new') or
    delivers with other content than the last file that held it ('changed').

    A record's content is the set of digests of its distinct rows, so only digests are
    shuffled.
    """
    content = [F.col(c) for c in arrivals.columns if c not in DELIVERY]
    digest = F.md5(F.to_json(F.struct(*content)))
    files = arrivals.where(F.col("cic_id").isNotNull()).groupBy("cic_id", "i94yr", "i94mon").agg(
        F.sort_array(F.collect_set(digest)).alias("_content")
    )
    earlier = F.lag("_content").over(Window.partitionBy("cic_id").orderBy("i94yr", "i94mon"))
    change = F.when(F.col("_earlier").isNull(), "new").when(F.col("_earlier") != F.col("_content"), "changed")
    return files.withColumn("_earlier", earlier).select(
        F.col("i94yr").cast("int").alias("year"), F.col("i94mon").cast("int").alias("month"), "cic_id", change.alias("change")
    ).where("change is not null")


def visitors_present_daily(arrivals: DataFrame) -> DataFrame:
    """(date, address, n_present): records in the country on each day between the first and
    the last arrival, per state of address.

    Each record adds one on its arrival and takes it off the day after its departure, per
    address; running totals over the calendar give the rest.
    """
    dated = arrivals.select(
        "cic_id", "i94addr", sas_days_to_date("arrdate").alias("_in"), sas_days_to_date("depdate").alias("_out")
    )
    first, last = dated.agg(F.min("_in"), F.max("_in")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    calendar = dated.select(F.col("i94addr").alias("address")).distinct()
    calendar = calendar.select(F.explode(days).alias("date"), "address", F.lit(0).alias("_step"))
    address = F.struct("i94addr")  # inside a struct, a null address is collected too
    stays = dated.where(F.col("cic_id").isNotNull()).groupBy("cic_id").agg(
        F.min("_in").alias("_in"), F.max("_out").alias("_out"), F.collect_set(address).alias("_at")
    ).where("_in is not null and (_out is null or _out >= _in)")
    steps = F.array(F.struct(F.col("_in").alias("date"), F.lit(1).alias("_step")), F.struct(F.date_add("_out", 1).alias("date"), F.lit(-1).alias("_step")))
    steps = stays.select(F.explode("_at").alias("_a"), steps.alias("_s")).select(F.col("_a.i94addr").alias("address"), F.explode("_s").alias("_s"))
    steps = steps.select("_s.date", "address", "_s._step").where("date is not null")
    daily = calendar.unionByName(steps).groupBy("date", "address").agg(F.sum("_step").alias("_step"))
    # One row per day and address is left: a window is as long as the calendar.
    present = F.sum("_step").over(Window.partitionBy("address").orderBy("date"))
    return daily.select("date", "address", present.cast("bigint").alias("n_present")).where(F.col("date").between(F.lit(first), F.lit(last)))


def typed_demographics(demographics: DataFrame) -> DataFrame:
    """City demographics with whole and real numbers for the text measures, one row per city,
    state and race; a text that is no such number gives null."""
    typed = demographics.select(
        "city", "state", "state_code",
        *[parse_integer(c).alias(c) for c in WHOLE_MEASURES[:-1]], *[parse_decimal(c).alias(c) for c in REAL_MEASURES],
        "race", parse_integer("count").alias("count"),
    )
    return latest_by_key(typed, ["city", "state", "race"])


def describe_airports_demographics(airports: DataFrame, demographics: DataFrame) -> DataFrame:
    """Count, mean, spread and quartiles of every numeric measure of the two text tables."""
    measures = [*REAL_MEASURES, *WHOLE_MEASURES, "total_population"]
    values = long_values(airports, {"elevation_ft": parse_decimal("elevation_ft")}).unionByName(
        long_values(demographics, {c: parse_decimal(c) for c in measures})
    )
    table = F.when(F.col("column_name") == "elevation_ft", "airport_codes").otherwise("city_demographics")
    return describe_values(values, ["elevation_ft", *measures]).select(table.alias("table_name"), "*")


# ------------------------------------------------------------------ jobs


def run_arrivals_flat_table(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_flat_table(read_arrivals(spark, root), read_label_lines(spark, root))


def run_monthly_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return monthly_change_feed(read_arrivals(spark, root))


def run_visitors_present_daily(spark: SparkSession, root: str) -> DataFrame:
    return visitors_present_daily(read_arrivals(spark, root))


def run_typed_demographics(spark: SparkSession, root: str) -> DataFrame:
    return typed_demographics(read_demographics(spark, root))


def run_describe_airports_demographics(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return describe_airports_demographics(read_airports(spark, root), read_demographics(spark, root))
