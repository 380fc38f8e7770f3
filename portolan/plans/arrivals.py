"""Analytics over raw arrival records.

"Arrivals" always means distinct record ids (cic_id): a record delivered
twice is one arrival.  Distinct counts are planned as a shuffle on
(group, cic_id) with map-side combining, so a port or country that holds a
large share of all rows is spread over many tasks rather than one.  Country
labels come from the label file's bounded country section and are broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions.dates import (
    first_day_of_month,
    parse_mmddyyyy,
    parse_yyyymmdd,
    sas_days_to_date,
)
from portolan.operators.quantiles import exact_quantiles
from portolan.plans import lookups
from portolan.sources.raw import read_arrivals, read_label_lines

# Records with no departure count as overstays only if admitted until before this day.
END_OF_DATA = date(2016, 12, 31)


def n_records(col: str = "cic_id") -> Column:
    return F.count_distinct(col)


def with_arrival_date(df: DataFrame, name: str = "arrival_date") -> DataFrame:
    return df.withColumn(name, sas_days_to_date("arrdate"))


def _countries(spark: SparkSession, root: str) -> DataFrame:
    return lookups.country_lookup(read_label_lines(spark, root))


# ---------------------------------------------------------------- by country


def arrivals_by_country(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Arrivals per country of birth (label of i94cit), year, month and visa type."""
    rows = lookups.with_country(
        arrivals.select("cic_id", "i94cit", "i94yr", "i94mon", "visatype"), "i94cit", countries
    )
    return rows.groupBy(
        "country",
        F.col("i94yr").cast("int").alias("year"),
        F.col("i94mon").cast("int").alias("month"),
        "visatype",
    ).agg(n_records().alias("arrivals"))


def arrivals_rollup(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Totals by (country, visatype, month) with subtotals by (country, visatype),
    by country, and a grand total; `level` counts the rolled-up columns.

    Records meet once, with the few combinations they were seen under; each level is
    deduplicated there and only counts are shuffled after that.
    """
    base = (
        lookups.with_country(arrivals.select("cic_id", "i94cit", "visatype", "i94mon"), "i94cit", countries)
        .select("country", "visatype", F.col("i94mon").cast("int").alias("month"), "cic_id")
    )
    kinds = base.groupBy("cic_id").agg(F.collect_set(F.struct("country", "visatype", "month")).alias("_k"))
    country, visatype, month = (lambda k: k["country"]), (lambda k: k["visatype"]), (lambda k: k["month"])
    levels = {
        0: {"country": country, "visatype": visatype, "month": month},
        1: {"country": country, "visatype": visatype}, 2: {"country": country}, 3: {},
    }
    counted = _count_levels(kinds, levels, base)
    return counted.select(F.col("_level").alias("level"), "country", "visatype", "month", "arrivals")


def _count_levels(kinds: DataFrame, levels: dict, typed: DataFrame) -> DataFrame:
    """Distinct records per level of a rollup or cube, and per value of the level's columns.

    `kinds` has one row per record with `_k`, the combinations it was seen under; a level
    maps its columns to their part of a combination, the others become null.
    """
    columns = [c for c in typed.columns if c != "cic_id"]

    def combinations(level: int, parts: dict):
        def entry(k):
            values = [parts[c](k) if c in parts else F.lit(None).cast(typed.schema[c].dataType) for c in columns]
            return F.struct(F.lit(level).alias("_level"), *[v.alias(c) for v, c in zip(values, columns)])

        return F.array_distinct(F.transform("_k", entry))

    every = F.concat(*[combinations(level, parts) for level, parts in levels.items()])
    # A record without an id counts in no group, but the group is still listed.
    rows = kinds.select(F.col("cic_id").isNotNull().cast("int").alias("_one"), F.explode(every).alias("_x"))
    counted = rows.groupBy("_x").agg(F.sum("_one").cast("bigint").alias("arrivals"))
    return counted.select("_x.*", "arrivals")


def mode_visa_cube(arrivals: DataFrame) -> DataFrame:
    """Distinct records for every subset of {mode, visa}; grouping_id = 2*mode + visa rolled up."""
    rows = arrivals.select(F.col("i94mode").alias("mode"), F.col("i94visa").alias("visa"), "cic_id")
    kinds = rows.groupBy("cic_id").agg(F.collect_set(F.struct("mode", "visa")).alias("_k"))
    mode, visa = (lambda k: k["mode"]), (lambda k: k["visa"])
    counted = _count_levels(kinds, {0: {"mode": mode, "visa": visa}, 1: {"mode": mode}, 2: {"visa": visa}, 3: {}}, rows)
    return counted.select(F.col("_level").alias("grouping_id"), "mode", "visa", "arrivals")


def age_band(age: Column) -> Column:
    """Age band of an age in years; null, negative and over-120 ages are 'unknown'."""
    return (
        F.when((age >= 0) & (age < 18), "0-17")
        .when((age >= 18) & (age < 35), "18-34")
        .when((age >= 35) & (age < 55), "35-54")
        .when((age >= 55) & (age <= 120), "55-120")
        .otherwise("unknown")
    )


def age_gender_mix_by_country(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Arrivals per country of citizenship, gender (null is a group) and age band."""
    rows = lookups.with_country(
        arrivals.select("cic_id", "i94cit", "gender", "i94age"), "i94cit", countries
    )
    return rows.groupBy("country", "gender", age_band(F.col("i94age")).alias("age_band")).agg(
        n_records().alias("arrivals")
    )


def visa_mix_by_residence(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Business, pleasure and student records per country of residence, and the pleasure share.

    Records are first reduced to one row per (country, cic_id) with a flag per
    visa category, so the three distinct counts need no row expansion.
    """
    rows = lookups.with_country(arrivals.select("cic_id", "i94res", "i94visa"), "i94res", countries)
    per_record = rows.groupBy("country", "cic_id").agg(
        *[F.max((F.col("i94visa") == v).cast("int")).alias(f"_v{v}") for v in (1, 2, 3)]
    )
    out = per_record.groupBy("country").agg(
        F.sum(F.coalesce("_v1", F.lit(0))).cast("bigint").alias("n_business"),
        F.sum(F.coalesce("_v2", F.lit(0))).cast("bigint").alias("n_pleasure"),
        F.sum(F.coalesce("_v3", F.lit(0))).cast("bigint").alias("n_student"),
        F.count("*").alias("n_total"),
    )
    return out.withColumn("pleasure_share", F.col("n_pleasure") / F.col("n_total"))


def overstays_by_country(
    arrivals: DataFrame, countries: DataFrame, end_of_data: date = END_OF_DATA
) -> DataFrame:
    """Per country of citizenship: records with an admitted-until date, those that left
    after it, and those that had not left although it passed before the end of the data.

    One grouped pass per record gathers its latest limit, latest departure and its
    set of citizenship codes (bounded by the code list, combined map-side).
    """
    per_record = arrivals.groupBy("cic_id").agg(
        F.max(parse_mmddyyyy("dtaddto")).alias("limit"),
        F.max("depdate").alias("_dep"),
        F.collect_set("i94cit").alias("_cits"),
        F.max(F.col("i94cit").isNull().cast("int")).alias("_null_cit"),
    ).where(F.col("limit").isNotNull())
    cits = F.when(F.col("_null_cit") == 1, F.concat("_cits", F.array(F.lit(None).cast("double")))).otherwise(
        F.col("_cits")
    )
    departure = sas_days_to_date("_dep")
    flags = per_record.select(
        "cic_id",
        F.explode(cits).alias("i94cit"),
        (departure > F.col("limit")).alias("late"),
        (departure.isNull() & (F.col("limit") < F.lit(end_of_data))).alias("no_dep"),
    )
    labelled = lookups.with_country(flags, "i94cit", countries)
    per_country_record = labelled.groupBy("country", "cic_id").agg(
        F.max(F.col("late").cast("int")).alias("late"), F.max(F.col("no_dep").cast("int")).alias("no_dep")
    )
    return per_country_record.groupBy("country").agg(
        F.count("*").alias("n_records"),
        F.sum(F.coalesce("late", F.lit(0))).cast("bigint").alias("n_late_departure"),
        F.sum(F.coalesce("no_dep", F.lit(0))).cast("bigint").alias("n_no_departure"),
    )


# ------------------------------------------------------------------ by port


def monthly_port_trend(arrivals: DataFrame) -> DataFrame:
    """Arrivals per port and month, with the previous calendar month's figure and the change."""
    monthly = arrivals.groupBy(
        F.col("i94port").alias("port"),
        F.col("i94yr").cast("int").alias("year"),
        F.col("i94mon").cast("int").alias("month"),
    ).agg(n_records().alias("arrivals"))
    month_index = F.col("year") * 12 + F.col("month") - 1
    w = Window.partitionBy("port").orderBy(month_index).rangeBetween(-1, -1)
    prev = F.max("arrivals").over(w)
    return monthly.select(
        "port", "year", "month", "arrivals",
        prev.alias("prev_arrivals"),
        (F.col("arrivals") - prev).alias("change"),
    )


def _top_per_group(counts: DataFrame, group: list[str], item: str, k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col("arrivals").desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def top_ports_per_month(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest ports of each monthly file by distinct records (ties: port ascending)."""
    counts = arrivals.where(F.col("i94port").isNotNull()).groupBy(
        F.col("i94yr").cast("int").alias("year"),
        F.col("i94mon").cast("int").alias("month"),
        F.col("i94port").alias("port"),
    ).agg(n_records().alias("arrivals"))
    return _top_per_group(counts, ["year", "month"], "port", k).select(
        "year", "month", "rank", "port", "arrivals"
    )


def top_airlines_per_port(arrivals: DataFrame, k: int = 3) -> DataFrame:
    """The k airlines carrying the most distinct records into each port."""
    counts = arrivals.where(F.col("i94port").isNotNull() & F.col("airline").isNotNull()).groupBy(
        F.col("i94port").alias("port"), "airline"
    ).agg(n_records().alias("arrivals"))
    return _top_per_group(counts, ["port"], "airline", k).select("port", "rank", "airline", "arrivals")


def departure_match_rate(arrivals: DataFrame) -> DataFrame:
    """Per port: distinct records, those with a matched departure, and the share."""
    per_record = arrivals.groupBy(F.col("i94port").alias("port"), "cic_id").agg(
        F.max(F.coalesce(F.col("matflag") == "M", F.lit(False)).cast("int")).alias("_m")
    )
    out = per_record.groupBy("port").agg(
        F.count("*").alias("n_records"), F.sum("_m").cast("bigint").alias("n_matched")
    )
    return out.withColumn("match_rate", F.col("n_matched") / F.col("n_records"))


def _daily_port_counts(arrivals: DataFrame) -> DataFrame:
    dated = with_arrival_date(arrivals.select("i94port", "arrdate", "cic_id"))
    return (
        dated.where(F.col("i94port").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy(F.col("i94port").alias("port"), "arrival_date")
        .agg(n_records().alias("arrivals"))
    )


def busiest_day_per_port(arrivals: DataFrame) -> DataFrame:
    """For each port, its date with the most distinct records (earliest date on ties)."""
    daily = _daily_port_counts(arrivals)
    best = daily.groupBy("port").agg(
        F.max(F.struct(F.col("arrivals"), (-F.unix_date("arrival_date")).alias("_neg_day"))).alias("_b")
    )
    return best.select(
        "port", F.date_from_unix_date(-F.col("_b._neg_day")).alias("arrival_date"), F.col("_b.arrivals").alias("arrivals")
    )


def daily_port_volume_anomalies(arrivals: DataFrame, threshold: int = 3) -> DataFrame:
    """(port, date) rows whose distinct records sit more than `threshold` population
    standard deviations above the port's mean daily level.

    The test z > t is decided exactly in integers: with n days, sum S and sum of
    squares Q, it holds when n*x - S > 0 and (n*x - S)^2 > t^2 (n*Q - S^2), so
    rows right at the threshold never flip on floating-point rounding.  A port's
    window holds one row per day it saw arrivals, bounded by the calendar span.
    """
    daily = _daily_port_counts(arrivals)
    w = Window.partitionBy("port")
    exact = "decimal(38,0)"
    x = F.col("arrivals").cast(exact)
    scored = daily.withColumns(
        {
            "_n": F.count("*").over(w).cast(exact),
            "_s": F.sum("arrivals").over(w).cast(exact),
            "_q": F.sum(x * x).over(w).cast(exact),
        }
    )
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    lead = F.col("_n") * x - F.col("_s")
    above = (spread > 0) & (lead > 0) & (lead * lead > F.lit(threshold * threshold).cast(exact) * spread)
    mean = F.col("_s").cast("double") / F.col("_n").cast("double")
    std = F.sqrt(spread.cast("double")) / F.col("_n").cast("double")
    return scored.where(above).select(
        "port", "arrival_date", "arrivals", ((F.col("arrivals") - mean) / std).alias("z")
    )


# ------------------------------------------------------------------ by day


def daily_arrivals_running_total(arrivals: DataFrame) -> DataFrame:
    """Distinct records per arrival date, the running total and a seven-day trailing average.

    The windows run over one row per calendar day, a set bounded by the span
    of dates rather than by the data volume.
    """
    daily = (
        with_arrival_date(arrivals.select("arrdate", "cic_id"))
        .where(F.col("arrival_date").isNotNull())
        .groupBy("arrival_date")
        .agg(n_records().alias("arrivals"))
    )
    day = F.unix_date("arrival_date")
    running = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    trailing = Window.orderBy(day).rangeBetween(-6, 0)
    return daily.select(
        "arrival_date",
        "arrivals",
        F.sum("arrivals").over(running).cast("bigint").alias("running_total"),
        (F.sum("arrivals").over(trailing) / 7.0).alias("avg_7d"),
    )


def arrival_weekday_profile(arrivals: DataFrame) -> DataFrame:
    """Distinct records per weekday of arrival (1 Monday .. 7 Sunday) and mode."""
    dated = with_arrival_date(arrivals.select("arrdate", "i94mode", "cic_id")).where(
        F.col("arrival_date").isNotNull()
    )
    return dated.groupBy(
        (F.weekday("arrival_date") + 1).cast("int").alias("weekday"), F.col("i94mode").alias("mode")
    ).agg(n_records().alias("arrivals"))


def late_logged_arrivals(arrivals: DataFrame) -> DataFrame:
    """Per monthly file: rows, rows arriving before the file month, rows logged more
    than seven days after arrival, and the longest logging lag."""
    arrival = sas_days_to_date("arrdate")
    lag = F.datediff(parse_yyyymmdd("dtadfile"), arrival)
    return arrivals.groupBy(
        F.col("i94yr").cast("int").alias("year"), F.col("i94mon").cast("int").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(arrival < first_day_of_month("i94yr", "i94mon")).alias("n_before_month"),
        F.count_if(lag > 7).alias("n_lag_over_7"),
        F.max(lag).cast("int").alias("max_lag"),
    )


# ----------------------------------------------------------------- stays


def record_stays(arrivals: DataFrame, by: str = "visatype") -> DataFrame:
    """(cic_id, <by>, stay_days) for every (record, value of `by`) pair seen.

    A record's stay runs from its earliest arrival to its latest known
    departure and is kept only when not negative.  The set of `by` values of a
    record is gathered in the same grouped pass (combined map-side and bounded
    by the distinct values of `by`); a null value is kept as a group of its own.
    """
    per_record = arrivals.groupBy("cic_id").agg(
        F.min("arrdate").alias("_arr"),
        F.max("depdate").alias("_dep"),
        F.collect_set(by).alias("_keys"),
        F.max(F.col(by).isNull().cast("int")).alias("_null_key"),
    )
    null_key = F.array(F.lit(None).cast(arrivals.schema[by].dataType))
    keys = F.when(F.col("_null_key") == 1, F.concat("_keys", null_key)).otherwise(F.col("_keys"))
    stays = per_record.select(
        "cic_id", F.explode(keys).alias(by), (F.col("_dep") - F.col("_arr")).alias("stay_days")
    )
    return stays.where(F.col("stay_days") >= 0)


def _stay_summary(stays: DataFrame, by: str) -> DataFrame:
    stats = exact_quantiles(stays, "stay_days", {"median_days": 0.5}, by=[by])
    return stats.select(
        by, F.col("n").alias("n_stays"), F.col("mean").alias("mean_days"), "median_days",
        F.col("min").alias("min_days"), F.col("max").alias("max_days"),
    )


def stay_length_by_visa(arrivals: DataFrame) -> DataFrame:
    """Stay count, mean, exact median and extremes per visa type over departed records."""
    return _stay_summary(record_stays(arrivals, "visatype"), "visatype")


def stay_length_by_country(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Stay count, mean, exact median and extremes per country of citizenship.

    A record counts once under each country among its rows; unknown or null
    codes form the null country.
    """
    stays = lookups.with_country(record_stays(arrivals, "i94cit"), "i94cit", countries)
    per_country = stays.select("cic_id", "country", "stay_days").distinct()
    return _stay_summary(per_country, "country")


def approx_stay_quantiles(arrivals: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate 50th, 90th and 99th stay percentiles per visa type.

    Each value is an observed stay whose rank is within n / accuracy of the
    target; the sketches merge across partitions in bounded memory.
    """
    q = F.percentile_approx("stay_days", [0.5, 0.9, 0.99], accuracy)
    out = record_stays(arrivals).groupBy("visatype").agg(F.count("*").alias("n_stays"), q.alias("_q"))
    return out.select(
        "visatype", "n_stays",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def overstay_rate_by_visatype(arrivals: DataFrame, end_of_data: date = END_OF_DATA) -> DataFrame:
    """Per visa type: records with an admitted-until date, how many overstayed (left
    after it, or had not left although it passed before the end of the data),
    and the share.  A record counts under each visa type among its rows."""
    per_record = arrivals.groupBy("cic_id").agg(
        F.max(parse_mmddyyyy("dtaddto")).alias("limit"),
        F.max("depdate").alias("_dep"),
        F.collect_set("visatype").alias("_visas"),
    ).where(F.col("limit").isNotNull())
    departure = sas_days_to_date("_dep")
    overstayed = (departure > F.col("limit")) | (departure.isNull() & (F.col("limit") < F.lit(end_of_data)))
    flags = per_record.select(F.explode("_visas").alias("visatype"), F.coalesce(overstayed, F.lit(False)).alias("_o"))
    out = flags.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if("_o").alias("n_overstays")
    )
    return out.withColumn("overstay_rate", F.col("n_overstays") / F.col("n_records"))


def port_arrivals_by_mode(arrivals: DataFrame) -> DataFrame:
    """Distinct records per port and arrival mode (1 air, 2 sea, 3 land, 9 not reported)."""
    return arrivals.groupBy(F.col("i94port").alias("port"), F.col("i94mode").alias("mode")).agg(
        n_records().alias("arrivals")
    )


# ---------------------------------------------------------- approximations


def approx_distinct_arrivals_by_country(arrivals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct records per citizenship code (about 1% error)."""
    return arrivals.groupBy(F.col("i94cit").alias("cit")).agg(
        F.approx_count_distinct("cic_id", rsd).alias("est_arrivals")
    )


def stratified_sample_arrivals(arrivals: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About `fraction` of the distinct (cic_id, visatype) pairs, chosen independently.

    Each pair is kept when a seeded hash of it falls below `fraction`, so every
    visa type is sampled at the same rate, the sample does not depend on
    partitioning or file order, and a rerun with the seed gives the same rows.
    The filter runs before deduplication, so only the sample is shuffled.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), "cic_id", "visatype"), F.lit(scale))
    return (
        arrivals.select("cic_id", "visatype")
        .where(h < F.lit(int(fraction * scale)))
        .distinct()
    )


def departure_curve_by_visa(arrivals: DataFrame, end_of_data: date = END_OF_DATA) -> DataFrame:
    """Per visa type and day since arrival on which records leave: how many were still present, how
    many left, and the share of all that stays longer (the product-limit estimate).

    Records that have not left count as present until `end_of_data`.  Windows run over one row per
    visa type and day.
    """
    last_day = (end_of_data - date(1960, 1, 1)).days  # as a SAS day number
    stays = arrivals.groupBy("cic_id").agg(F.floor(F.min("arrdate")).alias("_from"), F.floor(F.max("depdate")).alias("_to"))
    stays = stays.select(
        F.col("cic_id").alias("_id"), (F.coalesce("_to", F.lit(last_day)) - F.col("_from")).cast("int").alias("day"),
        F.col("_to").isNotNull().alias("left"),
    ).where("day >= 0")
    types = arrivals.select("cic_id", "visatype").distinct()
    days = types.join(stays, types["cic_id"].eqNullSafe(stays["_id"])).groupBy("visatype", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("left").alias("n_left")
    )
    onward = Window.partitionBy("visatype").orderBy(F.desc("day"))
    leaving = days.withColumn("n_at_risk", F.sum("_n").over(onward)).where("n_left > 0")
    upto = Window.partitionBy("visatype").orderBy("day")
    share = F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(upto)
    return leaving.select("visatype", "day", "n_at_risk", "n_left", share.alias("share_present"))


# ------------------------------------------------------------------ jobs


def run_arrivals_by_country(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_country(read_arrivals(spark, root), _countries(spark, root))


def run_arrivals_rollup(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_rollup(read_arrivals(spark, root), _countries(spark, root))


def run_mode_visa_cube(spark: SparkSession, root: str) -> DataFrame:
    return mode_visa_cube(read_arrivals(spark, root))


def run_age_gender_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    return age_gender_mix_by_country(read_arrivals(spark, root), _countries(spark, root))


def run_visa_mix_by_residence(spark: SparkSession, root: str) -> DataFrame:
    return visa_mix_by_residence(read_arrivals(spark, root), _countries(spark, root))


def run_overstays_by_country(spark: SparkSession, root: str) -> DataFrame:
    return overstays_by_country(read_arrivals(spark, root), _countries(spark, root))


def run_monthly_port_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_port_trend(read_arrivals(spark, root))


def run_top_ports_per_month(spark: SparkSession, root: str) -> DataFrame:
    return top_ports_per_month(read_arrivals(spark, root))


def run_top_airlines_per_port(spark: SparkSession, root: str) -> DataFrame:
    return top_airlines_per_port(read_arrivals(spark, root))


def run_departure_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return departure_match_rate(read_arrivals(spark, root))


def run_busiest_day_per_port(spark: SparkSession, root: str) -> DataFrame:
    return busiest_day_per_port(read_arrivals(spark, root))


def run_daily_port_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return daily_port_volume_anomalies(read_arrivals(spark, root))


def run_daily_arrivals_running_total(spark: SparkSession, root: str) -> DataFrame:
    return daily_arrivals_running_total(read_arrivals(spark, root))


def run_arrival_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return arrival_weekday_profile(read_arrivals(spark, root))


def run_late_logged_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return late_logged_arrivals(read_arrivals(spark, root))


def run_stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    return stay_length_by_visa(read_arrivals(spark, root))


def run_stay_length_by_country(spark: SparkSession, root: str) -> DataFrame:
    return stay_length_by_country(read_arrivals(spark, root), _countries(spark, root))


def run_overstay_rate_by_visatype(spark: SparkSession, root: str) -> DataFrame:
    return overstay_rate_by_visatype(read_arrivals(spark, root))


def run_port_arrivals_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return port_arrivals_by_mode(read_arrivals(spark, root))


def run_approx_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_stay_quantiles(read_arrivals(spark, root))


def run_approx_distinct_arrivals_by_country(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_arrivals_by_country(read_arrivals(spark, root))


def run_stratified_sample_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return stratified_sample_arrivals(read_arrivals(spark, root))


def run_departure_curve_by_visa(spark: SparkSession, root: str) -> DataFrame:
    return departure_curve_by_visa(read_arrivals(spark, root))
