"""Jobs over raw arrival records: key checks, cleaning, staging and quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan import schemas
from portolan.functions.dates import format_iso_date as iso_date_text
from portolan.operators.checks import check_unique_key as unique_key_report
from portolan.operators.columns import rename_by_position as rename_positionally
from portolan.operators.content import row_digests
from portolan.operators.filters import dropna_any, filter_not_in
from portolan.plans import lookups
from portolan.session import join_path, new_run_dir, shared_dir
from portolan.sources.files import sink_parquet_create, sink_parquet_overwrite, stage_to_parquet
from portolan.sources.raw import read_arrivals, read_label_lines

# Port codes that stand for an unknown or missing port.
DENIED_PORTS = ("XXX", "UNK")
# Sparse columns dropped before incomplete rows are removed.
SPARSE_COLUMNS = ("insnum", "entdepu", "occup", "visapost")


def check_unique_key(arrivals: DataFrame) -> DataFrame:
    """Every repeated or null record id with its number of rows (exact repeats count)."""
    return unique_key_report(arrivals, ["cic_id"])


def clean_arrivals(arrivals: DataFrame, denied_ports: Sequence[str] = DENIED_PORTS) -> DataFrame:
    """Drop rows at denied ports (a null port stays), then the four sparse columns,
    then every row still missing a value.  The order matters: dropping the sparse
    columns first is what keeps most rows complete."""
    kept = filter_not_in(arrivals, "i94port", list(denied_ports))
    return dropna_any(kept.drop(*SPARSE_COLUMNS))


def format_iso_date(arrivals: DataFrame) -> DataFrame:
    """Each distinct SAS day number used as an arrival or departure, with its ISO date."""
    days = arrivals.select(F.explode(F.array("arrdate", "depdate")).alias("sas_day"))
    distinct = days.where(F.col("sas_day").isNotNull()).distinct()
    return distinct.select("sas_day", iso_date_text("sas_day").alias("iso_date"))


def preview_rows(arrivals: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` records in a fixed order: cic_id, then every other column, nulls last.

    Planned as a top-n: each task keeps its own best n rows and only those are
    merged, so no full sort is needed.
    """
    return arrivals.orderBy(*[F.col(c).asc_nulls_last() for c in arrivals.columns]).limit(n)


def rename_by_position(arrivals: DataFrame) -> DataFrame:
    """The raw columns renamed by position to their warehouse names."""
    return rename_positionally(arrivals, schemas.WAREHOUSE_NAMES)


def repeat_record_conflicts(arrivals: DataFrame) -> DataFrame:
    """Record ids whose rows are not all identical, with the columns in which they differ.

    Ids with a single row cannot conflict, so a cheap count per id (a hash
    aggregate, combined map-side) first keeps the rows of repeated ids.  For
    those, a grouped pass compares the smallest and the greatest whole row (an
    exact test: they are equal only if every row is the same, two nulls
    agreeing), and only the rows of ids that fail it are compared column by
    column.
    """
    shared_dir(arrivals.sparkSession)
    cols = arrivals.columns
    rest = [c for c in cols if c != "cic_id"]
    repeated = arrivals.groupBy("cic_id").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
    # Few rows repeat an id; they are written out once for the passes below.
    candidates = arrivals.join(repeated.select("cic_id"), "cic_id", "left_semi").checkpoint()
    whole = F.struct(*[F.col(c) for c in rest])
    per_id = candidates.groupBy("cic_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(whole).alias("_lo"), F.max(whole).alias("_hi")
    )
    conflicted = per_id.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select("cic_id", "n_rows")
    rows = (
        candidates.join(conflicted.select("cic_id"), "cic_id", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    aggs = [F.count(F.lit(1)).alias("n_distinct_rows")]
    for i, c in enumerate(rest):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_nn{i}")]
    detail = rows.groupBy("cic_id").agg(*aggs)
    differs = []
    for i, c in enumerate(rest):
        mixed_nulls = (F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("n_distinct_rows"))
        varied = ~F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}"))
        differs.append(F.when(mixed_nulls | varied, F.lit(c)))
    return detail.join(conflicted, "cic_id").select(
        "cic_id",
        "n_rows",
        "n_distinct_rows",
        F.array_sort(F.array_compact(F.array(*differs))).alias("columns"),
    )


def monthly_quality_scorecard(arrivals: DataFrame, cities: DataFrame) -> DataFrame:
    """Per monthly file: rows, distinct ids, exact repeats, null and unknown ports,
    null genders and departures before arrival.

    Row counters are one grouped pass with map-side combining; port codes come
    from the bounded port section of the label file and are broadcast.  Whole
    rows are compared by their digests, so they are never shuffled.
    """
    month = [F.col("i94yr").cast("int").alias("year"), F.col("i94mon").cast("int").alias("month")]
    ports = F.broadcast(cities.select(F.col("code").alias("_code")).distinct())
    flagged = arrivals.join(ports, F.col("i94port") == F.col("_code"), "left")
    counters = flagged.groupBy(*month).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("i94port").isNull()).alias("n_null_port"),
        F.count_if(F.col("i94port").isNotNull() & F.col("_code").isNull()).alias("n_unknown_port"),
        F.count_if(F.col("gender").isNull()).alias("n_null_gender"),
        F.count_if(F.col("depdate") < F.col("arrdate")).alias("n_dep_before_arr"),
    )
    rows = arrivals.select(*month, "cic_id", *row_digests(arrivals)).distinct()
    ids = rows.groupBy("year", "month", "cic_id").agg(F.count(F.lit(1)).alias("_rows"))
    distinct = ids.groupBy("year", "month").agg(F.sum("_rows").alias("_rows"), F.count("cic_id").alias("n_distinct_ids"))
    same = counters["year"].eqNullSafe(distinct["year"]) & counters["month"].eqNullSafe(distinct["month"])
    return counters.join(distinct, same).select(
        counters["year"], counters["month"], "n_rows", "n_distinct_ids",
        (F.col("n_rows") - F.col("_rows")).alias("n_exact_repeats"),
        "n_null_port", "n_unknown_port", "n_null_gender", "n_dep_before_arr",
    )


def flag_invalid_codes(arrivals: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Raw arrivals plus `reason`: the first of 'port', 'cit', 'res' that is null or
    not a known code, or null for an accepted row.

    Valid ports are the port codes of the label file; valid countries are its
    country codes whose label does not mark them invalid, collapsed or unknown.
    Both lookups are bounded by the label file's sections and broadcast.
    """
    ports = F.broadcast(cities.select(F.col("code").alias("_port")).distinct())
    valid = lookups.country_codes(countries).where("valid").select("code_num")
    cit = F.broadcast(valid.select(F.col("code_num").alias("_cit")))
    res = F.broadcast(valid.select(F.col("code_num").alias("_res")))
    flagged = (
        arrivals.join(ports, F.col("i94port") == F.col("_port"), "left")
        .join(cit, F.col("i94cit") == F.col("_cit"), "left")
        .join(res, F.col("i94res") == F.col("_res"), "left")
    )
    reason = (
        F.when(F.col("_port").isNull(), "port")
        .when(F.col("_cit").isNull(), "cit")
        .when(F.col("_res").isNull(), "res")
    )
    return flagged.select(*arrivals.columns, reason.alias("reason"))


def split_invalid_codes(flagged: DataFrame, out: str) -> tuple[str, str]:
    """Write accepted and quarantined rows in one pass, as two Parquet tables.

    The rows are partitioned by outcome, so `<out>/outcome=accepted` is the clean
    table (its `reason` is always null) and `<out>/outcome=quarantined` the
    quarantine.  Together they hold every input row exactly once.
    """
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    sink_parquet_overwrite(flagged.withColumn("outcome", outcome), out, partition_by=["outcome"])
    return join_path(out, "outcome=accepted"), join_path(out, "outcome=quarantined")


# ------------------------------------------------------------------ jobs


def read_quarantined(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined rows below `out`; none if every row was accepted."""
    fields = [*schemas.ARRIVALS.fields, T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())]
    rows = spark.read.schema(T.StructType(fields)).parquet(out).where(F.col("outcome") == "quarantined")
    return rows.select(*schemas.ARRIVAL_COLUMNS, "reason")


def run_check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    return check_unique_key(read_arrivals(spark, root))


def run_clean_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return clean_arrivals(read_arrivals(spark, root))


def run_format_iso_date(spark: SparkSession, root: str) -> DataFrame:
    return format_iso_date(read_arrivals(spark, root))


def run_preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return preview_rows(read_arrivals(spark, root))


def run_rename_by_position(spark: SparkSession, root: str) -> DataFrame:
    return rename_by_position(read_arrivals(spark, root))


def run_repeat_record_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return repeat_record_conflicts(read_arrivals(spark, root))


def run_monthly_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return monthly_quality_scorecard(read_arrivals(spark, root), lookups.cities(read_label_lines(spark, root)))


def run_invalid_code_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split raw arrivals into clean and quarantine tables and return the quarantine."""
    labels = read_label_lines(spark, root)
    flagged = flag_invalid_codes(read_arrivals(spark, root), lookups.cities(labels), lookups.countries(labels))
    out = new_run_dir(spark, "quarantine")
    split_invalid_codes(flagged, out)
    return read_quarantined(spark, out)


def run_stage_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Land raw arrivals once as Parquet and continue from the staged copy."""
    path = join_path(new_run_dir(spark, "staging"), "arrivals.parquet")
    return stage_to_parquet(spark, read_arrivals(spark, root), path)


def run_sink_parquet_create(spark: SparkSession, root: str) -> DataFrame:
    """Write arrivals to a new location in create-only mode and read them back.

    A second write to the same location must fail and leave the copy intact;
    the job checks that before returning.
    """
    path = join_path(new_run_dir(spark, "create"), "arrivals.parquet")
    arrivals = read_arrivals(spark, root)
    sink_parquet_create(arrivals, path)
    try:
        sink_parquet_create(arrivals, path)
    except Exception as exc:
        if "already exists" not in str(exc).lower() and "PATH_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise RuntimeError(f"create-only write to {path} did not refuse an existing table")
    return spark.read.parquet(path)
