"""Post-load checks of the warehouse and profiles of the raw sources."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan import schemas
from portolan.operators import checks, profile
from portolan.plans import lookups, tables
from portolan.plans.loads import build_warehouse, table_path
from portolan.session import new_run_dir
from portolan.sources.raw import read_airports, read_arrivals, read_demographics, read_label_lines

# Natural key of each raw table, used by the duplicate profile.
RAW_KEYS = {
    "arrivals": ["cic_id"],
    "label_lines": ["line_no"],
    "city_demographics": ["city", "state", "race"],
    "airport_codes": ["ident"],
}

ROWS_PER_TASK = 250_000


def warehouse_tables(spark: SparkSession, out: str) -> dict[str, DataFrame | None]:
    """Each expected warehouse table under `out`, or None where it is missing."""
    return {n: checks.read_if_present(spark, table_path(out, n)) for n in schemas.TABLE_ORDER}


def validate_warehouse(spark: SparkSession, out: str, raise_on_failure: bool = False) -> DataFrame:
    """'schema' and 'not_empty' checks for the nine tables under `out` (eighteen rows)."""
    return checks.validate_tables(
        spark, warehouse_tables(spark, out), schemas.WAREHOUSE_TABLES, raise_on_failure
    )


def check_schema_exact(spark: SparkSession, out: str) -> DataFrame:
    """Position-by-position comparison of each table's columns with its declared schema."""
    return checks.check_schema_exact(spark, warehouse_tables(spark, out), schemas.WAREHOUSE_TABLES)


def audit_lake_tables(spark: SparkSession, out: str) -> DataFrame:
    """Every table folder directly under `out` with its row count and 'ok' or 'empty'.

    Folders are found by listing Parquet files with the binaryFile source, which
    reads no file contents when only the path is selected.  Rows are counted in
    one pass over all files at once, reading no columns, and grouped by folder.
    Both sides take the file path from the scan's metadata, which writes special
    characters in one way.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(out)
        .select(F.col("_metadata.file_path").alias("_path"))
        .distinct()
    )
    rows = (
        spark.read.option("recursiveFileLookup", "true")
        .parquet(out)
        .groupBy(F.col("_metadata.file_path").alias("_path"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # A table's folder is the path's first part below `out`, which has as many parts in any spelling.
    below = len([x for x in re.sub(r"^\w+:(//[^/]*)?", "", out).split("/") if x])
    path = F.regexp_replace("_path", r"^\w+:(//[^/]*)?/*", "")
    name = F.url_decode(F.replace(F.split(path, "/+")[below], F.lit("+"), F.lit("%2B")))
    counted = files.join(rows, "_path", "left").groupBy(F.regexp_replace(name, r"\.parquet$", "").alias("table_name"))
    out_rows = counted.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"))
    return out_rows.select("table_name", "n_rows", F.when(F.col("n_rows") > 0, "ok").otherwise("empty").alias("status"))


def check_foreign_keys(arrivals: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Orphans of the four documented foreign keys of the star schema.

    Country codes match when the double equals the code text read as an integer.  Arrivals
    are read and shuffled once: each row gives one row to the fact table and to either
    dimension, and the distinct ones serve all four checks.
    """
    sources = {"fact_immigration": {"cic_id": "cic_id"}, "dim_immigrants": tables.IMMIGRANT_SOURCE,
               "dim_flight_details": tables.FLIGHT_SOURCE}
    names = sorted({column for source in sources.values() for column in source.values()})
    kinds = {c: arrivals.schema[c].dataType for c in names}
    row_of = [
        F.struct(F.lit(table).alias("table"), *[
            (F.col(c) if c in source.values() else F.lit(None).cast(kinds[c])).alias(c) for c in names
        ])
        for table, source in sources.items()
    ]
    rows = arrivals.select(F.explode(F.array(*row_of)).alias("_r")).select("_r.*").distinct()

    held = rows.groupBy("cic_id").agg(*[F.count_if(F.col("table") == t).alias(t) for t in sources])
    orphan = F.col("cic_id").isNotNull() & (F.col("fact_immigration") == 0)
    by_record = held.agg(*[
        F.struct(
            F.coalesce(F.sum(F.when(orphan, F.col(t))), F.lit(0)).alias("n_orphan_rows"),
            F.count_if(orphan & (F.col(t) > 0)).alias("n_orphan_values"),
        ).alias(t)
        for t in ("dim_immigrants", "dim_flight_details")
    ])

    # Only traveller rows hold these two columns.
    codes = F.explode(F.array(*[F.struct(F.lit(n).alias("column"), F.col(c).alias("code")) for n, c in (("cit", "i94cit"), ("res", "i94res"))]))
    used = rows.select(codes.alias("_c")).groupBy("_c.column", "_c.code").agg(F.count(F.lit(1)).alias("n"))
    known = lookups.countries(label_lines).select(F.col("code").try_cast("bigint").cast("double").alias("code")).distinct()
    unknown = used.where("code IS NOT NULL").join(known, "code", "left_anti")
    by_code = unknown.agg(*[
        F.struct(
            F.coalesce(F.sum(F.when(F.col("column") == n, F.col("n"))), F.lit(0)).alias("n_orphan_rows"),
            F.count_if(F.col("column") == n).alias("n_orphan_values"),
        ).alias(n)
        for n in ("cit", "res")
    ])

    def report(counts: DataFrame, keys: list[tuple[str, str, str, str, str]]) -> DataFrame:
        parts = ("child_table", "child_column", "parent_table", "parent_column")
        entries = [
            F.struct(*[F.lit(v).alias(p) for p, v in zip(parts, key)], *[F.col(name)[n].alias(n) for n in ("n_orphan_rows", "n_orphan_values")])
            for name, *key in keys
        ]
        return counts.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")

    return report(by_code, [
        ("cit", "dim_immigrants", "cit", "countries", "code"), ("res", "dim_immigrants", "res", "countries", "code"),
    ]).unionByName(report(by_record, [
        (t, t, "cic_id", "fact_immigration", "cic_id") for t in ("dim_immigrants", "dim_flight_details")
    ]))


def reconcile_counts(arrivals: DataFrame) -> DataFrame:
    """Raw arrivals against the fact and both traveller dimensions, by rows and record ids.

    Rows are spread by record id first, over more tasks the more there are; all tables are
    then built and compared within them.
    """
    arrivals = arrivals.repartition(1 + arrivals.count() // ROWS_PER_TASK, "cic_id")
    targets = {
        "fact_immigration": tables.fact_immigration(arrivals),
        "dim_immigrants": tables.dim_immigrants(arrivals),
        "dim_flight_details": tables.dim_flight_details(arrivals),
    }
    return checks.reconcile_counts(arrivals, targets, "cic_id")


def conform_types(demographics: DataFrame, airports: DataFrame) -> DataFrame:
    """Text measures cast to their documented numeric types, counting values that fail."""
    demography = tables.city_demography(demographics)
    stats = tables.city_stats(demographics)
    airport_stats = tables.airports_stats(airports)
    return checks.conform_types(
        [
            ("city_demography", demography, "male_population", "bigint"),
            ("city_demography", demography, "female_population", "bigint"),
            ("city_demography", demography, "foreign_born", "bigint"),
            ("city_demography", demography, "number_of_veterans", "bigint"),
            ("city_stats", stats, "count", "bigint"),
            ("city_stats", stats, "median_age", "double"),
            ("city_stats", stats, "average_household_size", "double"),
            ("airports_stats", airport_stats, "elevation_ft", "bigint"),
        ]
    )


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "arrivals": read_arrivals(spark, root),
        "label_lines": read_label_lines(spark, root),
        "city_demographics": read_demographics(spark, root),
        "airport_codes": read_airports(spark, root),
    }


def outlier_columns() -> dict[str, F.Column]:
    return {
        "i94age": F.col("i94age"),
        "biryear": F.col("biryear"),
        "stay_days": F.col("depdate") - F.col("arrdate"),
    }


# ------------------------------------------------------------------ jobs


def run_validate_warehouse(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "warehouse")
    build_warehouse(spark, root, out)
    return validate_warehouse(spark, out)


def run_check_schema_exact(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "warehouse")
    build_warehouse(spark, root, out)
    return check_schema_exact(spark, out)


def run_audit_lake_tables(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "warehouse")
    build_warehouse(spark, root, out)
    return audit_lake_tables(spark, out)


def run_check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return check_foreign_keys(read_arrivals(spark, root), read_label_lines(spark, root))


def run_reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_counts(read_arrivals(spark, root))


def run_conform_types(spark: SparkSession, root: str) -> DataFrame:
    return conform_types(read_demographics(spark, root), read_airports(spark, root))


def run_describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_numeric(read_arrivals(spark, root))


def run_profile_missing(spark: SparkSession, root: str) -> DataFrame:
    return profile.union_all([profile.profile_missing(df, n) for n, df in raw_tables(spark, root).items()])


def run_profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return profile.union_all(
        [profile.profile_duplicates(df, n, RAW_KEYS[n]) for n, df in raw_tables(spark, root).items()]
    )


def run_profile_outliers(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_outliers(read_arrivals(spark, root), outlier_columns())
