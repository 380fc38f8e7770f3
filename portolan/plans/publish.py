"""Publishing whole warehouse releases: readers see one only after it has passed its checks.

Each release is written to a folder of its own and checked there.  One small file
added to the list of published releases then switches readers to all of its tables
together; a release that fails is never listed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan import schemas
from portolan.operators import checks
from portolan.plans import lookups, tables
from portolan.plans.loads import table_path, write_tables
from portolan.session import join_path
from portolan.sources.raw import read_airports, read_arrivals, read_label_lines

# Column that names each row of a table; the demographics tables have none.
PRIMARY_KEYS = {
    "fact_immigration": "cic_id", "dim_immigrants": "id", "dim_flight_details": "id",
    "countries": "id", "cities": "id", "airports_dim": "ident", "airports_stats": "ident",
}


def primary_key_report(keyed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, key_column, n_rows, n_null, n_repeated, passed) for named (table, key) pairs.

    Rows are counted per key value, combined map-side.  An empty table passes.
    """
    reports = []
    for name, (df, key) in keyed.items():
        values = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        reports.append(values.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null"),
            F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("n_repeated"),
        ).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "n_rows", "n_null", "n_repeated",
            ((F.col("n_null") == 0) & (F.col("n_repeated") == 0)).alias("passed"),
        ))
    return reduce(DataFrame.unionByName, reports)


def live_tables(spark: SparkSession, place: str) -> dict[str, DataFrame]:
    """The tables of the release published last below `place`; none before the first."""
    listed = checks.read_if_present(spark, join_path(place, "published"))
    if listed is None:
        return {}
    release = listed.orderBy(F.desc("number")).first()["release"]
    return {n: spark.read.parquet(table_path(join_path(place, release), n)) for n in schemas.TABLE_ORDER}


def publish_release(spark: SparkSession, place: str, built: dict[str, DataFrame]) -> DataFrame:
    """Write the nine tables `built` as a new release below `place` and publish it if each has
    its declared fields, at least one row, and no null or repeated key.

    Returns (table_name, n_rows, published).  One release may be published at a time.
    """
    release = f"release-{uuid.uuid4().hex}"
    counts = write_tables(spark, join_path(place, release), built)
    written = {n: checks.read_if_present(spark, table_path(join_path(place, release), n)) for n in built}
    report = checks.validate_tables(spark, written, schemas.WAREHOUSE_TABLES, False).collect()
    keys = primary_key_report({n: (written[n], k) for n, k in PRIMARY_KEYS.items()}).collect()
    passed = all(r["passed"] for r in [*report, *keys])
    if passed:
        listed = checks.read_if_present(spark, join_path(place, "published"))
        number = 1 if listed is None else listed.agg(F.max("number")).first()[0] + 1
        entry = spark.createDataFrame([(number, release)], "number int, release string")
        entry.coalesce(1).write.mode("append").parquet(join_path(place, "published"))
    return counts.withColumn("published", F.lit(passed))


def run_check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null and repeated keys of every warehouse table that documents a key, and of the fact
    variant that keeps differing copies of a record."""
    arrivals, labels, airports = read_arrivals(spark, root), read_label_lines(spark, root), read_airports(spark, root)
    built = {
        "fact_immigration": tables.fact_immigration(arrivals),
        "dim_immigrants": tables.dim_immigrants(arrivals),
        "dim_flight_details": tables.dim_flight_details(arrivals),
        "countries": lookups.countries(labels),
        "cities": lookups.cities(labels),
        "airports_dim": tables.airports_dim(airports),
        "airports_stats": tables.airports_stats(airports),
    }
    keyed = {n: (df, PRIMARY_KEYS[n]) for n, df in built.items()}
    return primary_key_report(keyed | {"fact_immigration_by_row": (tables.fact_immigration(arrivals, by="row"), "cic_id")})
