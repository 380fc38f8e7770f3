"""Reruns of the warehouse build that waste no work, and checks of a copied warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan import schemas
from portolan.operators.checks import read_if_present
from portolan.operators.content import compare_contents, content_hash
from portolan.plans.loads import airport_tables, demographics_tables, immigration_tables, table_path, write_tables
from portolan.session import join_path

# The source whose rows decide each table.
SOURCE_OF = {
    "fact_immigration": "arrivals", "dim_immigrants": "arrivals", "dim_flight_details": "arrivals",
    "countries": "label_lines", "cities": "label_lines",
    "city_demography": "city_demographics", "city_stats": "city_demographics",
    "airports_dim": "airport_codes", "airports_stats": "airport_codes",
}
WRITTEN = "number bigint, table_name string, source string, n_rows bigint"


def stale_tables(spark: SparkSession, out: str, hashes: dict[str, str]) -> tuple[list[str], int]:
    """The tables under `out` to be written again, and how many writes are on record.

    A table is current if its last recorded write used the same source rows and it still holds
    the rows it had then.
    """
    log = read_if_present(spark, join_path(out, "_written"), WRITTEN)
    records = [] if log is None else sorted(log.collect())
    last = {r["table_name"]: r for r in records}
    stale = []
    for name, source in SOURCE_OF.items():
        stored = read_if_present(spark, table_path(out, name))
        if name not in last or last[name]["source"] != hashes[source] or stored is None or stored.count() != last[name]["n_rows"]:
            stale.append(name)
    return stale, len(records)


def rebuild_changed_tables(spark: SparkSession, out: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Write those of the nine tables under `out` that are missing, incomplete or built from other rows.

    `sources` holds arrivals, label_lines, city_demographics and airport_codes.  Each is read once to
    hash its content; the order of its rows and their division into files don't matter.  Returns
    (table_name, written, n_rows).  A write is recorded after it is complete, so a build that
    stops is taken up where it ended.
    """
    stale, number = stale_tables(spark, out, hashes := {name: content_hash(df) for name, df in sources.items()})
    built = immigration_tables(sources["arrivals"], sources["label_lines"]) | demographics_tables(sources["city_demographics"])
    if {"airports_dim", "airports_stats"} & set(stale):
        built |= airport_tables(sources["airport_codes"])
    if stale:
        counts = write_tables(spark, out, {name: built[name] for name in stale}).collect()
        rows = [(number + i, r["table_name"], hashes[SOURCE_OF[r["table_name"]]], r["n_rows"]) for i, r in enumerate(counts)]
        spark.createDataFrame(rows, WRITTEN).coalesce(1).write.mode("append").parquet(join_path(out, "_written"))
    report = [(name, name in stale, spark.read.parquet(table_path(out, name)).count()) for name in SOURCE_OF]
    return spark.createDataFrame(report, "table_name string, written boolean, n_rows bigint")


def verify_copy(spark: SparkSession, original: str, copy: str) -> DataFrame:
    """Each warehouse table under `original` against that under `copy`, by content:
    (table_name, n_rows, copy_rows, n_missing, n_extra, identical)."""
    reports = []
    for name in schemas.TABLE_ORDER:
        sides = [spark.read.parquet(table_path(place, name)) for place in (original, copy)]
        reports.append(compare_contents(*sides).select(
            F.lit(name).alias("table_name"), "*", ((F.col("n_missing") == 0) & (F.col("n_extra") == 0)).alias("identical")
        ))
    return reduce(DataFrame.unionByName, reports)
