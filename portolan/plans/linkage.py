"""Linking arrival records that may belong to the same traveller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.graph import connected_components
from portolan.session import shared_dir
from portolan.sources.raw import read_arrivals


def traveler_record_linkage(arrivals: DataFrame) -> DataFrame:
    """Groups of record ids joined, directly or through others, by a shared admission
    number or a shared INS number.  The group id is its smallest record id."""
    rows = arrivals.select("cic_id", "admnum", "insnum").where(F.col("cic_id").isNotNull())
    by_admission = rows.where(F.col("admnum").isNotNull()).select(
        F.col("cic_id").alias("node"), F.concat(F.lit("a:"), F.col("admnum").cast("string")).alias("key")
    )
    by_ins = rows.where(F.col("insnum").isNotNull()).select(
        F.col("cic_id").alias("node"), F.concat(F.lit("i:"), F.col("insnum")).alias("key")
    )
    components = connected_components(rows.select(F.col("cic_id").alias("node")), by_admission.unionByName(by_ins))
    return components.select(
        F.col("node").alias("cic_id"), F.col("component").alias("component_id"), "component_size"
    )


def run_traveler_record_linkage(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return traveler_record_linkage(read_arrivals(spark, root))
