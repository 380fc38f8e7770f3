"""Monthly refresh of the fact table: each monthly file is merged in by record id.

Arrivals are staged once, partitioned by file year and month, so each load reads only
its own partition.  Files are merged in order into a keyed fact table laid out by
month: a load writes its own month and those months that held a record it replaces.
A file already merged is recorded and skipped on a rerun, and merging it again would
change nothing anyway, because the row with the greatest (year, month, date logged)
always wins.

A file that proves faulty can be withdrawn: the staged copies of the other files give its
records their earlier versions back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.checks import read_if_present
from portolan.operators.common import common_keys, with_keys
from portolan.operators.dedup import latest_by_key
from portolan.operators.merge import merge_latest, read_merged, replace_part
from portolan.plans.tables import FACT_COLUMNS, warehouse_arrivals
from portolan.session import join_path, new_run_dir
from portolan.sources.files import sink_parquet_overwrite
from portolan.sources.raw import read_arrivals

ORDER = ["year", "month", "date_logged"]
FILE = "year double, month double"
FILE_NUMBER = "year * 100 + month"  # where a fact row lies in the stored table


def monthly_fact_rows(rows: DataFrame) -> DataFrame:
    """Fact columns of monthly files, plus the date logged used to order copies.

    Of the copies that a file logged on the same day, the one that sorts first by the fact
    columns stays, nulls last.
    """
    same = ["cic_id", *ORDER]
    rest = [c for c in FACT_COLUMNS if c not in same]
    first = F.min(F.struct(*[F.struct(F.col(c).isNull().alias("absent"), F.col(c).alias("value")).alias(c) for c in rest]))
    kept = warehouse_arrivals(rows).groupBy(*same).agg(first.alias("_first"))
    return kept.select(*[F.col(c) if c in same else F.col(f"_first.{c}.value").alias(c) for c in [*FACT_COLUMNS, "date_logged"]])


def _files(spark: SparkSession, state: str, kind: str) -> set[tuple]:
    """(year, month) of the monthly files on the list `kind`."""
    listed = read_if_present(spark, join_path(state, kind))
    return set() if listed is None else {(r.year, r.month) for r in listed.distinct().collect()}


def _list_file(spark: SparkSession, state: str, kind: str, year: float | None, month: float | None) -> None:
    spark.createDataFrame([(year, month)], FILE).write.mode("append").parquet(join_path(state, kind))


def _in_file(year: float | None, month: float | None) -> Column:
    return F.col("i94yr").eqNullSafe(F.lit(year)) & F.col("i94mon").eqNullSafe(F.lit(month))


def load_month(spark: SparkSession, fact_table: str, month_rows: DataFrame) -> None:
    """Merge one monthly file into the keyed fact table by cic_id."""
    merge_latest(spark, fact_table, monthly_fact_rows(month_rows), "cic_id", ORDER, part=F.expr(FILE_NUMBER))


def incremental_month_load(spark: SparkSession, staged: str, state: str) -> DataFrame:
    """Merge the staged monthly files that are not yet loaded, in order, into the fact table
    under `state`.

    `staged` is a Parquet dataset partitioned by `i94yr` and `i94mon`; rows without a year
    or month are files of their own and come first.  Returns the fact table: one row per
    cic_id from its row with the greatest (year, month, date logged).
    """
    fact_table = join_path(state, "fact_immigration.parquet")
    done = _files(spark, state, "loaded_files") | _files(spark, state, "withdrawn_files")
    rows = spark.read.parquet(staged)
    files = {(r.i94yr, r.i94mon) for r in rows.select("i94yr", "i94mon").distinct().collect()}
    for year, month in sorted(files - done, key=lambda f: tuple((x is not None, x or 0) for x in f)):
        load_month(spark, fact_table, rows.where(_in_file(year, month)))
        _list_file(spark, state, "loaded_files", year, month)
    return read_merged(spark, fact_table).select(*FACT_COLUMNS)


def withdraw_month(spark: SparkSession, staged: str, state: str, year: int, month: int) -> DataFrame:
    """Take one monthly file out of the fact table under `state`, as if it had never come; returns the table.

    Only records whose stored row came from that file change: each gets the row of the latest
    other loaded file that holds it, or disappears.  Readers see all of this at once.  Later
    loads skip the file.  A withdrawal that stops halfway is finished by running it again.
    """
    fact_table = join_path(state, "fact_immigration.parquet")
    withdrawn = _files(spark, state, "withdrawn_files")
    if (year, month) not in withdrawn:
        _list_file(spark, state, "withdrawn_files", float(year), float(month))
    others = _files(spark, state, "loaded_files") - withdrawn - {(year, month)}
    stored = read_merged(spark, fact_table)
    lost = stored.where((F.col("year") == year) & (F.col("month") == month)).select("cic_id")
    rows = spark.read.parquet(staged).where(reduce(Column.__or__, [_in_file(*f) for f in others], F.lit(False)))
    again = with_keys(rows, common_keys(lost, rows, ["cic_id"]), ["cic_id"])  # few records come in several files
    earlier = again.join(lost, again["cic_id"].eqNullSafe(lost["cic_id"]), "left_semi")
    back = latest_by_key(monthly_fact_rows(earlier), ["cic_id"], ORDER)
    replace_part(spark, fact_table, year * 100 + month, back.select(*stored.columns), "cic_id", F.expr(FILE_NUMBER))
    return read_merged(spark, fact_table).select(*FACT_COLUMNS)


def stage_by_month(arrivals: DataFrame, path: str) -> None:
    """Land raw arrivals once as Parquet partitioned by file year and month."""
    sink_parquet_overwrite(arrivals, path, partition_by=["i94yr", "i94mon"])


def run_incremental_month_load(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "incremental")
    staged = join_path(run, "arrivals_by_month.parquet")
    stage_by_month(read_arrivals(spark, root), staged)
    return incremental_month_load(spark, staged, run)


def run_withdraw_monthly_file(spark: SparkSession, root: str, year: int = 2016, month: int = 7) -> DataFrame:
    """The fact table after all monthly files were loaded and one was withdrawn."""
    run = new_run_dir(spark, "withdrawal")
    staged = join_path(run, "arrivals_by_month.parquet")
    stage_by_month(read_arrivals(spark, root), staged)
    incremental_month_load(spark, staged, run)
    return withdraw_month(spark, staged, run, year, month)
