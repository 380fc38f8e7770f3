"""Tables that grow by one delivery at a time, each in a folder of its own.

A delivery counts once its number is listed as finished, which happens after all its rows are
written.  A load that stops earlier leaves nothing that readers see, and is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.operators.checks import read_if_present
from portolan.session import join_path

DELIVERY = "delivery"  # column with the number of the delivery that added a row


def numbers_in(spark: SparkSession, path: str) -> list[int]:
    """The delivery numbers on the list at `path`, rising."""
    listed = read_if_present(spark, path, "number bigint")
    return [] if listed is None else sorted({r[0] for r in listed.collect()})


def list_number(spark: SparkSession, path: str, number: int) -> None:
    spark.range(number, number + 1, numPartitions=1).toDF("number").write.mode("append").parquet(path)


def finished(spark: SparkSession, table: str) -> list[int]:
    """The numbers of the deliveries in `table`, rising."""
    return numbers_in(spark, join_path(table, "finished"))


def read_deliveries(spark: SparkSession, table: str, numbers: list[int] | None = None) -> DataFrame | None:
    """The rows of all finished deliveries, or of some of them, with their number; None if there are none."""
    base = join_path(table, "rows")
    numbers = finished(spark, table) if numbers is None else numbers
    paths = [join_path(base, f"{DELIVERY}={n}") for n in numbers]
    return spark.read.option("basePath", base).parquet(*paths) if paths else None


def add_delivery(spark: SparkSession, table: str, number: int, rows: DataFrame) -> None:
    """Write `rows` as delivery `number` and list it as finished."""
    rows.write.mode("overwrite").parquet(join_path(table, "rows", f"{DELIVERY}={number}"))
    list_number(spark, join_path(table, "finished"), number)
