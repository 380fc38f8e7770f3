"""The scheduled monthly run: a delivery is checked first, then loaded into three tables at once.

Readers follow a list of published files.  An entry names the state of the fact table and the
deliveries of both dimensions that belong together, so all three change in a single step.  A
delivery that fails its check changes nothing, and neither does one that is already in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan import schemas
from portolan.operators.checks import read_if_present
from portolan.operators.ledger import DELIVERY, list_number, numbers_in, read_deliveries
from portolan.operators.merge import last_merge, read_merged
from portolan.plans.deliveries import load_dimensions
from portolan.plans.incremental import load_month
from portolan.plans.tables import FACT_COLUMNS
from portolan.session import join_path

PUBLISHED = "number bigint, fact_merge bigint"
DIMENSIONS = ("dim_immigrants", "dim_flight_details")


def fault_of(delivery: DataFrame) -> str | None:
    """Why a monthly file can't be loaded: 'missing column', 'empty' or None."""
    if set(schemas.ARRIVAL_COLUMNS) - set(delivery.columns):
        return "missing column"
    return "empty" if delivery.isEmpty() else None


def published(spark: SparkSession, place: str) -> dict[int, int]:
    """The number of each published file with the state of the fact table that came with it."""
    listed = read_if_present(spark, join_path(place, "published"), PUBLISHED)
    return {} if listed is None else {r["number"]: r["fact_merge"] for r in listed.collect()}


def refresh_warehouse(spark: SparkSession, place: str, number: int, delivery: DataFrame) -> str | None:
    """Load the monthly file `number` (year * 100 + month) into the tables below `place`.

    Returns why it was refused, or None.  A run that stopped is finished by running it again;
    until then other files are turned away with an error, since they would build on half of it.
    One run at a time.
    """
    fault = fault_of(delivery)
    done = published(spark, place)
    if fault or number in done:
        return fault
    started = join_path(place, "started")
    halfway = set(numbers_in(spark, started)) - set(done) - {number}
    if halfway:
        raise RuntimeError(f"the load of file {min(halfway)} has stopped; run it again first")
    list_number(spark, started, number)
    fact = join_path(place, "fact_immigration")
    load_month(spark, fact, delivery)
    load_dimensions(spark, place, number, delivery)
    entry = spark.createDataFrame([(number, last_merge(spark, fact))], PUBLISHED)
    entry.coalesce(1).write.mode("append").parquet(join_path(place, "published"))
    return None


def live_tables(spark: SparkSession, place: str) -> dict[str, DataFrame]:
    """The fact table and both dimensions as published last; none before the first."""
    done = published(spark, place)
    if not done:
        return {}
    fact = read_merged(spark, join_path(place, "fact_immigration"), max(done.values()))
    dimensions = {n: read_deliveries(spark, join_path(place, n), sorted(done)).drop(DELIVERY) for n in DIMENSIONS}
    return {"fact_immigration": fact.select(*FACT_COLUMNS), **dimensions}
