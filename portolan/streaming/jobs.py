"""Streaming jobs over monthly arrival files landing in a folder.

Every job reads new Parquet files with the declared 28-column schema (never
inferred), keeps its progress in a checkpoint folder, and writes Parquet.
Sinks are idempotent per micro-batch, so a restart from the checkpoint
neither loses nor repeats rows.  Counting distinct records per group is done
by storing each (group, cic_id) once in a Parquet table and counting those that a
batch adds; late records are counted like any other.  Streams that do keep state
are started with the RocksDB state store, which keeps it on disk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portolan import schemas
from portolan.functions.dates import sas_days_to_date
from portolan.operators.checks import read_if_present
from portolan.operators.common import not_in
from portolan.operators.ledger import DELIVERY, add_delivery, finished, read_deliveries
from portolan.operators.merge import merge_latest, read_merged
from portolan.plans.tables import FACT_COLUMNS, warehouse_arrivals
from portolan.session import join_path

# Copies of a record are ordered by file month, then by the date they were logged.
DELIVERY_ORDER = ["i94yr", "i94mon", "dtadfile"]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
FEW_GROUPS = 4  # state partitions of running totals, which are combined before they are shuffled
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def arrival_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files under `landing` (a folder or glob) as a stream of raw arrivals."""
    reader = spark.readStream.schema(schemas.ARRIVALS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start_totals(
    spark: SparkSession, totals: DataFrame, table: str, checkpoint: str, every: str | None, until_done: bool
) -> StreamingQuery:
    """Keep running totals in `table`: each batch adds only the groups that it changed."""

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        add_delivery(session, table, 1 + max(finished(session, table), default=0), batch)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(add)
    return _start(spark, writer, every, until_done, partitions=FEW_GROUPS)


def read_totals(spark: SparkSession, table: str, groups: list[str]) -> DataFrame | None:
    """The current totals per group, as of the last finished batch; None before the first.

    Totals never fall, so the greatest of each group is the current one.  A batch that is
    repeated after a restart therefore changes nothing.
    """
    rows = read_deliveries(spark, table)
    if rows is None:
        return None
    totals = [c for c in rows.columns if c not in (*groups, DELIVERY)]
    return rows.groupBy(*groups).agg(*[F.max(c).alias(c) for c in totals])


def _start(
    spark: SparkSession, writer, every: str | None, until_done: bool, path: str | None = None, partitions: int | None = None
) -> StreamingQuery:
    """Start a stream: by default it processes the files that have landed and stops
    (`availableNow`); with `every` (e.g. "5 minutes") it keeps running on that interval.

    Every state partition reports to the driver after each batch, so streams with little
    state take few `partitions`, whatever the session has for its shuffles."""
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    before = {name: spark.conf.get(name) for name in (STATE_STORE, PARTITIONS)}
    # A stream keeps the settings it is started with.
    spark.conf.set(STATE_STORE, ON_DISK)
    spark.conf.set(PARTITIONS, str(partitions or before[PARTITIONS]))
    try:
        query = writer.start(path) if path else writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    if until_done and not every:
        query.awaitTermination()
    return query


def daily_port_counts(
    spark: SparkSession, landing: str, out: str, checkpoint: str,
    files_per_batch: int | None = None, until_done: bool = True, every: str | None = None,
) -> StreamingQuery:
    """Distinct records per (port, arrival date); read them with `read_port_counts`.

    Each batch stores the records that no earlier one counted, then their number per group.
    """
    rows = arrival_stream(spark, landing, files_per_batch).select(
        F.col("i94port").alias("port"), sas_days_to_date("arrdate").alias("arrival_date"), "cic_id"
    )
    counted, counts = join_path(out, "counted"), join_path(out, "counts")

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = finished(session, counted)
        number = 1 + max(known, default=0)
        new = not_in(batch.distinct(), read_deliveries(session, counted, known), batch.columns)
        add_delivery(session, counted, number, new)
        # A batch that stopped before its counts were written gets them now.
        for n in sorted({*known, number} - set(finished(session, counts))):
            stored = read_deliveries(session, counted, [n])
            add_delivery(session, counts, n, stored.groupBy("port", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals")))

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return _start(spark, writer, every, until_done)


def read_port_counts(spark: SparkSession, table: str) -> DataFrame | None:
    added = read_deliveries(spark, join_path(table, "counts"))
    return None if added is None else added.groupBy("port", "arrival_date").agg(F.sum("arrivals").alias("arrivals"))


def quality_monitor(
    spark: SparkSession, landing: str, out: str, checkpoint: str,
    files_per_batch: int | None = None, until_done: bool = True, every: str | None = None,
) -> StreamingQuery:
    """Per-file counters: rows and null cit, port, address, gender and departure.
    Read them with `read_quality_monitor`."""
    rows = arrival_stream(spark, landing, files_per_batch)
    counters = rows.groupBy(
        F.col("i94yr").cast("int").alias("year"), F.col("i94mon").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("i94cit").isNull()).alias("n_null_cit"),
        F.count_if(F.col("i94port").isNull()).alias("n_null_port"),
        F.count_if(F.col("i94addr").isNull()).alias("n_null_address"),
        F.count_if(F.col("gender").isNull()).alias("n_null_gender"),
        F.count_if(F.col("depdate").isNull()).alias("n_null_departure"),
    )
    return _start_totals(spark, counters, out, checkpoint, every, until_done)


def read_quality_monitor(spark: SparkSession, table: str) -> DataFrame | None:
    return read_totals(spark, table, ["year", "month"])


def dedup_arrivals(
    spark: SparkSession, landing: str, table: str, checkpoint: str,
    files_per_batch: int | None = None, until_done: bool = True, every: str | None = None,
) -> StreamingQuery:
    """Upsert raw records by cic_id into a keyed Parquet table, keeping the most
    recently delivered copy (greatest file month, then date logged)."""
    rows = arrival_stream(spark, landing, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        month = F.col("i94yr") * 100 + F.col("i94mon")
        merge_latest(batch.sparkSession, table, batch, "cic_id", DELIVERY_ORDER, part=month)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _start(spark, writer, every, until_done)


def _append_new(facts: DataFrame, folder: str) -> None:
    """Append the distinct fact rows that `folder` lacks; only stored rows of the same monthly files can be equal."""
    stored = read_if_present(facts.sparkSession, folder, facts.schema)
    if stored is not None:
        files = facts.select("year", "month").distinct().collect()
        same = [F.col("year").eqNullSafe(F.lit(f.year)) & F.col("month").eqNullSafe(F.lit(f.month)) for f in files]
        stored = stored.where(reduce(Column.__or__, same, F.lit(False)))
    not_in(facts.distinct(), stored, facts.columns).write.mode("append").parquet(folder)


def ingest_fact_rows(
    spark: SparkSession, landing: str, fact_folder: str, checkpoint: str,
    files_per_batch: int | None = None, until_done: bool = True, every: str | None = None,
    dedupe_in: str = "folder",
) -> StreamingQuery:
    """Add each new distinct fact row (nulls compare equal) to the fact folder once.

    `dedupe_in="folder"`: a batch appends the rows that the folder lacks, so a batch
    repeated after a restart adds only what is still missing.  `dedupe_in="state"`:
    rows seen so far are remembered in the stream's state store and new ones are
    appended by the Parquet file sink, which commits files together with the
    checkpoint.  `dedupe_in="table"`: every batch is merged by its whole row into a
    keyed Parquet table; read it with `read_fact_table`.  Each way the folder holds
    every distinct row exactly once across restarts; a folder stays with the way it
    was begun.
    """
    facts = warehouse_arrivals(arrival_stream(spark, landing, files_per_batch)).select(*FACT_COLUMNS)
    if dedupe_in == "folder":
        writer = facts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            lambda batch, batch_id: _append_new(batch, fact_folder)
        )
        return _start(spark, writer, every, until_done)
    if dedupe_in == "table":

        def merge(batch: DataFrame, batch_id: int) -> None:
            merge_latest(batch.sparkSession, fact_folder, batch, FACT_COLUMNS, [])

        writer = facts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
        return _start(spark, writer, every, until_done)
    if dedupe_in != "state":
        raise ValueError(f"dedupe_in must be 'folder', 'state' or 'table', not {dedupe_in!r}")
    writer = (
        facts.dropDuplicates(FACT_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _start(spark, writer, every, until_done, fact_folder)


def read_fact_table(spark: SparkSession, table: str) -> DataFrame:
    """The fact rows merged by `ingest_fact_rows(..., dedupe_in="table")`."""
    return read_merged(spark, table).select(*FACT_COLUMNS)


def read_keyed(spark: SparkSession, table: str) -> DataFrame:
    """The current content of the upserted table, raw columns in file order."""
    return read_merged(spark, table).select(*schemas.ARRIVAL_COLUMNS)
