"""Jobs that run once for each monthly file of arrivals and keep what they know in stored tables.

Each reads the new file and its own state, never the earlier files.  Running it again for a
file that is already in changes nothing.  State lies in tables that grow by one delivery at a
time, numbered year * 100 + month.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions.dates import sas_days_to_date
from portolan.operators.common import common_keys, not_in, with_keys
from portolan.operators.keys import number_rows
from portolan.operators.ledger import DELIVERY, add_delivery, finished, read_deliveries
from portolan.plans import lookups
from portolan.plans.incremental import stage_by_month
from portolan.plans.tables import FLIGHT_SOURCE, IMMIGRANT_SOURCE
from portolan.session import join_path, new_run_dir, shared_dir
from portolan.sources.raw import read_arrivals, read_label_lines

RECORD = ["cic_id"]  # the key of a record in every monthly file


def file_of_row(prefix: str = "") -> list[Column]:
    """The year and month of the file that added a stored row."""
    number = F.col(DELIVERY)
    return [F.floor(number / 100).cast("int").alias(f"{prefix}year"), (number % 100).cast("int").alias(f"{prefix}month")]


def monthly_files(spark: SparkSession, staged: str) -> Iterator[tuple[int, DataFrame]]:
    """(number, rows) of each monthly file of arrivals staged by year and month, in order."""
    rows = spark.read.parquet(staged)
    files = rows.select("i94yr", "i94mon").distinct().where("i94yr IS NOT NULL AND i94mon IS NOT NULL").collect()
    for year, month in sorted(tuple(f) for f in files):
        yield int(year * 100 + month), rows.where((F.col("i94yr") == year) & (F.col("i94mon") == month))


def load_dimension(
    spark: SparkSession, table: str, number: int, attributes: DataFrame, loaded: list[int], again: DataFrame | None
) -> None:
    """Add the combinations of `attributes` that the stored dimension lacks.

    With n rows stored, the new ones get the ids from n on.  Stored rows keep theirs, so
    tables that refer to them stay right however often the dimension grows.  Only records in
    `again`, the hashes of those that the `loaded` files hold too, can have stored combinations.
    """
    known = read_deliveries(spark, table, loaded)
    fresh = not_in(attributes, known, attributes.columns, RECORD, again)
    stored = 0 if known is None else known.count()
    numbered = number_rows(fresh, [], attributes.columns, "id", distinct=True).withColumn("id", F.col("id") + stored)
    add_delivery(spark, table, number, numbered.select("id", *attributes.columns))


def load_dimensions(spark: SparkSession, state: str, number: int, arrivals: DataFrame) -> None:
    """One monthly file into both traveller dimensions below `state`.

    Both hold the same records, so those that come again are looked for once.
    """
    sources = {join_path(state, "dim_immigrants"): IMMIGRANT_SOURCE, join_path(state, "dim_flight_details"): FLIGHT_SOURCE}
    loaded = {table: finished(spark, table) for table in sources}
    waiting = [table for table in sources if number not in loaded[table]]
    again: dict[tuple, DataFrame | None] = {(): None}
    for table in waiting:  # the files differ only after a load that stopped and wasn't run again
        files = tuple(loaded[table])
        if files not in again:
            again[files] = common_keys(arrivals, read_deliveries(spark, table, loaded[table]), RECORD)
    with ThreadPoolExecutor(len(sources)) as pool:
        loads = [
            pool.submit(load_dimension, spark, table, number, arrivals.select(*[F.col(c).alias(n) for n, c in sources[table].items()]),
                        loaded[table], again[tuple(loaded[table])])
            for table in waiting
        ]
        for load in loads:
            load.result()


def read_dimension(spark: SparkSession, state: str, name: str) -> DataFrame:
    """A stored dimension with the file that first held each row."""
    rows = read_deliveries(spark, join_path(state, name))
    return rows.select(*[c for c in rows.columns if c != DELIVERY], *file_of_row("first_"))


def refresh_totals(spark: SparkSession, state: str, number: int, arrivals: DataFrame, countries: DataFrame) -> None:
    """Bring the visitor totals per port, state of address and country of birth up to date with one file.

    Stored are the records already counted under each value and those already departed.
    Only records new to either change a total, so of what is stored only the entries of
    records that come again are looked at, and these are read out once.
    """
    seen, left, totals = (join_path(state, name) for name in ("seen", "departed", "totals"))
    refreshed, counted, gone = (finished(spark, table) for table in (totals, seen, left))
    if number in refreshed:
        return
    records = arrivals.where("cic_id IS NOT NULL")
    earlier, left_earlier = (
        read_deliveries(spark, table, [n for n in numbers if n != number]) for table, numbers in ((seen, counted), (left, gone))
    )
    again = None
    if earlier is not None:
        # Every record has a value in each view, if only null, so one view holds them all.
        again = common_keys(records, earlier.where("view = 'port'"), RECORD)
        earlier = with_keys(earlier, again, RECORD).checkpoint()
    if left_earlier is not None:
        left_earlier = with_keys(left_earlier, again, RECORD).checkpoint()
    if number not in counted:
        rows = lookups.with_country(records, "i94cit", countries)
        views = {"port": "i94port", "state": "i94addr", "country": "country"}
        each = F.explode(F.array(*[F.struct(F.lit(v).alias("view"), F.col(c).alias("value")) for v, c in views.items()]))
        pairs = rows.select("cic_id", each.alias("_v")).select("_v.view", "_v.value", "cic_id").distinct()
        add_delivery(spark, seen, number, not_in(pairs, earlier, pairs.columns, RECORD, again))
    if number not in gone:
        departed = records.where("depdate IS NOT NULL").select("cic_id").distinct()
        add_delivery(spark, left, number, not_in(departed, left_earlier, RECORD, RECORD, again))
    pairs, departed = read_deliveries(spark, seen, [number]), read_deliveries(spark, left, [number])
    # A record joins a value's departed ones with the later of the two files.
    both = pairs.join(departed if left_earlier is None else departed.unionByName(left_earlier), "cic_id").select("view", "value")
    if earlier is not None:
        both = both.unionAll(earlier.join(departed, "cic_id").select("view", "value"))
    changes = pairs.select("view", "value", F.lit(1).alias("arrivals"), F.lit(0).alias("departed"))
    changes = changes.unionAll(both.select("view", "value", F.lit(0), F.lit(1)))
    before = [n for n in refreshed if n < number][-1:]
    if before:
        changes = changes.unionAll(read_deliveries(spark, totals, before).select("view", "value", "arrivals", "departed"))
    now = changes.groupBy("view", "value").agg(F.sum("arrivals").alias("arrivals"), F.sum("departed").alias("departed"))
    add_delivery(spark, totals, number, now)


def count_values(rows: DataFrame) -> DataFrame:
    """(column_name, number, text, n): how often each column holds each value, missing ones as null.

    Numbers are counted as numbers and columns by position, since every cell of the file
    passes through here.  Names are added to the counts.
    """
    counts = []
    for kind, made in (("double", "number"), ("string", "text")):
        names = [n for n, k in rows.dtypes if k == kind]
        cells = rows.select(F.posexplode(F.array(*[f"`{n}`" for n in names])).alias("_at", "_value"))
        held = cells.groupBy("_at", "_value").agg(F.count(F.lit(1)).alias("n"))
        # Zero has one sign; a NaN is a missing value.
        value = {"number": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}
        value[made] = F.when(~F.isnan("_value"), F.col("_value") + 0.0) if kind == "double" else F.col("_value")
        name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_at") + 1)
        counts.append(held.select(name.alias("column_name"), *[c.alias(n) for n, c in value.items()], "n"))
    return counts[0].unionAll(counts[1])


def profile_file(spark: SparkSession, state: str, number: int, arrivals: DataFrame) -> None:
    """Store how often each column of one file holds each value."""
    held = join_path(state, "held")
    if number not in finished(spark, held):
        add_delivery(spark, held, number, count_values(arrivals))


def compare_files(spark: SparkSession, state: str) -> None:
    """Store row, null and value counts per column of the profiled files not yet compared, and the values no earlier file held.

    Files that wait together are compared in one pass, so that catching up on many of them
    doesn't read the known values again for each.  They are stored as one delivery under the
    number of the last; values count as known once the counts of their delivery are stored.
    """
    held, values, counts = (join_path(state, name) for name in ("held", "values", "counts"))
    compared = finished(spark, counts)
    before = read_deliveries(spark, counts, compared)
    done = set() if before is None else {r.file for r in before.select("file").distinct().collect()}
    waiting = [n for n in finished(spark, held) if n not in done]
    if not waiting:
        return
    rows = read_deliveries(spark, held, waiting).withColumnRenamed(DELIVERY, "file")
    value, is_null = ["column_name", "number", "text"], F.col("number").isNull() & F.col("text").isNull()
    new = not_in(rows.where(~is_null).select(*value, "file"), read_deliveries(spark, values, compared), value)
    add_delivery(spark, values, waiting[-1], new.groupBy(*value).agg(F.min("file").alias("file")))
    firsts = read_deliveries(spark, values, waiting[-1:]).groupBy("file", "column_name").agg(F.count(F.lit(1)).alias("n_new_values"))
    per_column = rows.groupBy("file", "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("n_null"),
        F.count_if(~is_null).alias("n_values"),
    )
    add_delivery(spark, counts, waiting[-1], per_column.join(firsts, ["file", "column_name"], "left").fillna(0, ["n_new_values"]))


def read_drift(spark: SparkSession, state: str) -> DataFrame:
    """The stored profile of every file beside the share of nulls in all earlier files."""
    earlier = Window.partitionBy("column_name").orderBy(DELIVERY).rowsBetween(Window.unboundedPreceding, -1)
    return read_deliveries(spark, join_path(state, "counts")).drop(DELIVERY).withColumnRenamed("file", DELIVERY).select(
        *file_of_row(), "column_name", "n_rows", "n_null", "n_values", "n_new_values",
        (F.sum("n_null").over(earlier) / F.sum("n_rows").over(earlier)).alias("earlier_null_share"),
    )


def arrival_record_history(arrivals: DataFrame) -> DataFrame:
    """Every version of each record with the period in which it held: (valid_from, valid_to), open for the last.

    A monthly file gives a record one state, from its row logged last.  A version begins with
    the first file and with each whose state differs from the one before.  A record has at
    most one state per monthly file, so its window stays small.
    """
    attributes = {n: F.col(c) for n, c in IMMIGRANT_SOURCE.items() if n != "cic_id"}
    state = {"departure_date": sas_days_to_date("depdate"), "visatype": F.col("visatype"), **attributes}
    rows = arrivals.where("cic_id IS NOT NULL AND i94yr IS NOT NULL AND i94mon IS NOT NULL").select(
        "cic_id", "i94yr", "i94mon", "dtadfile", *[c.alias(n) for n, c in state.items()]
    ).distinct()
    # The row logged last; of several, the one that sorts first with nulls last.
    first = [F.struct(F.col(n).isNull().alias("absent"), F.col(n).alias("value")).alias(n) for n in state]
    last = F.max(F.struct(F.col("dtadfile").isNotNull(), F.col("dtadfile"))).over(Window.partitionBy("cic_id", "i94yr", "i94mon"))
    logged = rows.withColumn("_last", last).where(F.struct(F.col("dtadfile").isNotNull(), F.col("dtadfile")) == F.col("_last"))
    files = logged.groupBy("cic_id", "i94yr", "i94mon").agg(F.min(F.struct(*first)).alias("_s"))
    by_file = Window.partitionBy("cic_id").orderBy("i94yr", "i94mon")
    # Lag is null for the first file alone, since the struct itself never is.
    began = files.withColumn("_before", F.lag("_s").over(by_file)).where(~F.col("_s").eqNullSafe(F.col("_before")))
    begin = F.make_date(F.col("i94yr").cast("int"), F.col("i94mon").cast("int"), F.lit(1))
    dated = began.withColumn("valid_from", begin)
    ends = F.lead("valid_from").over(Window.partitionBy("cic_id").orderBy("valid_from"))
    return dated.select("cic_id", "valid_from", ends.alias("valid_to"), *[F.col(f"_s.{n}.value").alias(n) for n in state])


# ------------------------------------------------------------------ jobs


def _for_each_file(spark: SparkSession, root: str, job: str, run: Callable[[str, int, DataFrame], None]) -> str:
    """Stage arrivals by month and call `run(state, number, rows)` for each file, in order; returns the state folder."""
    state = new_run_dir(spark, job)
    staged = join_path(state, "arrivals_by_month.parquet")
    stage_by_month(read_arrivals(spark, root), staged)
    for number, rows in monthly_files(spark, staged):
        run(state, number, rows)
    return state


def run_incremental_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Both traveller dimensions grown file by file; returns the larger one with each row's first file."""
    state = _for_each_file(spark, root, "dimensions", lambda *file: load_dimensions(spark, *file))
    return read_dimension(spark, state, "dim_immigrants")


def run_refresh_dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Arrived and departed visitors per port, state of address and country of birth, as of each file."""
    shared_dir(spark)
    countries = lookups.country_lookup(read_label_lines(spark, root)).checkpoint()  # every file needs them
    state = _for_each_file(spark, root, "dashboard", lambda *file: refresh_totals(spark, *file, countries))
    return read_deliveries(spark, join_path(state, "totals")).select(*file_of_row(), "view", "value", "arrivals", "departed")


def run_monthly_file_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file and column: missing values and values never seen before, against all earlier files."""
    state = _for_each_file(spark, root, "drift", lambda *file: profile_file(spark, *file))
    compare_files(spark, state)
    return read_drift(spark, state)


def run_arrival_record_history(spark: SparkSession, root: str) -> DataFrame:
    return arrival_record_history(read_arrivals(spark, root))
