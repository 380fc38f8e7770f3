"""Load jobs: raw sources in, warehouse tables out, one Parquet folder per table.

Each table goes to `<out>/<table>.parquet`, replacing the earlier version.
The tables do not depend on one another, so their writes are submitted
together from a small thread pool and Spark schedules the jobs side by side.
Each write is complete on its own, so a rerun after a failure midway rewrites
every table and leaves all of them complete and current.  Every load returns
(table_name, n_rows), counted from the written files right after each write.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from portolan.plans import lookups, tables
from portolan.session import join_path, new_run_dir
from portolan.sources.files import sink_parquet_overwrite
from portolan.sources.raw import (
    read_airports,
    read_airports_csv,
    read_arrivals,
    read_demographics,
    read_demographics_csv,
    read_label_file,
    read_label_lines,
)


def table_path(out: str, name: str) -> str:
    return join_path(out, f"{name}.parquet")


def _sink(spark: SparkSession, df: DataFrame, path: str, mode: str, partition_by: list[str] | None) -> int:
    """Write one table and return its row count, read back from the written files."""
    if mode == "overwrite":
        sink_parquet_overwrite(df, path, partition_by)
    elif mode == "errorifexists":
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    else:
        raise ValueError(f"mode must be 'overwrite' or 'errorifexists', not {mode!r}")
    return spark.read.parquet(path).count()


def write_tables(
    spark: SparkSession,
    out: str,
    built: dict[str, DataFrame],
    mode: str = "overwrite",
    partition_by: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Write every table concurrently; raise the first failure after all have finished.

    `mode` is 'overwrite' (replace each table) or 'errorifexists' (refuse to
    touch an existing one).  `partition_by` optionally lays a table out in
    folders by some of its columns, e.g. {"fact_immigration": ["year", "month"]},
    so that readers filtering on them skip whole folders; Spark then reads the
    partition columns back after the others.
    """
    layout = partition_by or {}
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        futures = {
            name: pool.submit(_sink, spark, df, table_path(out, name), mode, layout.get(name))
            for name, df in built.items()
        }
        errors = [f.exception() for f in futures.values()]
    for err in errors:
        if err is not None:
            raise err
    # One count per table: the report is as small as the number of tables.
    rows = [(name, f.result()) for name, f in futures.items()]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def immigration_tables(arrivals: DataFrame, label_lines: DataFrame) -> dict[str, DataFrame]:
    return {
        "fact_immigration": tables.fact_immigration(arrivals, by="key"),
        "dim_immigrants": tables.dim_immigrants(arrivals),
        "dim_flight_details": tables.dim_flight_details(arrivals),
        "countries": lookups.countries(label_lines),
        "cities": lookups.cities(label_lines),
    }


def demographics_tables(demographics: DataFrame) -> dict[str, DataFrame]:
    return {
        "city_demography": tables.city_demography(demographics),
        "city_stats": tables.city_stats(demographics),
    }


def airport_tables(airports: DataFrame) -> dict[str, DataFrame]:
    """Both airport tables; fails here, before any write, if an ident is null or repeated."""
    tables.check_unique_airports(airports)
    return {
        "airports_dim": tables.airports_dim(airports),
        "airports_stats": tables.airports_stats(airports),
    }


def immigration_load(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Arrivals and label lines into the fact, two traveller dimensions and two lookups."""
    built = immigration_tables(read_arrivals(spark, root), read_label_lines(spark, root))
    return write_tables(spark, out, built)


def demographics_load(spark: SparkSession, root: str, out: str) -> DataFrame:
    """City demographics into city_demography and city_stats."""
    return write_tables(spark, out, demographics_tables(read_demographics(spark, root)))


def airport_load(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The airport code list into airports_dim and airports_stats (US, not closed)."""
    return write_tables(spark, out, airport_tables(read_airports(spark, root)))


def build_warehouse(
    spark: SparkSession,
    root: str,
    out: str,
    mode: str = "overwrite",
    partition_by: dict[str, list[str]] | None = None,
) -> DataFrame:
    """All four raw sources under `root` into the nine-table star schema under
    `out`: the immigration, demographics and airport loads, their nine writes run
    together.  See `write_tables` for `mode` and `partition_by`."""
    return build_warehouse_from(
        spark,
        read_arrivals(spark, root),
        read_label_lines(spark, root),
        read_demographics(spark, root),
        read_airports(spark, root),
        out,
        mode,
        partition_by,
    )


def build_warehouse_from(
    spark: SparkSession,
    arrivals: DataFrame,
    label_lines: DataFrame,
    demographics: DataFrame,
    airports: DataFrame,
    out: str,
    mode: str = "overwrite",
    partition_by: dict[str, list[str]] | None = None,
) -> DataFrame:
    """The nine tables from sources already read, in whatever format they came."""
    built = {
        **immigration_tables(arrivals, label_lines),
        **demographics_tables(demographics),
        **airport_tables(airports),
    }
    return write_tables(spark, out, built, mode, partition_by)


def build_warehouse_from_files(
    spark: SparkSession, arrivals: DataFrame, labels: str, demographics: str, airports: str, out: str
) -> DataFrame:
    """The nine tables from arrivals and the text files of the other three sources: the label
    description, semicolon-separated demographics and comma-separated airport codes."""
    return build_warehouse_from(
        spark, arrivals, read_label_file(spark, labels), read_demographics_csv(spark, demographics),
        read_airports_csv(spark, airports), out,
    )


def run_build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return build_warehouse(spark, root, new_run_dir(spark, "warehouse"))


def run_immigration_load(spark: SparkSession, root: str) -> DataFrame:
    return immigration_load(spark, root, new_run_dir(spark, "warehouse"))


def run_demographics_load(spark: SparkSession, root: str) -> DataFrame:
    return demographics_load(spark, root, new_run_dir(spark, "warehouse"))


def run_airport_load(spark: SparkSession, root: str) -> DataFrame:
    return airport_load(spark, root, new_run_dir(spark, "warehouse"))


def _written_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = table_path(new_run_dir(spark, "warehouse"), name)
    sink_parquet_overwrite(df, path)
    return spark.read.parquet(path)


def run_fact_immigration(spark: SparkSession, root: str) -> DataFrame:
    """The fact table, written as Parquet and read back."""
    return _written_table(spark, "fact_immigration", tables.fact_immigration(read_arrivals(spark, root)))


def run_fact_immigration_by_row(spark: SparkSession, root: str) -> DataFrame:
    """The fact variant that removes only exact repeats of its seven columns."""
    return tables.fact_immigration(read_arrivals(spark, root), by="row")


def run_dim_immigrants(spark: SparkSession, root: str) -> DataFrame:
    return _written_table(spark, "dim_immigrants", tables.dim_immigrants(read_arrivals(spark, root)))


def run_dim_immigrants_repeatable_ids(spark: SparkSession, root: str) -> DataFrame:
    """The traveller dimension with ids that every rerun over the same rows gives again."""
    return _written_table(spark, "dim_immigrants", tables.dim_immigrants(read_arrivals(spark, root), repeatable=True))


def run_dim_flight_details(spark: SparkSession, root: str) -> DataFrame:
    return _written_table(spark, "dim_flight_details", tables.dim_flight_details(read_arrivals(spark, root)))


def run_countries(spark: SparkSession, root: str) -> DataFrame:
    return _written_table(spark, "countries", lookups.countries(read_label_lines(spark, root)))


def run_cities(spark: SparkSession, root: str) -> DataFrame:
    return _written_table(spark, "cities", lookups.cities(read_label_lines(spark, root)))


def run_city_demography(spark: SparkSession, root: str) -> DataFrame:
    return _written_table(spark, "city_demography", tables.city_demography(read_demographics(spark, root)))


def run_city_stats(spark: SparkSession, root: str) -> DataFrame:
    return _written_table(spark, "city_stats", tables.city_stats(read_demographics(spark, root)))


def run_airports_dim(spark: SparkSession, root: str) -> DataFrame:
    return _written_table(spark, "airports_dim", airport_tables(read_airports(spark, root))["airports_dim"])


def run_airports_stats(spark: SparkSession, root: str) -> DataFrame:
    return _written_table(spark, "airports_stats", airport_tables(read_airports(spark, root))["airports_stats"])
