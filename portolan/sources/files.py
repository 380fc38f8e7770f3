"""File sources and sinks on any Hadoop filesystem URI (file:, hdfs:, s3a:, ...)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset with its stored schema, or with a declared one."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: T.StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read delimited text with a header line.

    Every value stays a string unless a `schema` is given; an empty
    field reads as null; a quoted `""` inside a value reads as one quote.  Text
    such as `NA` stays text.  With `multiLine="true"` quoted values may hold line breaks; each
    file is then read by one task.
    """
    reader = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", options.pop("multiLine", "false"))
    )
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def scan_csv_delimited(spark: SparkSession, path: str, sep: str = ";", **options: str) -> DataFrame:
    """Read `sep`-delimited text with a header; column names keep spaces and hyphens."""
    return scan_csv(spark, path, sep=sep, **options)


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",", **options: str) -> DataFrame:
    """Read delimited text with a header and infer column types.

    A column becomes int when every non-empty value is a 32-bit integer, else
    double when every one is a decimal number, else string.  Inference costs one
    extra pass over the input, so production jobs should declare a schema.
    """
    text = scan_csv(spark, path, sep=sep, **options)
    checks = []
    for i, c in enumerate(text.columns):
        value = F.col(f"`{c}`")
        integer = value.rlike(r"^[+-]?\d+$") & value.try_cast("int").isNotNull()
        number = value.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
        checks += [F.count(value).alias(f"n{i}"), F.count_if(integer).alias(f"i{i}"), F.count_if(number).alias(f"d{i}")]
    if not checks:
        return text
    found = text.agg(*checks).first()
    columns = []
    for i, c in enumerate(text.columns):
        n = found[f"n{i}"]
        kind = "int" if n and found[f"i{i}"] == n else "double" if n and found[f"d{i}"] == n else "string"
        columns.append(F.col(f"`{c}`").cast(kind).alias(c))
    return text.select(*columns)


def write_delimited_text(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write `df` as UTF-8 delimited text with a header, keeping every value exact.

    Values are quoted when needed, quotes inside a value are doubled, nulls are
    written as empty fields and leading or trailing spaces are kept.
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def sink_parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as Parquet at `path`, replacing any earlier version of the table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_parquet_create(df: DataFrame, path: str) -> None:
    """Write `df` as Parquet at a new `path`; raise if anything already exists there.

    The existing copy is never touched: Spark checks the path before any task runs.
    """
    df.write.mode("errorifexists").parquet(path)


def stage_to_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Land `df` once as Parquet at `path` (replacing an earlier copy) and read it back.

    Later work then starts from the columnar copy: a raw text or SAS source is
    decoded once, and every downstream job gets column pruning and predicate
    pushdown on the Parquet scan.
    """
    sink_parquet_overwrite(df, path)
    return spark.read.parquet(path)


def scan_line_range(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """Lines `[first, last)` of each text file at `path`, counted from 0.

    Returns (file, line_no, line).  A large file is read in several splits at once: each counts its
    own lines, and the sum of those before it gives its first number.  Compressed files have
    one split.  A carriage return before the line feed stays part of the line; a line feed at
    the end of a file begins no further line.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_begin"), "value",
        F.monotonically_increasing_id().alias("_at"),  # rows of a split are numbered in order, without gaps
    )
    splits = text.groupBy("file", "_begin").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("file").orderBy("_begin").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    wanted = splits.where((F.col("_before") < last) & (F.col("_before") + F.col("_lines") > first))
    lines = text.join(wanted.drop("_lines"), ["file", "_begin"]).select(
        "file", (F.col("_at") - F.col("_first") + F.col("_before")).alias("line_no"), F.col("value").alias("line")
    )
    return lines.where((F.col("line_no") >= first) & (F.col("line_no") < last))


def lookup_from_pairs(
    spark: SparkSession, pairs: Iterable[tuple[str, str]], name: str, code: str = "code"
) -> DataFrame:
    """A two-column lookup table (code, name) from caller-supplied pairs."""
    schema = T.StructType([T.StructField(code, T.StringType()), T.StructField(name, T.StringType())])
    return spark.createDataFrame(list(pairs), schema)
