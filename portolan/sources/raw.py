"""The four raw sources of the arrivals warehouse, read by column name.

`root` is any Hadoop-style folder URI holding `<name>.parquet` datasets.  Each
reader selects the declared columns by name and casts them to their declared
types, so column pruning still reaches the Parquet scan and a missing column
raises a clear error naming the table and the column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan import schemas
from portolan.session import join_path
from portolan.sources.files import scan_csv, scan_csv_delimited, scan_line_range


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read `<root>/<name>.parquet` and return exactly the declared columns, in order."""
    df = spark.read.parquet(join_path(root, f"{name}.parquet"))
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {name} at {root} lacks column(s): {', '.join(missing)}")
    actual = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if actual[f.name] != f.dataType.simpleString():
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrival records (28 columns, doubles and strings)."""
    return read_table(spark, root, "arrivals", schemas.ARRIVALS)


def read_label_lines(spark: SparkSession, root: str) -> DataFrame:
    """The code-label description file, one row per line: (line_no, line)."""
    return read_table(spark, root, "label_lines", schemas.LABEL_LINES)


def read_demographics(spark: SparkSession, root: str) -> DataFrame:
    """City demographics, one row per city, state and race; all values are text."""
    return read_table(spark, root, "city_demographics", schemas.DEMOGRAPHICS)


def read_airports(spark: SparkSession, root: str) -> DataFrame:
    """The airport code list, twelve text columns."""
    return read_table(spark, root, "airport_codes", schemas.AIRPORTS)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Column names lower-cased, with runs of other characters made `_`
    (`State Code` -> `state_code`, `Foreign-born` -> `foreign_born`)."""
    names = [re.sub(r"[^0-9a-z]+", "_", c.strip().lower()).strip("_") for c in df.columns]
    return df.toDF(*names)


def _declared(df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"source {name} lacks column(s): {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """A SAS label description text file as (line_no, line), one row per line from 0."""
    lines = scan_line_range(spark, path, 0, 2**62)
    return lines.select("line_no", "line")


def read_demographics_csv(spark: SparkSession, path: str) -> DataFrame:
    """City demographics from semicolon-delimited text with a header, all values text."""
    df = snake_case_columns(scan_csv_delimited(spark, path, sep=";", multiLine="true"))
    return _declared(df, "city demographics", schemas.DEMOGRAPHICS)


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The airport code list from comma-delimited text with a header, all values text."""
    df = snake_case_columns(scan_csv(spark, path, multiLine="true"))
    return _declared(df, "airport codes", schemas.AIRPORTS)
