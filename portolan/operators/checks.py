"""Data-quality checks that return report DataFrames (and can raise on failure).

Schema checks read only Parquet footers.  Content checks are grouped
aggregates and anti joins over distinct values, planned by Spark on the
executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.numbers import parse_decimal, parse_integer

SCHEMA_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("expected_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_name", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
CHECK_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing readable is there.  A known `schema`
    saves looking at its files first."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def schema_subset_failures(df: DataFrame | None, expected: Sequence[tuple[str, str]]) -> list[str]:
    """Expected fields that are absent or of another type; extras and order are ignored."""
    if df is None:
        return [name for name, _ in expected] or ["<table>"]
    actual = dict(df.dtypes)
    return [name for name, typ in expected if actual.get(name) != typ]


FIELD_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("actual", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
EMPTY_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def check_schema_subset(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    expected: Mapping[str, Sequence[tuple[str, str]]],
    raise_on_failure: bool = False,
) -> DataFrame:
    """One row per expected field: its expected and actual type, and whether they match.

    Names match exactly (case-sensitive); extra fields and column order are
    ignored; a missing table gives null actual types.  With `raise_on_failure`
    the first mismatch raises a ValueError naming the table and the field.
    """
    rows = []
    for name, want in expected.items():
        df = tables.get(name)
        actual = dict(df.dtypes) if df is not None else {}
        for field, typ in want:
            ok = actual.get(field) == typ
            if raise_on_failure and not ok:
                raise ValueError(f"schema mismatch in table {name}: field {field} should be {typ}, is {actual.get(field)}")
            rows.append((name, field, typ, actual.get(field), ok))
    return spark.createDataFrame(rows, FIELD_REPORT)


def check_not_empty(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """(table_name, n_rows, status): 'ok' with rows, 'empty' without, 'missing' when absent.

    Counts come from one aggregation per table; only the counts reach the driver.
    An empty table is reported, not raised.
    """
    rows = []
    for name, df in tables.items():
        if df is None:
            rows.append((name, None, "missing"))
            continue
        n = df.agg(F.count(F.lit(1))).first()[0]
        rows.append((name, n, "ok" if n > 0 else "empty"))
    return spark.createDataFrame(rows, EMPTY_REPORT)


def check_schema_exact(
    spark: SparkSession, tables: Mapping[str, DataFrame | None], expected: Mapping[str, Sequence[tuple[str, str]]]
) -> DataFrame:
    """One row per table and column position up to the longer of the two column lists."""
    rows = []
    for name, want in expected.items():
        df = tables.get(name)
        have = df.dtypes if df is not None else []
        for i in range(max(len(want), len(have))):
            en, et = want[i] if i < len(want) else (None, None)
            an, at = have[i] if i < len(have) else (None, None)
            rows.append((name, i + 1, en, et, an, at, en is not None and en == an and et == at))
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def validate_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    expected: Mapping[str, Sequence[tuple[str, str]]],
    raise_on_failure: bool = False,
) -> DataFrame:
    """Two checks per table: 'schema' (expected fields exist with their types) and
    'not_empty' (at least one row).  A missing table fails both.

    With `raise_on_failure`, the first failure raises a ValueError naming the
    table and the field.
    """
    rows = []
    for name, want in expected.items():
        df = tables.get(name)
        bad = schema_subset_failures(df, want)
        if raise_on_failure and bad:
            what = "is missing" if df is None else f"has no field {bad[0]} of type {dict(want)[bad[0]]}"
            raise ValueError(f"table {name} {what}")
        filled = df is not None and not df.isEmpty()
        if raise_on_failure and not filled:
            raise ValueError(f"table {name} is empty")
        rows.append((name, "schema", not bad))
        rows.append((name, "not_empty", filled))
    return spark.createDataFrame(rows, CHECK_REPORT)


def check_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, or that are null, with their row counts."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counted.where((F.col("n_rows") > 1) | any_null)


def foreign_key_orphans(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column) -> DataFrame:
    """(n_orphan_rows, n_orphan_values): non-null child keys with no parent.

    Child keys are first reduced to distinct values with their row counts, so
    the anti join sees each value once however many rows carry it.
    """
    values = (
        child.select(child_key.alias("_k")).where(F.col("_k").isNotNull())
        .groupBy("_k").agg(F.count(F.lit(1)).alias("_rows"))
    )
    keys = parent.select(parent_key.alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = values.join(keys, "_k", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
        F.count(F.lit(1)).alias("n_orphan_values"),
    )


def reconcile_counts(source: DataFrame, targets: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Row and key counts of a source against each target, with missing and extra keys.

    Rows of all tables are tagged and grouped by key in one shuffle; row counts,
    key counts and key differences all come out of that single pass.  Null keys
    count as rows but never as keys.
    """
    names = list(targets)
    tags = [-1, *range(len(names))]
    tagged = source.select(F.col(key).alias("_k"), F.lit(-1).alias("_t"))
    for i, n in enumerate(names):
        tagged = tagged.unionByName(targets[n].select(F.col(key).alias("_k"), F.lit(i).alias("_t")))
    per_key = tagged.groupBy("_k").agg(
        *[F.count_if(F.col("_t") == t).alias(f"_rows{t + 1}") for t in tags]
    )
    has_key = F.col("_k").isNotNull()
    present = {t: F.col(f"_rows{t + 1}") > 0 for t in tags}
    totals = per_key.agg(
        *[F.sum(f"_rows{t + 1}").alias(f"_rows{t + 1}") for t in tags],
        *[F.count_if(has_key & present[t]).alias(f"_keys{t + 1}") for t in tags],
        *[F.count_if(has_key & present[-1] & ~present[i]).alias(f"_missing{i}") for i in range(len(names))],
        *[F.count_if(has_key & ~present[-1] & present[i]).alias(f"_extra{i}") for i in range(len(names))],
    )
    zero = F.lit(0).cast("bigint")
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias("target_table"),
                F.coalesce(F.col("_rows0").cast("bigint"), zero).alias("source_rows"),
                F.col("_keys0").alias("source_keys"),
                F.coalesce(F.col(f"_rows{i + 1}").cast("bigint"), zero).alias("target_rows"),
                F.col(f"_keys{i + 1}").alias("target_keys"),
                F.col(f"_missing{i}").alias("missing_keys"),
                F.col(f"_extra{i}").alias("extra_keys"),
            )
            for i, n in enumerate(names)
        ]
    )
    return totals.select(F.explode(entries).alias("_e")).select("_e.*")


def conform_types(columns: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """For (table_name, df, column, target_type) entries: non-null values and those that
    do not convert to the target ('bigint' or 'double') once trimmed.

    Entries of one table are measured in a single aggregation over it.
    """
    by_table: dict[str, tuple[DataFrame, list[tuple[str, str]]]] = {}
    for table, df, col, target in columns:
        by_table.setdefault(table, (df, []))[1].append((col, target))
    parts = []
    for table, (df, cols) in by_table.items():
        aggs = []
        for i, (col, target) in enumerate(cols):
            parsed = parse_integer(col) if target == "bigint" else parse_decimal(col)
            aggs += [
                F.count(col).alias(f"_n{i}"),
                F.count_if(F.col(col).isNotNull() & parsed.isNull()).alias(f"_f{i}"),
            ]
        entries = F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"), F.lit(target).alias("target_type"),
                    F.col(f"_n{i}").alias("n_values"), F.col(f"_f{i}").alias("n_failed"),
                )
                for i, (col, target) in enumerate(cols)
            ]
        )
        parts.append(
            df.agg(*aggs)
            .select(F.explode(entries).alias("_e"))
            .select(F.lit(table).alias("table_name"), "_e.*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
