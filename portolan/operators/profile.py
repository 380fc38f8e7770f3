"""Profiles of a table's contents: summary statistics, missing values, duplicates, outliers.

Each profile is a handful of grouped aggregates over the whole table, so it is
computed on the executors with map-side combining; only the small report
reaches the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.operators.quantiles import counted_values, quantiles_of, sample_spread


def long_values(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """(column_name, value) rows: one per input row and named double expression."""
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), e.cast("double").alias("value")) for n, e in exprs.items()])
    return df.select(F.explode(pairs).alias("_p")).select("_p.*")


def _order(df: DataFrame, names: Sequence[str]) -> DataFrame:
    order = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    return df.orderBy(order[F.col("column_name")])


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: non-null count, mean, sample standard deviation, min,
    interpolated quartiles (pandas' definition) and max.  NaN counts as missing."""
    if cols is None:
        numeric = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.DecimalType)
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, numeric)]
    values = long_values(df, {c: F.col(f"`{c}`") for c in cols})
    return describe_values(values, cols)


def describe_values(values: DataFrame, names: Sequence[str]) -> DataFrame:
    """The same figures over (column_name, value) rows, one row per entry of `names`;
    n is 0 where none has a value."""
    counts = counted_values(values, "value", ["column_name"])
    stats = quantiles_of(counts, {"q25": 0.25, "q50": 0.5, "q75": 0.75}, ["column_name"]).checkpoint()
    stats = stats.join(sample_spread(counts, stats, ["column_name"]), "column_name")
    return every_name(stats, names).select("column_name", "n", "mean", "stddev", "min", "q25", "q50", "q75", "max")


def every_name(stats: DataFrame, names: Sequence[str]) -> DataFrame:
    """`stats` by column_name with a row for each of `names`; n is 0 where there was none."""
    listed = stats.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return listed.join(stats, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_missing(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_rows, n_null, null_share) for every column, in one pass.

    A NaN double counts as missing; an empty string does not.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)
    ]
    row = df.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_null")) for i, c in enumerate(df.columns)]
    )
    out = row.select("_rows", F.posexplode(pairs).alias("_pos", "_p"))
    return out.select(
        F.lit(table_name).alias("table_name"),
        F.col("_p.column_name").alias("column_name"),
        F.col("_rows").alias("n_rows"),
        F.col("_p.n_null").alias("n_null"),
        F.when(F.col("_rows") > 0, F.col("_p.n_null") / F.col("_rows")).alias("null_share"),
    )


def profile_duplicates(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Total rows, distinct whole rows, distinct keys, surplus rows and keys whose rows disagree.

    Rows are counted per key first (combined map-side).  A key with one row has
    one distinct row, so only the rows of repeated keys are grouped on all their
    columns; nulls compare equal throughout.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = per_key.where(F.col("_rows") > 1).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    match = F.lit(True)
    for i, k in enumerate(keys):
        match = match & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    rows_of_repeated = df.join(repeated, match, "left_semi")
    whole = rows_of_repeated.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    variants = whole.groupBy(*keys).agg(F.count(F.lit(1)).alias("_variants")).agg(
        F.sum("_variants").alias("_repeated_distinct"),
        F.count_if(F.col("_variants") > 1).alias("n_conflicting_keys"),
    )
    totals = per_key.agg(
        F.sum("_rows").alias("_n_rows"),
        F.count(F.lit(1)).alias("n_distinct_keys"),
        F.count_if(F.col("_rows") == 1).alias("_single"),
    )
    # Both are single-row aggregates: stack them and take each measure from its row.
    measures = ["_n_rows", "n_distinct_keys", "_single", "_repeated_distinct", "n_conflicting_keys"]

    def padded(frame: DataFrame) -> DataFrame:
        return frame.select(
            *[F.col(m).cast("bigint") if m in frame.columns else F.lit(None).cast("bigint").alias(m) for m in measures]
        )

    both = padded(totals).unionByName(padded(variants)).agg(*[F.max(m).alias(m) for m in measures])
    zero = F.lit(0).cast("bigint")
    n_rows = F.coalesce(F.col("_n_rows"), zero)
    n_distinct = (F.col("_single") + F.coalesce(F.col("_repeated_distinct"), zero)).cast("bigint")
    return both.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        n_rows.alias("n_rows"),
        n_distinct.alias("n_distinct_rows"),
        F.col("n_distinct_keys"),
        (n_rows - n_distinct).alias("n_surplus_rows"),
        F.coalesce(F.col("n_conflicting_keys"), zero).alias("n_conflicting_keys"),
    )


def profile_outliers(df: DataFrame, exprs: Mapping[str, Column], k: float = 1.5) -> DataFrame:
    """Interquartile-range outliers per named expression: quartiles, fences and counts beyond them."""
    counted = counted_values(long_values(df, exprs), "value", ["column_name"])
    quart = every_name(quantiles_of(counted, {"q1": 0.25, "q3": 0.75}, ["column_name"]), list(exprs)).checkpoint()
    iqr = F.col("q3") - F.col("q1")
    bounds = quart.select(
        "column_name", "n", "q1", "q3",
        (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"),
    )
    # One row per profiled expression: a bounded side, safe to broadcast.
    joined = counted.join(F.broadcast(bounds.select("column_name", "lower", "upper")), "column_name")
    counts = joined.groupBy("column_name").agg(
        F.sum(F.when(F.col("_v") < F.col("lower"), F.col("_c"))).alias("n_below"),
        F.sum(F.when(F.col("_v") > F.col("upper"), F.col("_c"))).alias("n_above"),
    )
    out = bounds.join(counts, "column_name", "left").select(
        "column_name", "n", "q1", "q3", "lower", "upper",
        F.coalesce("n_below", F.lit(0)).cast("bigint").alias("n_below"),
        F.coalesce("n_above", F.lit(0)).cast("bigint").alias("n_above"),
    )
    return out


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
