"""Contents of tables compared or summarised without regard to order or files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digests(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of a whole row.  Which columns are null counts too, since the hash
    function itself passes over nulls."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(nulls, *columns).alias("_h1"), F.xxhash64(F.lit(1), *columns, nulls).alias("_h2")]


def content_hash(df: DataFrame) -> str:
    """A text that is equal for tables with the same columns and rows, whatever their order or files."""
    total = [F.coalesce(F.sum(F.col(h).cast("decimal(38,0)")), F.lit(0)) for h in ("_h1", "_h2")]
    row = df.select(*row_digests(df)).agg(F.count(F.lit(1)), *total).first()
    return ":".join([",".join(f"{n} {t}" for n, t in df.dtypes), *[str(v) for v in row]])


def compare_contents(original: DataFrame, copy: DataFrame) -> DataFrame:
    """(n_rows, copy_rows, n_missing, n_extra): rows that only one side holds, each as often as it occurs.

    Only digests are shuffled, counted before the shuffle.  With other column names or types
    every row is both missing and extra.
    """
    if original.dtypes != copy.dtypes:
        original, copy = (df.select(F.lit(side).alias("side"), F.struct("*").alias("row")) for side, df in enumerate((original, copy)))
    sides = [df.select(*row_digests(df), F.lit(1 - k).alias("a"), F.lit(k).alias("b")) for k, df in enumerate((original, copy))]
    counts = sides[0].unionAll(sides[1]).groupBy("_h1", "_h2").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    whole = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return counts.agg(
        whole(F.col("a")).alias("n_rows"), whole(F.col("b")).alias("copy_rows"),
        whole(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("n_missing"),
        whole(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("n_extra"),
    )
