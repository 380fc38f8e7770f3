"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.columns import free_name
from portolan.session import shared_dir

PART_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def surrogate_key(df: DataFrame, name: str = "id") -> DataFrame:
    """Prepend a unique non-null bigint `name`.

    Values come from the partition index and the row's place in it, so no
    shuffle or single-partition step is needed; they have gaps and depend on
    partitioning, and are unique within one run of the plan.
    """
    return df.select(F.monotonically_increasing_id().alias(name), "*")


def number_rows(df: DataFrame, groups: list[str], order: list[str], name: str, distinct: bool = False) -> DataFrame:
    """`df` with the position of each row within its group, from 0 without gaps.

    Rows are sorted over all partitions by group and order, so a group of any size
    is numbered in parallel: each partition counts its own part of a group, and the
    few counts give every part its first number.  With `distinct`, equal rows count once;
    sorting brings them together, so they need no shuffle of their own.
    """
    at, part = free_name(df, "_at"), free_name(df, "_part")
    placed = df.repartitionByRange(*groups, *order)
    placed = (placed.distinct() if distinct else placed).sortWithinPartitions(*groups, *order).checkpoint()
    placed = placed.withColumn(at, F.monotonically_increasing_id())
    placed = placed.withColumn(part, F.shiftright(at, PART_BITS))
    parts = placed.groupBy(*groups, part).agg(F.min(at).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")
    parts = parts.select(*groups, part, shift).toDF(*[f"_g{i}" for i in range(len(groups))], "_p", "_shift")
    same = placed[part] == parts["_p"]
    for i, g in enumerate(groups):
        same = same & placed[g].eqNullSafe(parts[f"_g{i}"])
    numbered = placed.join(parts, same)
    return numbered.select(*[placed[c] for c in df.columns], (placed[at] + parts["_shift"]).alias(name))


def repeatable_surrogate_key(df: DataFrame, name: str = "id") -> DataFrame:
    """Prepend a bigint `name` numbering the rows 0..n-1, the same on every rerun.

    Rows are numbered in the order of a hash of their content and then of all columns.
    They must be distinct (deduplicate first) for the numbering to be repeatable.
    """
    shared_dir(df.sparkSession)
    order = free_name(df, "_hash")
    hashed = df.withColumn(order, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    return number_rows(hashed, [], [order, *df.columns], name).select(name, *df.columns)
