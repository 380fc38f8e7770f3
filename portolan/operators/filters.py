"""Row filters whose null handling is spelled out rather than left to chance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_include_exclude(df: DataFrame, include: dict[str, str], exclude: dict[str, str]) -> DataFrame:
    """Keep rows where every `include` column equals its value and every `exclude`
    column differs from its value.  Comparisons are exact and case-sensitive, and a
    null in any named column drops the row.  The predicate reaches the Parquet scan.
    """
    terms = [F.col(c) == F.lit(v) for c, v in include.items()]
    terms += [F.col(c) != F.lit(v) for c, v in exclude.items()]
    cond = terms[0]
    for t in terms[1:]:
        cond = cond & t
    # A null comparison leaves the row out of `where`, so nulls drop without a
    # coalesce that would stop the predicate reaching the scan.
    return df.where(cond)


def filter_not_in(df: DataFrame, col: str, denied: Sequence[str] | DataFrame) -> DataFrame:
    """Remove rows whose `col` is on a deny list; rows with a null `col` stay.

    A list becomes an `IN` predicate; a deny table is applied as a left anti
    join, which Spark broadcasts when the table is small.
    """
    if isinstance(denied, DataFrame):
        key = denied.columns[0]
        deny = denied.select(F.col(key).alias("_denied")).distinct()
        return df.join(deny, F.col(col) == F.col("_denied"), "left_anti")
    return df.where(F.col(col).isNull() | ~F.col(col).isin(list(denied)))


def dropna_any(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or a NaN double) in any column, or in `subset`."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def dropna_subset(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of `cols` (an empty string counts as present)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return df.where(cond)
