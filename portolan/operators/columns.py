"""Projection and renaming operators; each builds one projection in the plan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def _checked_names(names: list[str]) -> list[str]:
    seen: set[str] = set()
    dupes = sorted({n for n in names if n in seen or seen.add(n)})
    if dupes:
        raise ValueError(f"renaming would repeat column name(s): {', '.join(dupes)}")
    return names


def rename_by_map(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns through `mapping` all at once; names absent from `df` are ignored.

    The whole name list is worked out first, so swapping two names works, and
    a map that would give two columns one name is rejected.
    """
    return df.toDF(*_checked_names([mapping.get(c, c) for c in df.columns]))


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give column i the name `names[i]`; stops at the shorter of the two lists."""
    cols = df.columns
    new = list(names[: len(cols)]) + cols[len(names):]
    return df.toDF(*_checked_names(new))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with as many underscores before it as keep it apart from the columns of `df`."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
