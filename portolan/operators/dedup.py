"""Deduplication by key.

It is a grouped aggregate, so Spark combines rows on the map
side before the shuffle: a key that holds a third of all rows still sends only
one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """One row per key: the row with the greatest `order` values.

    Nulls sort first, so a null ordering value counts as the earliest.  Ties are
    broken by the remaining columns, which makes the choice repeatable.  The
    whole winning row is kept together; columns are never mixed across rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranked = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        *[F.col(f"`{c}`").alias(c) for c in rest],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(
        *[F.col(f"`{c}`") if c in keys else F.col(f"_best.`{c}`").alias(c) for c in df.columns]
    )
