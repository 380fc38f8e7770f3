"""Rows of one table whose keys another table holds.

Two large tables that share few keys are compared by one hash per row, so that whole rows
don't cross the network only to find that they have no partner.  Equal hashes are candidates;
callers compare the keys themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.session import shared_dir

KEY_HASH = "_key_hash"
MOST_BROADCAST = 1_000_000  # keys that every task may hold


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*[F.col(f"`{k}`") for k in keys]).alias(KEY_HASH)


def few(written: DataFrame) -> DataFrame:
    """`written`, a table of keys that was written out, marked for broadcast if it is small enough."""
    return F.broadcast(written) if written.count() <= MOST_BROADCAST else written


def common_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The key hashes that occur on both sides; `left` is the smaller one, whose hashes tasks hold by their share."""
    shared_dir(left.sparkSession)
    both = right.select(key_hash(keys)).join(left.select(key_hash(keys)).hint("shuffle_hash"), KEY_HASH, "left_semi")
    return few(both.distinct().checkpoint())


def with_keys(rows: DataFrame, hashes: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """The `rows` whose key hash is among `hashes`, or with "left_anti" the others."""
    return rows.withColumn(KEY_HASH, key_hash(keys)).join(hashes, KEY_HASH, how).select(*[f"`{c}`" for c in rows.columns])


def not_in(
    rows: DataFrame, known: DataFrame | None, columns: Sequence[str],
    by: Sequence[str] | None = None, hashes: DataFrame | None = None,
) -> DataFrame:
    """The `rows` whose `columns` no row of `known` holds; nulls compare equal.

    Rows without a common hash are new and stay where they are; only the others are compared.
    A caller that compares several tables by the same few of their columns looks for the
    `hashes` of these columns, `by`, once and gives them to each comparison.
    """
    if known is None:
        return rows
    by = by or columns
    hashes = common_keys(rows, known, by) if hashes is None else hashes
    maybe, seen = with_keys(rows, hashes, by), with_keys(known, hashes, by)
    same = reduce(Column.__and__, [maybe[c].eqNullSafe(seen[c]) for c in columns])
    return with_keys(rows, hashes, by, "left_anti").unionAll(maybe.join(seen, same, "left_anti"))
