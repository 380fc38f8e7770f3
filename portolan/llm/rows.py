"""Helpers over rows that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int = 3, part: int = 1) -> Column:
    """True for the one in `parts` documents that a model may not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def sample_ids(ids: DataFrame, most: int) -> DataFrame:
    """At most `most` distinct non-null ids of a one-column table, the same ones each time."""
    column = ids.columns[0]
    distinct = ids.where(F.col(column).isNotNull()).distinct()
    return distinct.orderBy(F.xxhash64(column), column).limit(most)


def bounded_sample(documents: DataFrame, chosen: DataFrame, most: int, most_characters: int) -> DataFrame:
    """The texts of at most `most` rows of `chosen` (doc_id and further columns, each id once).

    Rows are taken in the order of a hash of their id, and left out where the texts taken so far
    and theirs would hold more than `most_characters`.  The texts stay spread over the executors.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    ids = chosen.where(F.col("doc_id").isNotNull()).orderBy(*order).limit(most)
    texts = documents.select("doc_id", "text")
    sizes = texts.join(F.broadcast(ids.select("doc_id")), "doc_id").groupBy("doc_id")
    kept, total = [], 0
    for row in sizes.agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size")).orderBy(*order).collect():
        if total + row["size"] <= most_characters:
            total += row["size"]
            kept.append((row["doc_id"],))
    taken = documents.sparkSession.createDataFrame(kept, documents.select("doc_id").schema)
    return texts.join(F.broadcast(ids.join(taken, "doc_id")), "doc_id")
