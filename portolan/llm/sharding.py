"""Training shards of near-equal size that never split a group of equal texts.

Groups of equal texts are put in the order of their hash, in a fixed number of
consecutive ranges.  The sizes of these ranges are the ordered atomic sizes of a
contiguous partition: a binary search finds the smallest capacity for which a
greedy walk needs no more than the wanted shards, and the cuts follow from it.
The array of sizes has the same bound for any corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.keys import number_rows

RANGE_BITS = 16
ROW_OVERHEAD = 16


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity at which `sizes`, in order, fill at most `shards` shards."""
    ends = np.cumsum(sizes)

    def fits(capacity: int) -> bool:
        at, filled = 0, 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, filled + capacity, "right"))
            if at == len(ends):
                return True
            filled = int(ends[at - 1]) if at else 0
        return False

    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where shards 1, 2, ... begin, so that the largest shard is as small as can be.

    Within that capacity each shard takes its even share of what is left, as far as
    the shards after it can still hold the rest.
    """
    if not len(sizes):
        return []
    sizes = np.asarray(sizes, np.int64)
    capacity = smallest_capacity(sizes, shards)
    before = np.concatenate([[0], np.cumsum(sizes)])
    earliest = [len(sizes)]  # from the right: where the last k shards can begin at the earliest
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(before, before[earliest[-1]] - capacity, "left")))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        share = before[at] + (before[-1] - before[at]) / left
        near = int(np.searchsorted(before, share, "left"))
        if near > at and share - before[near - 1] < before[min(near, len(sizes))] - share:
            near -= 1
        furthest = int(np.searchsorted(before, before[at] + capacity, "right")) - 1
        at = min(max(near, earliest[left - 1], at), furthest)
        cuts.append(at)
    return cuts


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of `documents`.

    size is the text's UTF-8 length plus ROW_OVERHEAD; slot numbers the rows of a shard
    from 0 without gaps, by doc_id.  A null text counts as empty.  A group larger than an even share fills a shard alone;
    an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - RANGE_BITS).cast("int").alias("_range"),
    ).checkpoint()
    totals = rows.groupBy("_range").agg(F.sum("size").alias("size")).orderBy("_range").collect()
    cuts = contiguous_cuts([t["size"] for t in totals], shards)
    first = [totals[c]["_range"] if c < len(totals) else 1 << RANGE_BITS for c in cuts]
    begins = F.lit(first) if first else F.array().cast("array<int>")
    shard = F.size(F.filter(begins, lambda b: b <= F.col("_range")))
    placed = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"))
    return number_rows(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
