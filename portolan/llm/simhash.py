"""Near-duplicate documents by SimHash, found through a Golay code.

A fingerprint takes the majority of each hash bit over a text's word shingles, so
similar texts differ in few bits.  To find all pairs within four bits without
comparing all, fingerprints are cut into three segments of at most 23 bits.  The
binary Golay code puts a codeword near every 23-bit word: the codewords within
four bits of a segment, one to six of them, serve as its fuzzy keys, and two
segments that differ in at most two bits always share one.

With four errors over three segments, either one segment is equal and another has
at most two errors, or two segments have one error each (so half of each is equal)
and the third at most two.  Every case gives a key of 33 bits or more that both
fingerprints share; candidates are then checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.chunks import slices
from portolan.operators.columns import free_name
from portolan.operators.graph import components_of_edges

MOST_BITS = 4
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
BLOCK = 4096
MOST_BROADCAST = 500_000  # keys, 16 bytes each


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text: ASCII capitals lower-cased, words split at ASCII white
    space, shingles of `shingle` words joined by single spaces, repeats included."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    stops = ends[size - 1 :].tolist()
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_hash, bits) for every row; a null text or one without words has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                found = [fingerprint(t or b"", shingle) for t in texts.cast(pa.binary()).to_pylist()]
                bits = np.array(found, np.uint64).view(np.int64)
                row = [batch.column(i).slice(at, len(texts)) for i in (0, 2)]
                yield pa.RecordBatch.from_arrays([*row, pa.array(bits)], ["doc_id", "text_hash", "bits"])

    rows = documents.select("doc_id", "text", F.xxhash64("text"))
    return rows.mapInArrow(compute, "doc_id long, text_hash long, bits long")


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """(remainders of the 12 message bits, message errors by syndrome).

    A word is its codeword plus an error; the remainder of the word by the generator
    depends on the error alone.  For each remainder the second table lists the message
    parts of all errors of at most four bits, one to six, repeating the first.
    """

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << bit - 11
        return word

    single = [remainder(1 << bit) for bit in range(23)]
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= single[bit]
            errors[syndrome].append(sum(1 << bit for bit in bits) >> 11)
    table = np.array([e + e[:1] * (6 - len(e)) for e in errors], np.int64)
    return np.array([remainder(m << 11) for m in range(1 << 12)], np.int64), table


def fuzzy_keys(bits: np.ndarray, remainders: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint positions, keys): some key is shared by any two within four bits.
    The other arguments are the `golay_tables`."""
    parts = [(bits >> np.uint64(first) & np.uint64((1 << size) - 1)).astype(np.int64) for first, size in SEGMENTS]
    near = [(p >> 11)[:, None] ^ errors[remainders[p >> 11] ^ (p & 2047)] for p in parts]
    halves = [(p & 1023, p >> 10) for p in parts]
    exact = [(fuzzy, parts[k]) for k in range(3) for fuzzy in range(3) if fuzzy != k]
    for fuzzy in range(3):
        i, j = (k for k in range(3) if k != fuzzy)
        exact += [(fuzzy, a << 12 | b) for a in halves[i] for b in halves[j]]
    rows, keys = [], []
    for form, (fuzzy, equal) in enumerate(exact):
        key = (form << 24 | equal)[:, None] << 12 | near[fuzzy]
        once = np.ones(key.shape, bool)
        once[:, 1:] = near[fuzzy][:, 1:] != near[fuzzy][:, :1]
        rows.append(np.nonzero(once)[0])
        keys.append(key[once])
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(bits: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links between positions that connect all fingerprints within `most_bits` of each other,
    directly or through others.  Those reached are not compared again."""
    links, left = [], np.arange(len(bits))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            close = np.bitwise_count(bits[left] ^ bits[one]) <= most_bits
            links += [(one, other) for other in left[close].tolist()]
            reached += left[close].tolist()
            left = left[~close]
    return links


def near_links(bits: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(a, b): links between distinct fingerprints within `most_bits` (at most four), enough to
    connect every such pair.  `bits` has one column of distinct values.

    Fingerprints under one key are compared in blocks of bounded size, however many there
    are, and the blocks of a crowded key are spread over the tasks.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"keys are shared within {MOST_BITS} bits only, not {most_bits}")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = golay_tables()
        for batch in batches:
            values = batch.column(0).to_numpy()
            row, key = fuzzy_keys(values.view(np.uint64), *tables)
            yield pa.RecordBatch.from_arrays([pa.array(values[row]), pa.array(key)], ["bits", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                values = members.values.to_numpy()
                for i, j in spanning_links(values.view(np.uint64), most_bits):
                    a.append(values[i])
                    b.append(values[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    keyed = bits.mapInArrow(keys, "bits long, key long")
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    crowded = counts.select(F.col("key").alias("_key"), F.ceil(F.col("n") / BLOCK).cast("int").alias("_blocks")).checkpoint()
    if crowded.count() <= MOST_BROADCAST:  # else the join shuffles, and adaptive execution splits its hot keys
        crowded = F.broadcast(crowded)
    blocks = F.coalesce("_blocks", F.lit(1))
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    # A key with several blocks compares each block with itself and every other.
    meetings = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(own, k).alias("i"), F.greatest(own, k).alias("j")))
    placed = keyed.join(crowded, F.col("key") == F.col("_key"), "left").select("bits", "key", F.inline(meetings))
    groups = placed.repartition("key", "i", "j").groupBy("key", "i", "j").agg(F.sort_array(F.collect_list("bits")).alias("members"))
    return groups.where(F.size("members") > 1).select("members").distinct().mapInArrow(compare, "a long, b long")


def _components(documents: DataFrame, shingle: int, most_bits: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fingerprints of all rows, the component (`root`) of each distinct one, and the
    first row of each component: the smallest doc_id, then text hash, null ids last."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    marked = fingerprints(documents, shingle).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min(row).alias("first")).checkpoint()
    links = components_of_edges(near_links(distinct.select("bits"), most_bits))
    rooted = distinct.join(links, F.col("bits") == F.col("node"), "left")
    rooted = rooted.select("bits", "first", F.coalesce("component", "bits").alias("root")).checkpoint()
    return marked, rooted.select("bits", "root"), rooted.groupBy("root").agg(F.min("first").alias("first")).checkpoint()


def near_duplicates(documents: DataFrame, shingle: int, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, bits, component_id) for every row of `documents`.

    Documents whose fingerprints differ in at most `most_bits` bits are linked; component_id
    is the smallest doc_id reachable through links, the document itself included.  Texts
    without words share fingerprint 0.  Rows with a null doc_id are linked like any other and
    never give a component its id unless it has no other; an empty table gives no rows.
    """
    marked, rooted, first = _components(documents, shingle, most_bits)
    # Both sides of each join are written out before it, so a large component or a fingerprint
    # with very many documents can be split over several tasks.
    components = rooted.join(first, "root").select("bits", F.col("first.doc_id").alias("component_id")).checkpoint()
    return marked.join(components, "bits").select("doc_id", "bits", "component_id")


def keep_one(documents: DataFrame, shingle: int, most_bits: int = MOST_BITS) -> DataFrame:
    """One row of each group of near duplicates in `documents`, with all its columns: the one
    with the smallest doc_id.  Different texts stay each even if they share a doc_id or have
    none; equal rows count once."""
    first = _components(documents, shingle, most_bits)[2]
    stays = first.select(F.col("first.doc_id").alias("_stays"), F.col("first.text_hash").alias("_stays_hash"))
    hashed = free_name(documents, "_text_hash")
    rows = documents.withColumn(hashed, F.xxhash64("text"))
    same = rows["doc_id"].eqNullSafe(stays["_stays"]) & (rows[hashed] == stays["_stays_hash"])
    return rows.join(stays, same, "left_semi").dropDuplicates(["doc_id", hashed]).drop(hashed)
