"""Ranked word search over all documents, with Block-Max MaxScore.

Documents are indexed in segments: for each term the documents that hold it, in blocks that
keep short codes and the highest frequency and least length among them.  From these follows
the most that a block, or a whole list, can add to a score.  Once a query has its k
documents, the lists that together can't lift a document above the k-th score are no longer
read for themselves.  Documents found in the other lists are looked up there only if
the block that would hold them can still make a difference.  Each task keeps the best
documents of every query over its segments, and these are merged at last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.chunks import _FOLD, slices, text_bytes
from portolan.session import new_run_dir

BLOCK = 128
MOST_DOCUMENTS = 1 << 16  # of a segment, so that places within it take two bytes
QUERY_BLOCK = 5_000
INDEX = "segment long, term int, documents int, first binary, frequency binary, least binary, places binary, counts binary"

_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(text numbers, term numbers, terms) of all terms of all texts, in order.  Terms are runs of
    ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased."""
    data, begins = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], pa.binary())
    inside = _TERM[data]
    turn = np.ones(len(data), bool)
    turn[1:] = inside[1:] != inside[:-1]
    turn[begins[:-1][begins[1:] > begins[:-1]]] = True
    starts = np.flatnonzero(turn)
    ends = np.append(starts, len(data)).astype(np.int32)
    runs = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(_FOLD[data])])
    coded, is_term = runs.dictionary_encode(), inside[starts]
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, begins)))
    return owner[is_term], coded.indices.to_numpy()[is_term], coded.dictionary


def query_terms(queries: DataFrame) -> dict[object, list[bytes]]:
    """The different terms of each query id; rows that share an id are one query.  Null ids and
    queries without terms are left out."""
    found: dict[object, set[bytes]] = {}
    for row in queries.collect():
        _, term, terms = occurrences(pa.array([row["text"]], pa.string()))
        if row["item_id"] is not None and len(term):
            found.setdefault(row["item_id"], set()).update(terms[int(t)].as_py() for t in set(term))
    return {item: sorted(terms) for item, terms in sorted(found.items())}


def index_segments(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """Rows of INDEX: one per segment and term of `terms` that it holds, and one with term -1 that
    holds the ids and lengths of the segment's documents in `places` and `counts`.

    Documents without terms, and rows without a doc_id, are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(shared.value, pa.binary())
        segment = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, MOST_DOCUMENTS):
                part = batch.slice(at, MOST_DOCUMENTS)
                for begin, texts in slices(part.column(1)):
                    rows = _segment(part.column(0).slice(begin, len(texts)).to_numpy(), texts, wanted)
                    if rows:
                        columns = list(zip(*rows))
                        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
                        arrays = [pa.array(np.full(len(rows), segment)), *[pa.array(c, k) for c, k in zip(columns, kinds)]]
                        yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in INDEX.split(", ")])
                        segment += 1

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(encode, INDEX)


def _segment(ids: np.ndarray, texts: pa.Array, wanted: pa.Array) -> list[tuple]:
    owner, code, terms = occurrences(texts)
    lengths = np.bincount(owner, minlength=len(ids))
    some = np.flatnonzero(lengths)
    if not len(some):
        return []
    place = np.cumsum(lengths > 0) - 1
    ids, lengths = ids[some], lengths[some]
    rows = [(-1, len(ids), b"", b"", b"", ids.astype(np.int64).tobytes(), lengths.astype(np.int64).tobytes())]
    number = pc.index_in(terms, wanted).fill_null(-1).to_numpy()[code]
    known = number >= 0
    pairs, counts = np.unique(number[known].astype(np.int64) * len(ids) + place[owner[known]], return_counts=True)
    if not len(pairs):
        return rows
    term, doc = pairs // len(ids), pairs % len(ids)
    begins = np.flatnonzero(np.diff(term, prepend=-1))
    # Blocks start anew with every term.
    rank = np.arange(len(pairs)) - np.repeat(begins, np.diff(np.append(begins, len(pairs))))
    blocks = np.flatnonzero(rank % BLOCK == 0)
    first, most, least = doc[blocks], np.maximum.reduceat(counts, blocks), np.minimum.reduceat(lengths[doc], blocks)
    offset = (doc - np.repeat(first, np.diff(np.append(blocks, len(pairs))))).astype(np.uint16)
    of_term = np.searchsorted(blocks, np.append(begins, len(pairs)))
    for i, (a, b) in enumerate(zip(begins, np.append(begins[1:], len(pairs)))):
        own, count = slice(of_term[i], of_term[i + 1]), counts[a:b]
        narrow = np.uint8 if count.max() < 256 else np.uint32
        rows.append((
            int(term[a]), int(b - a), first[own].astype(np.uint16).tobytes(), most[own].astype(np.uint32).tobytes(),
            least[own].astype(np.int64).tobytes(), offset[a:b].tobytes(), count.astype(narrow).tobytes(),
        ))
    return rows


class Statistics:
    """Of the whole collection: documents, all their terms, and how many documents hold each term."""

    def __init__(self, documents: int, length: int, holders: dict[int, int]):
        self.documents, self.length = documents, length
        self.weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in holders.items()}

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Ten, and up to ninety for an average document and more for longer ones."""
        different, place = np.unique(lengths, return_inverse=True)
        return np.array([10 + 90 * n * self.documents // self.length for n in different.tolist()])[place]


def saturated(frequency: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * frequency.astype(np.int64) // (1000 * frequency.astype(np.int64) + 8 * damping)


class Postings:
    """One term's documents in a segment, decoded block by block on demand."""

    def __init__(self, row: tuple, weight: int, statistics: Statistics, damping: np.ndarray):
        _, _, size, first, most, least, places, counts = row
        self.weight, self.damping, self.size = weight, damping, size
        self.first = np.frombuffer(first, np.uint16).astype(np.int64)
        self.places, self.counts = np.frombuffer(places, np.uint16), np.frombuffer(counts, np.uint8 if len(counts) == size else np.uint32)
        bounds = saturated(np.frombuffer(most, np.uint32), statistics.damping(np.frombuffer(least, np.int64)))
        self.bounds = weight * bounds
        self.bound = int(self.bounds.max())
        self.decoded: tuple[np.ndarray, np.ndarray] | None = None

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        """(places, scores) of the whole list, kept for the segment's other queries."""
        if self.decoded is None:
            docs = self.places + np.repeat(self.first, BLOCK)[: self.size]
            self.decoded = docs, self.weight * saturated(self.counts, self.damping[docs])
        return self.decoded

    def look_up(self, docs: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The scores that the term adds to `docs` (rising), each of which can only be in its `block`."""
        if self.decoded is None:
            used = np.unique(block)
            at = (used[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            at = at[at < self.size]
            held, counts = self.first[at // BLOCK] + self.places[at], self.counts[at]
            found = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            return np.where(held[found] == docs, self.weight * saturated(counts[found], self.damping[docs]), 0)
        held, scores = self.decoded
        found = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        return np.where(held[found] == docs, scores[found], 0)


def search_segment(lists: list[Postings], size: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of all documents of a segment whose score is at least `floor`, and perhaps more."""
    lists = sorted(lists, key=lambda p: p.bound)
    upto = np.cumsum([0, *[p.bound for p in lists]])  # what the lists before one can add together
    essential = int(np.searchsorted(upto[1:], floor, "left"))  # together, the lists before stay below the floor
    total = np.zeros(size, np.int64)
    for postings in lists[essential:]:
        docs, scores = postings.all()
        total[docs] += scores
    found = np.flatnonzero((total > 0) & (total + upto[essential] >= floor))
    total = total[found]
    for i in range(essential - 1, -1, -1):
        if not len(found):
            break
        postings = lists[i]
        block = np.searchsorted(postings.first, found, "right") - 1
        most = np.where(block >= 0, postings.bounds[block], 0)
        left = total + most + upto[i] >= floor
        found, total, block, most = found[left], total[left], block[left], most[left]
        held = np.flatnonzero(most)
        if len(held):
            total[held] += postings.look_up(found[held], block[held])
    return found, total


def search(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest score above 0 for each row of
    `queries` (item_id, text); equal scores by doc_id.

    A null or blank query has no rows, and neither has any query of an empty table.  Repeated
    documents are ranked each for itself.  Queries are taken in blocks of QUERY_BLOCK.
    """
    spark, schema = documents.sparkSession, "item_id long, doc_id long, score long"
    items = query_terms(queries)
    names, results = list(items), new_run_dir(documents.sparkSession, "ranking")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    for at in range(0, len(names), QUERY_BLOCK):
        block = {name: items[name] for name in names[at : at + QUERY_BLOCK]}
        terms = sorted(set().union(*block.values()))
        number = {t: i for i, t in enumerate(terms)}
        index = f"{results}/index-{at}"
        index_segments(documents, terms).write.parquet(index)
        stored = spark.read.schema(INDEX).parquet(index)
        found = _search_block(stored, {name: [number[t] for t in own] for name, own in block.items()}, k, schema)
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ranked.write.mode("append").parquet(f"{results}/found")
    if not names:
        return spark.createDataFrame([], schema).selectExpr("item_id", "0 AS rank", "doc_id", "score")
    return spark.read.parquet(f"{results}/found").select("item_id", "rank", "doc_id", "score")


def _search_block(index: DataFrame, items: dict[object, list[int]], k: int, schema: str) -> DataFrame:
    holders = {r["term"]: r["n"] for r in index.groupBy("term").agg(F.sum("documents").alias("n")).collect()}
    # The lengths of a segment's documents lie in one binary value; they are added up where they lie.
    lengths = index.where("term = -1").select("counts").mapInArrow(_total_length, "length long")
    length = lengths.agg(F.sum("length")).first()[0] or 0
    statistics = Statistics(holders.pop(-1, 0), length, holders)
    shared = index.sparkSession.sparkContext.broadcast((items, statistics))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, statistics = shared.value
        heaps: dict[object, list[tuple[int, int]]] = {item: [] for item in items}
        for rows in _by_segment(batches):
            _, _, size, _, _, _, ids, lengths = rows[0]
            ids, damping = np.frombuffer(ids, np.int64), statistics.damping(np.frombuffer(lengths, np.int64))
            lists = {r[1]: Postings(r, statistics.weights[r[1]], statistics, damping) for r in rows[1:]}
            for item, terms in items.items():
                heap = heaps[item]
                own = [lists[t] for t in terms if t in lists]
                floor = -heap[-1][0] if len(heap) == k else 1
                if own:
                    docs, scores = search_segment(own, size, floor)
                    good = scores >= floor
                    docs, scores = docs[good], scores[good]
                    if len(docs) > k:
                        good = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                        docs, scores = docs[good], scores[good]
                    if len(docs):
                        heaps[item] = sorted(heap + list(zip((-scores).tolist(), ids[docs].tolist())))[:k]
        found = [(item, doc, -score) for item, heap in heaps.items() for score, doc in heap]
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    together = index.repartition("segment").sortWithinPartitions("segment", "term")
    return together.mapInArrow(scan, schema)


def _total_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(int(np.frombuffer(c, np.int64).sum()) for batch in batches for c in batch.column(0).to_pylist())
    yield pa.RecordBatch.from_arrays([pa.array([total])], ["length"])


def _by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of each segment together, the one with its documents first."""
    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if rows and row[0] != rows[0][0]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows
