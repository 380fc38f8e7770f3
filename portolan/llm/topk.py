"""Exact top-k search by inner product, with candidates in buckets of similar length.

Candidates are sorted by length over all partitions, longest first, and each batch of
them is a bucket.  A query's k-th best score so far, divided by its own length and that
of the bucket's longest vector, is the cosine a candidate there must reach.  Above one,
the bucket holds nothing.  A high threshold bounds single coordinates of a candidate,
which rules most of them out; under a low one only short candidates are skipped.  What
remains is verified with exact products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.session import new_run_dir

QUERY_BLOCK = 4096
SEEDS = 2048
BUCKET = 2048
MOST = (1 << 63) - 1  # greater scores count as this one
STEEP = 0.7  # local cosine from which coordinates prune more than lengths
FOCUS = 4
RESULT = "query_id long, rank int, vec_id long, score long"
EXACT = float(1 << 53)  # smaller whole numbers are exact in double arithmetic
LARGEST = 1e150  # larger components are cut to this, so that lengths stay finite


def scaled_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """(vec_id, values, norm) with values floor(scale * x), for vectors without null or
    non-finite components.  Rows that share a vec_id count once, with the smallest vector;
    null ids are left out."""
    x = F.col("embedding")

    def whole(v: F.Column) -> F.Column:
        cut = F.greatest(F.least(v.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))
        return F.when(F.abs(cut) < EXACT, F.floor(cut).cast("double")).otherwise(cut)  # doubles beyond are whole

    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    values = F.transform(x, whole)
    vectors = embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select("vec_id", values.alias("values"))
    vectors = vectors.groupBy("vec_id").agg(F.min("values").alias("values"))
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, v: total + v * v))
    return vectors.withColumn("norm", norm)


def _matrix(vectors: list, size: int) -> np.ndarray:
    """Rows padded with zeros, or cut where every query has only zeros, to `size`."""
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v[:size]
    return out


def candidates_of(query: np.ndarray, cosine: float, directions: np.ndarray) -> np.ndarray:
    """Positions of unit vectors whose FOCUS coordinates allow `cosine` to a unit query."""
    left, reach = np.arange(len(directions)), np.arccos(max(cosine, -1.0))
    for f in np.argsort(-np.abs(query))[:FOCUS]:
        # On the unit sphere the two angles to an axis differ by no more than the angle between.
        angle = np.arccos(np.clip(query[f], -1, 1))
        low, high = np.cos(min(np.pi, angle + reach)) - 1e-9, np.cos(max(0.0, angle - reach)) + 1e-9
        own = directions[left, f]
        left = left[(own >= low) & (own <= high)]
    return left


class TopK:
    """The best k candidates of each query so far, ties to the smaller id.

    Products of long vectors are rounded: those that may reach the floor are then worked out
    again in whole numbers of any size.
    """

    def __init__(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.queries, self.floor, self.k = ids, queries, floor.copy(), k
        self.lengths = np.maximum(np.linalg.norm(queries, axis=1), 1e-300)
        self.found: list[list[tuple[float, int]]] = [[] for _ in ids]

    def add_bucket(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        # By how much a product may be off; nothing where all its terms add up exactly.
        reach = self.lengths * lengths[0]
        self.slack = np.where(reach < EXACT, 0.0, reach * 1e-15 * (8 + vectors.shape[1]))
        # Without a positive floor, as for a query of zeros, nothing can be ruled out.
        cosine, bounded = np.zeros(len(self.floor)), self.floor > 0
        cosine[bounded] = self.floor[bounded] / (self.lengths[bounded] * max(lengths[0], 1e-300)) * (1 - 1e-12)
        live = np.flatnonzero(cosine <= 1)
        steep = live[cosine[live] >= STEEP]
        flat = live[cosine[live] < STEEP]
        if len(steep):
            directions = vectors / np.maximum(lengths, 1e-300)[:, None]
            for q in steep:
                near = candidates_of(self.queries[q] / self.lengths[q], cosine[q], directions)
                self._keep(q, ids[near], vectors[near] @ self.queries[q], vectors[near])
        if len(flat):
            # Lengths fall along the bucket: beyond this point none can reach any floor.
            least = np.min(self.floor[flat] / self.lengths[flat]) * (1 - 1e-12)
            stop = int(np.searchsorted(-lengths, -least, "right")) if least > 0 else len(lengths)
            products = self.queries[flat] @ vectors[:stop].T
            for row in np.flatnonzero((products >= (self.floor - self.slack)[flat, None]).any(1)):
                self._keep(flat[row], ids[:stop], products[row], vectors)

    def _keep(self, q: int, ids: np.ndarray, products: np.ndarray, vectors: np.ndarray) -> None:
        slack, products = self.slack[q], np.clip(products, -float(MOST), float(MOST))
        good = np.flatnonzero((products >= self.floor[q] - slack) & (ids != self.ids[q]))
        if len(good) > self.k:
            kth = np.partition(products[good], len(good) - self.k)[len(good) - self.k]
            good = good[products[good] >= kth - 2 * slack]
        scores = (-products[good]).tolist()
        if slack:
            own = [int(v) for v in self.queries[q]]
            exact = [sum(a * int(b) for a, b in zip(own, vectors[i])) for i in good]
            scores = [-max(min(s, MOST), -MOST) for s in exact]
        merged = self.found[q] + list(zip(scores, ids[good].tolist()))
        self.found[q] = sorted(merged)[: self.k]
        if len(self.found[q]) == self.k:
            self.floor[q] = max(self.floor[q], -self.found[q][-1][0])


def search(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of `vectors` (vec_id, values, norm) with the
    highest inner product with each row that meets `is_query`, the query itself left out.

    Ties go to the smaller vec_id; a query has fewer rows if there are fewer candidates.
    Shorter vectors count as ending in zeros, and scores beyond a long as the greatest one.
    Queries are taken in blocks of about QUERY_BLOCK, each against all candidates, and the result
    of a block is written out before the next, so neither the plan nor memory grows with their number.
    """
    vectors = vectors.repartitionByRange(F.desc("norm")).sortWithinPartitions(F.desc("norm")).checkpoint()
    queries = vectors.where(is_query)
    blocks = -(-queries.count() // QUERY_BLOCK)
    seeds = vectors.orderBy(F.desc("norm"), "vec_id").limit(SEEDS).collect()
    results = new_run_dir(vectors.sparkSession, "nearest-vectors")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").collect()
        if rows:
            found = _search_block(vectors, rows, seeds, k).withColumn("rank", F.row_number().over(best))
            found.where(F.col("rank") <= k).write.mode("append").parquet(results)
    if not blocks:
        return vectors.sparkSession.createDataFrame([], RESULT)
    return vectors.sparkSession.read.schema(RESULT).parquet(results)


def _search_block(vectors: DataFrame, rows: list, seeds: list, k: int) -> DataFrame:
    size = max(len(r["values"]) for r in rows)
    ids, queries = np.array([r["vec_id"] for r in rows]), _matrix([r["values"] for r in rows], size)
    # The longest vectors give every query a first floor for its k-th score.
    start = TopK(ids, queries, np.full(len(rows), -np.inf), k)
    start.add_bucket(np.array([s["vec_id"] for s in seeds]), _matrix([s["values"] for s in seeds], size))
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries, start.floor))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = TopK(*shared.value, k)
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                part = batch.slice(at, BUCKET)
                best.add_bucket(part.column(0).to_numpy(), _matrix(part.column(1).to_pylist(), best.queries.shape[1]))
        rows = [(int(q), i, int(-s)) for q, found in zip(best.ids, best.found) for s, i in found]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return vectors.select("vec_id", "values").mapInArrow(scan, "query_id long, vec_id long, score long")
