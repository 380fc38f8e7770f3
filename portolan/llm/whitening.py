"""Whitening of embeddings: principal components scaled to unit variance.

Sums and centred products are added up where the vectors lie, so only a matrix as wide as
one vector reaches the driver.  There its leading eigenvalues are found by bisection on
Sturm counts of the tridiagonal form, and their vectors by inverse iteration, with those of
close eigenvalues kept at right angles.  The projection is then broadcast to all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 40  # larger entries are cut to this, so that sums fit whole numbers
NO_VARIANCE = 1e-11  # share of the total variance below which a component can't be scaled
CLOSE = 1e-3  # gap between eigenvalues, as a share of the largest


def whole_vectors(embeddings: DataFrame, scale: int, shift: int) -> DataFrame:
    """(vec_id, values): floor(scale * x) + shift of each component, as long.

    Vectors that are null, empty or hold null or non-finite entries are left out; repeated rows stay.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    whole = lambda v: F.greatest(F.least(F.floor(v.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST))
    kept = embeddings.where(x.isNotNull() & finite & (F.size(x) > 0))
    return kept.select("vec_id", F.transform(x, lambda v: (whole(v) + shift).cast("long")).alias("values"))


def matrix_of(column: pa.Array, size: int, fill: int) -> np.ndarray:
    """Rows of a list column as int64; shorter ones end in `fill`."""
    flat, lengths = column.flatten().to_numpy(), np.asarray(column.value_lengths())
    if (lengths == size).all():
        return flat.reshape(len(column), size)
    out = np.full((len(column), size), fill)
    out[np.arange(size) < lengths[:, None]] = flat
    return out


@dataclass
class Whitening:
    """What the fit found: `components` holds one unit vector per column, by falling `variances`."""

    n: int
    sums: list[int]
    fill: int
    total_variance: float
    variances: np.ndarray
    components: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean, without losing digits to a large mean."""
        whole = np.array([s // self.n for s in self.sums])
        return (x - whole) - np.array([float(Fraction(s % self.n, self.n)) for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def column_sums(vectors: DataFrame, fill: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each component."""
    size = vectors.agg(F.max(F.size("values"))).first()[0] or 0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = matrix_of(batch.column(0), size, fill).sum(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(size)), pa.array(np.full(size, batch.num_rows)), pa.array(sums)], ["at", "n", "total"]
            )

    parts = vectors.select("values").mapInArrow(add, "at long, n long, total long")
    rows = parts.groupBy("at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found = sorted((r["at"], r["n"], int(r["total"])) for r in rows.collect())
    return (found[0][1] if found else 0), [total for _, _, total in found]


def covariance(vectors: DataFrame, size: int, fill: int, width: int, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The covariance of `centred(x)`, which has `width` columns, over all vectors.

    Each task adds up its own products; their rows are then added in parallel.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            z = centred(matrix_of(batch.column(0), size, fill))
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array([r.tobytes() for r in total])], ["at", "row"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[at] = total.get(at, 0) + np.frombuffer(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([r.tobytes() for r in total.values()], pa.binary())], ["at", "row"]
        )

    parts = vectors.select("values").mapInArrow(products, "at long, row binary")
    rows = parts.repartition("at").mapInArrow(add, "at long, row binary").collect()
    return np.array([np.frombuffer(r["row"]) for r in sorted(rows, key=lambda r: r["at"])]) / n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(diagonal, off-diagonal, reflectors) of a symmetric matrix, by Householder reflections.
    Reflector k acts on the coordinates after k."""
    a, reflectors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        rest -= np.outer(v, w) + np.outer(w, v)
        reflectors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def values_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The Sturm count: how many eigenvalues lie below each point of `at`."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - at
    count = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        with np.errstate(over="ignore"):  # an infinite pivot counts as one with its sign
            pivot = d - at - e * e / pivot
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, falling, each bisected down to neighbouring doubles."""
    edge = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(k, (diagonal - edge).min()), np.full(k, (diagonal + edge).max())
    high += np.abs(high) * 1e-15 + np.finfo(float).tiny
    wanted = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high) | (high - low < 1e-18 * np.abs(diagonal).max())).all():
            return middle
        above = values_below(diagonal, off, middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves (T - shift) x = right for every column, with row exchanges."""
    size, least = len(diagonal), np.finfo(float).eps * max(np.abs(diagonal).max(), 1e-300)
    x = right.copy()
    # The row being worked on has entries at its own column and the next one; a row
    # exchange brings in a third.
    first, second = diagonal[0] - shifts, np.full(len(shifts), off[0] if size > 1 else 0.0)
    rows = []
    for i in range(1, size):
        next_first = np.full(len(shifts), off[i - 1])
        next_second = diagonal[i] - shifts
        next_third = np.full(len(shifts), off[i] if i < size - 1 else 0.0)
        swap = np.abs(next_first) > np.abs(first)
        pivot = np.where(swap, next_first, first)
        pivot = np.where(np.abs(pivot) < least, least, pivot)
        upper, upper2 = np.where(swap, next_second, second), np.where(swap, next_third, 0.0)
        x[i - 1], x[i] = np.where(swap, x[i], x[i - 1]), np.where(swap, x[i - 1], x[i])
        factor = np.where(swap, first, next_first) / pivot
        rows.append((pivot, upper, upper2))
        x[i] -= factor * x[i - 1]
        first = np.where(swap, second, next_second) - factor * upper
        second = np.where(swap, 0.0, next_third) - factor * upper2
    x[-1] /= np.where(np.abs(first) < least, least, first)
    for i in range(size - 2, -1, -1):
        pivot, upper, upper2 = rows[i]
        x[i] = (x[i] - upper * x[i + 1] - (upper2 * x[i + 2] if i < size - 2 else 0)) / pivot
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    k = min(k, len(matrix))
    diagonal, off, reflectors = tridiagonal(matrix)
    values = leading_values(diagonal, off, k)
    vectors = np.random.default_rng(0).uniform(0.5, 1.0, (len(matrix), k))
    reach = CLOSE * np.abs(values).max()
    for _ in range(5):
        vectors = solve_shifted(diagonal, off, values, vectors)
        vectors /= np.abs(vectors).max(0)
        begin = 0
        for j in range(k):
            if j and values[j - 1] - values[j] > reach:
                begin = j
            for _ in range(2):
                vectors[:, j] -= vectors[:, begin:j] @ (vectors[:, begin:j].T @ vectors[:, j])
                vectors[:, j] /= np.linalg.norm(vectors[:, j])
    for at in range(len(reflectors) - 1, -1, -1):
        v = reflectors[at]
        vectors[at + 1 :] -= 2 * np.outer(v, v @ vectors[at + 1 :])
    return values, vectors


def fit(vectors: DataFrame, most: int, fill: int = 0) -> Whitening | None:
    """Up to `most` components over all `vectors` (vec_id, values); None if there are no vectors.

    Shorter vectors count as ending in `fill`.  Components without variance are left out.
    """
    n, sums = column_sums(vectors, fill)
    if not n:
        return None
    size = len(sums)
    model = Whitening(n, sums, fill, 0.0, np.zeros(0), np.zeros((size, 0)))
    spread = covariance(vectors, size, fill, size, model.centred, n)
    model.total_variance = float(np.trace(spread))
    if model.total_variance > 0:
        values, components = leading_components(spread, most)
        some = values > NO_VARIANCE * model.total_variance
        model.variances, model.components = values[some], components[:, some]
    return model


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    width = len(model.variances)
    if not width:
        return 0.0
    spread = covariance(vectors, len(model.sums), model.fill, width, model.whitened, model.n)
    return float(np.abs(spread - np.eye(width)).max())


def squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum over components of (n * x - sum)^2; null where it exceeds a long."""
    rough = ((n * x.astype(float) - sums.astype(float)) ** 2).sum(1)
    fits = rough < 2.0**63 * (1 - 1e-6)
    exact = ((n * x - sums) ** 2).sum(1)  # wraps only where the result is left out
    return pa.array(exact, pa.int64(), mask=~fits)


def apply(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) for every vector: its squared distance from the mean, times
    n squared, and its coordinates along the components in units of their standard deviation."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        sums = np.array([s % 2**64 for s in model.sums], np.uint64).view(np.int64)
        for batch in batches:
            x = matrix_of(batch.column(1), len(sums), model.fill)
            begins = np.arange(len(x) + 1, dtype=np.int32) * len(model.variances)
            rows = pa.ListArray.from_arrays(pa.array(begins), pa.array(model.whitened(x).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), squared_deviations(x, model.n, sums), rows],
                ["vec_id", "deviation", "whitened"],
            )

    return vectors.select("vec_id", "values").mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
