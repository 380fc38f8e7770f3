"""A text classifier over learned vectors of words, word pairs and character n-grams.

Every feature is hashed to one of a fixed number of vectors.  A document is the average of the
vectors of its features, and a softmax layer turns that into the chance of each class.
Both layers are trained together by stochastic gradient descent, one text at a time.
Words are runs of characters between white space, case kept; n-grams may include the
blank before or after a word.  A word that follows itself is one pair, whatever the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.chunks import slices
from portolan.llm.rows import bounded_sample

BITS = 17
NGRAMS = (3, 4)
DIMENSIONS = 8
MOST_TEXTS = 4_000
MOST_CHARACTERS = 12_000_000
SLICE_BYTES = 1_000_000  # of texts at once; their features take about a hundred times as much
PASSES = 3
RATE = 0.5

_BLANKS = np.zeros(0x3002, bool)
_BLANKS[[*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def _number(hashes: np.ndarray, kind: int) -> np.ndarray:
    """Vector numbers of 64-bit hashes; `kind` keeps words, pairs and n-grams apart."""
    mixed = (hashes ^ np.uint64(kind)) * _FACTOR
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * _FACTOR) >> np.uint64(64 - BITS)).astype(np.int32)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text numbers, vector numbers) of all features of all texts, repeats included."""
    words = texts.cast(pa.string()).fill_null("").to_pylist()
    letters = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le"), np.uint32)
    # The blank before a text counts as its own; the last one ends the last text.
    owner = np.append(np.repeat(np.arange(len(words)), [len(t) + 1 for t in words]), len(words) - 1)
    blank = _BLANKS[np.minimum(letters, 0x3001)]
    code = np.where(blank, 32, letters).astype(np.uint64)
    places, numbers = [], []
    rolled = code
    for n in range(2, max(NGRAMS) + 1):
        rolled = rolled[:-1] * _FACTOR + code[n - 1 :]
        if n in NGRAMS:
            # No blank but at either end, so an n-gram never spans two words or texts.
            inner = np.zeros(len(rolled), bool)
            for i in range(1, n - 1):
                inner |= blank[i : i + len(rolled)]
            at = np.flatnonzero(~inner)
            places.append(at)
            numbers.append(_number(rolled[at], n))
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    first, last = edge[::2], edge[1::2]  # the first and last characters are line breaks
    # A word's hash is the sum of its characters' products with powers of an odd number,
    # divided by the power at its first character.
    powers = np.cumprod(np.full(len(code), _FACTOR))
    upto = np.append(np.uint64(0), np.cumsum(code * powers))
    lengths, begin_power = last - first, np.cumprod(np.full(len(code), _INVERSE))
    word = (upto[last] - upto[first]) * begin_power[first] + lengths.astype(np.uint64)
    places.append(first)
    numbers.append(_number(word, 1))
    together = owner[first[:-1]] == owner[first[1:]]
    places.append(first[:-1][together])
    # A word that follows itself is the same pair whatever the word.
    pair = np.where(word[:-1] == word[1:], np.uint64(0), word[:-1] * _FACTOR + word[1:])
    numbers.append(_number(pair[together], 2))
    return owner[np.concatenate(places)], np.concatenate(numbers)


def _counted_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, vectors, counts): the different features of each text and how often each occurs."""
    for batch in batches:
        for at, texts in slices(batch.column(1), SLICE_BYTES):
            text, number = features(texts)
            pairs, counts = np.unique(text * (1 << BITS) + number, return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) << BITS)
            number, counts = (pairs & ((1 << BITS) - 1)).astype(np.uint32), counts.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(texts))]
                + [pa.array([x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()) for x in (number, counts)],
                ["label", "vectors", "counts"],
            )


def train(texts: list[tuple[int, np.ndarray, np.ndarray]], classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vectors, output weights, bias) from (class, vector numbers, counts) of each text."""
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, classes), np.float32), np.zeros(classes, np.float32)
    texts = [(label, number, (count / count.sum()).astype(np.float32)) for label, number, count in texts if len(number)]
    steps = PASSES * len(texts)
    for step, i in enumerate(np.concatenate([rng.permutation(len(texts)) for _ in range(PASSES)])):
        label, number, share = texts[i]
        rate = np.float32(RATE * (1 - step / steps))
        own = vectors[number]
        hidden = share @ own
        score = hidden @ output + bias
        chance = np.exp(score - score.max())
        chance /= chance.sum()
        chance[label] -= 1
        back = output @ chance
        output -= rate * np.outer(hidden, chance)
        bias -= rate * chance
        # All features of a text take the same step, so that long texts teach as much as short ones.
        vectors[number] = own - rate * (share / share.max())[:, None] * back
    return vectors, output, bias


def learn(documents: DataFrame, labels: DataFrame, label: str, may_learn: Column,
          most_texts: int = MOST_TEXTS, most_characters: int = MOST_CHARACTERS) -> tuple[np.ndarray, float]:
    """(evidence of each feature for label 1, bias), fitted on a bounded sample of labelled texts.

    `labels` holds doc_id and a column `label` of 0 and 1; both tables are read only where
    `may_learn`, a condition on doc_id, holds.  The sample keeps the proportion of the labels.
    Without texts of both labels nothing is learned, and all chances equal the share of label 1.
    """
    known = labels.where(may_learn & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    texts = bounded_sample(documents.where(may_learn), known, most_texts, most_characters)
    rows = texts.select("label", "text").mapInArrow(_counted_features, "label int, vectors binary, counts binary").collect()
    seen = [(r["label"], np.frombuffer(r["vectors"], np.uint32), np.frombuffer(r["counts"], np.uint32)) for r in rows]
    share = np.mean([r["label"] for r in rows]) if rows else 0.5
    if share in (0, 1) or not rows:
        return np.zeros(1 << BITS, np.float32), float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    vectors, output, bias = train(seen, 2)
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def score_documents(documents: DataFrame, evidence: np.ndarray, bias: float) -> DataFrame:
    """(doc_id, score) for every row: the chance of label 1.

    Null, empty and blank texts have no features; their score follows from the bias alone.
    """
    model = documents.sparkSession.sparkContext.broadcast(evidence)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1), SLICE_BYTES):
                text, number = features(texts)
                total = np.bincount(text, model.value[number], len(texts))
                mean = bias + total / np.maximum(np.bincount(text, minlength=len(texts)), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(1 / (1 + np.exp(-np.clip(mean, -30, 30))))],
                    ["doc_id", "score"],
                )

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
