"""Toxicity scores learned from confirmed toxic texts and unlabelled text only.

A toxic label is reliable, its absence is not: unlabelled text holds toxic texts
too.  The classifier therefore minimises the non-negative risk estimate of
positive-unlabelled learning (Kiryo et al., 2017): the risk of taking unlabelled
text as clean, less the share of it that the class prior ascribes to toxic text,
and never below zero.  It is a sparse linear model over the distinct words of a
text and their beginnings, so inflected and made-up forms count as their stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.chunks import _FOLD, slices, text_bytes
from portolan.llm.rows import bounded_sample

FEATURE_BITS = 20
STEM_BYTES = (4, 5, 6)
MOST_TOXIC = 3_000
MOST_UNLABELLED = 9_000
MOST_CHARACTERS = 25_000_000  # of each of the two samples
LEAST_TEXTS = 5
CHANCE_FINDS = 0.01  # features expected to pass the test by chance
NO_EVIDENCE = -3.0  # score before the logistic function where nothing is known of toxic texts

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_features(word: bytes) -> set[int]:
    """Feature numbers of a lower-case word: one for itself, one for each beginning."""
    mask = (1 << FEATURE_BITS) - 1
    return {crc32(word, 1) & mask, *(crc32(word[:n]) & mask for n in STEM_BYTES if len(word) >= n)}


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """(text numbers, word numbers, words): each word once for each text it occurs in.
    Words are runs of letters and non-ASCII characters, ASCII letters lower-cased."""
    data, begins = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), []
    data = _FOLD[data]
    letter = _LETTER[data]
    turn = np.ones(len(data), bool)
    turn[1:] = letter[1:] != letter[:-1]
    turn[begins[:-1][begins[1:] > begins[:-1]]] = True
    starts = np.flatnonzero(turn)
    ends = np.append(starts, len(data)).astype(np.int32)
    runs = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    coded = runs.dictionary_encode()
    words = coded.dictionary.to_pylist()
    is_word = letter[starts]
    text = np.searchsorted(begins, starts[is_word], "right") - 1
    pairs = np.unique(text * len(words) + coded.indices.to_numpy()[is_word])
    return pairs // len(words), pairs % len(words), words


def _features_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column(1)):
            text, word, words = distinct_words(texts)
            of_word = {w: np.array(sorted(word_features(words[w])), np.uint32) for w in np.unique(word)}
            bounds = np.searchsorted(text, np.arange(len(texts) + 1))
            rows = [
                b"".join(of_word[w].tobytes() for w in word[a:b]) for a, b in zip(bounds, bounds[1:])
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(texts)), pa.array(rows, pa.binary())], ["toxic", "features"]
            )


def telling_features(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> np.ndarray:
    """Features of at least LEAST_TEXTS different toxic texts that are far more frequent there
    than in unlabelled text, by more than chance explains.

    One found in toxic texts only is 1 / prior times as frequent; half of that is enough.
    Copies of one toxic text don't make its other words telling."""

    def texts_with(texts: list[np.ndarray]) -> np.ndarray:
        return np.bincount(np.concatenate([np.unique(f) for f in texts]), minlength=1 << FEATURE_BITS)

    different = [np.frombuffer(f, np.uint32) for f in {f.tobytes() for f in toxic}]
    in_toxic, in_others = texts_with(different), texts_with(unlabelled)
    share = texts_with(toxic) / len(toxic)
    far_more = share > 0.5 / prior * (in_others + 1) / len(unlabelled)
    tested = np.flatnonzero(in_toxic >= LEAST_TEXTS)
    # Chernoff's bound on the chance that so many of a feature's texts are toxic ones, were it
    # equally frequent in both.
    t, u = in_toxic[tested], in_others[tested]
    even = len(different) / (len(different) + len(unlabelled))
    part = t / (t + u)
    surprise = t * np.log(part / even) + u * np.log(np.maximum(1 - part, 1e-300) / (1 - even))
    return tested[far_more[tested] & (part > even) & (surprise > np.log(max(len(tested), 1) / CHANCE_FINDS))]


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 300,
        sparsity: float = 1e-5, step: float = 0.5) -> tuple[np.ndarray, float]:
    """(weights, bias) with the least non-negative risk, by proximal gradient steps.

    Texts are arrays of feature numbers; `prior` is the share of toxic texts among the
    unlabelled ones.  No weight is negative: harmless words excuse no others.
    """
    weights = np.zeros(1 << FEATURE_BITS)
    if not toxic or not unlabelled:
        return weights, NO_EVIDENCE
    kept = telling_features(toxic, unlabelled, prior)
    place = np.full(1 << FEATURE_BITS, -1, np.int32)
    place[kept] = np.arange(len(kept))
    texts = [f[f >= 0] for f in (place[f] for f in [*toxic, *unlabelled])]
    row = np.repeat(np.arange(len(texts)), [len(f) for f in texts])
    column = np.concatenate(texts)
    is_toxic = np.arange(len(texts)) < len(toxic)
    w, b = np.zeros(len(kept)), -2.0
    squares, b_square = np.full(len(kept), 1e-8), 1e-8
    for _ in range(rounds):
        score = b + np.bincount(row, w[column], len(texts))
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_clean = np.logaddexp(0, score)
        clean_risk = as_clean[~is_toxic].mean() - prior * as_clean[is_toxic].mean()
        slope = np.where(is_toxic, -prior * chance / len(toxic), chance / len(unlabelled))
        if clean_risk >= 0:
            slope[is_toxic] -= prior * (1 - chance[is_toxic]) / len(toxic)
        else:  # more text was taken as toxic than the prior allows: step back
            slope = -slope
        gradient = np.bincount(column, slope[row], len(kept))
        squares += gradient**2
        b_square += slope.sum() ** 2
        w = np.maximum(w - step / np.sqrt(squares) * (gradient + sparsity), 0)
        b -= step / np.sqrt(b_square) * slope.sum()
    weights[kept] = w
    return weights, float(b)


def learn(documents: DataFrame, labels: DataFrame, may_learn: Column,
          most_toxic: int = MOST_TOXIC, most_unlabelled: int = MOST_UNLABELLED) -> tuple[np.ndarray, float]:
    """Fit on bounded samples: `most_toxic` confirmed toxic texts and `most_unlabelled` of all texts.

    `may_learn` is a condition on doc_id that both must meet.  The class prior is the share
    of toxic rows among the labelled ones.  The unlabelled sample is drawn from all documents, known
    toxic ones included, so that this share holds for it.  Without toxic labels or documents
    every text gets the same low score; repeated labels count once.
    """
    allowed = labels.where(may_learn & F.col("toxic").isNotNull())
    share = allowed.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    known, texts = documents.where(may_learn), []
    for toxic, ids, most in ((1, allowed.where("toxic = 1"), most_toxic), (0, known, most_unlabelled)):
        chosen = ids.select("doc_id").distinct().withColumn("toxic", F.lit(toxic))
        texts.append(bounded_sample(known, chosen, most, MOST_CHARACTERS).select("toxic", "text"))
    rows = texts[0].unionByName(texts[1]).mapInArrow(_features_of_texts, "toxic int, features binary").collect()
    toxic, unlabelled = ([np.frombuffer(r.features, np.uint32) for r in rows if r.toxic == t] for t in (1, 0))
    return fit(toxic, unlabelled, min(max(share, 1e-3), 0.9))


def score_documents(documents: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """(doc_id, score) for every row, from 0 to 1; higher is likelier toxic.

    Null and empty texts hold no evidence and get the lowest score.
    """
    model = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known = model.value, {}
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                text, word, words = distinct_words(texts)
                evidence = np.zeros(len(words))
                for w in np.unique(word).tolist():
                    spelled = words[w]
                    if spelled not in known:
                        known[spelled] = float(sum(weights[f] for f in word_features(spelled)))
                    evidence[w] = known[spelled]
                if len(known) > 500_000:
                    known.clear()
                total = bias + np.bincount(text, evidence[word], len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                    ["doc_id", "score"],
                )

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
