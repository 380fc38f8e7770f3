"""Languages of texts that may mix several, by expectation-maximisation.

Each language is a distribution over short byte sequences.  A text is a mixture of
them: expectation-maximisation finds the proportions that make its n-grams most
likely.  A language joins a text's set only if it raises the log-likelihood by more
than a penalty that grows with the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.chunks import slices, text_bytes
from portolan.llm.rows import sample_ids

GRAM_BITS = 12
MOST_TEXTS = 4_000
PENALTY = 12.0
STEPS = 12
BATCH_TEXTS = 256

# ASCII that is no letter counts as a blank; capitals count as small letters.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def gram_counts(texts: pa.Array) -> np.ndarray:
    """(texts, 2 ** GRAM_BITS) counts of hashed three-byte sequences of folded text."""
    data, begins = text_bytes(texts)
    size = 1 << GRAM_BITS
    if len(data) < 3:
        return np.zeros((len(texts), size), np.float32)
    data = _FOLD[data]
    # Capitals of Latin-1, as UTF-8 writes them.
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[capital] += 0x20
    wide = data.astype(np.uint32)
    grams = (wide[:-2] * 961 + wide[1:-1] * 31 + wide[2:]) * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    whole = (text[:-2] == text[2:]) & ~((data[:-2] == 32) & (data[1:-1] == 32))
    return np.bincount(text[:-2][whole] * size + grams[whole], minlength=len(texts) * size).reshape(-1, size).astype(np.float32)


def mixture(counts: np.ndarray, chances: np.ndarray, allowed: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """(proportions, log-likelihoods) of each text over its allowed languages."""
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(steps):
        share = share * ((counts / (share @ chances)) @ chances.T) / total
        share = np.maximum(share, 1e-9) * allowed
        share /= share.sum(1, keepdims=True)
    return share, (counts * np.log(share @ chances)).sum(1)


def infer(counts: np.ndarray, chances: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Language proportions of each text, zero outside its selected set.

    Sets grow by the language with the next largest proportion in the mixture of all,
    starting from the likeliest single language, as long as some text gains from it.
    """
    rows, languages = np.arange(len(counts)), len(chances)
    cost = penalty * np.log(np.maximum(counts.sum(1), 2))
    alone = counts @ np.log(chances).T
    allowed = np.zeros_like(alone, dtype=np.float32)
    allowed[rows, alone.argmax(1)] = 1
    allowed_first = allowed.copy()
    # Texts too short for an n-gram may be in any language.
    allowed_first[counts.sum(1) == 0] = 1 / languages
    best, score = allowed_first, alone.max(1) - cost
    if languages == 1:
        return best
    order = mixture(counts, chances, np.ones_like(allowed))[0]
    for size in range(2, languages + 1):
        allowed[rows, np.where(allowed > 0, -1, order).argmax(1)] = 1
        share, likelihood = mixture(counts, chances, allowed)
        gained = likelihood - size * cost > score
        if not gained.any():
            break
        best[gained], score[gained] = share[gained], (likelihood - size * cost)[gained]
    return best


def learn(documents: DataFrame, may_learn: Column, most_texts: int = MOST_TEXTS) -> tuple[list[str], np.ndarray]:
    """(languages, n-gram chances) from at most about `most_texts` labelled documents per
    language that meet `may_learn`, a condition on doc_id."""
    labelled = documents.where(may_learn & F.col("lang").isNotNull())
    names = [r["lang"] for r in labelled.select("lang").distinct().orderBy("lang").collect()]
    if not names:
        return [], np.zeros((0, 1 << GRAM_BITS), np.float32)
    chosen = None
    for name in names:
        ids = sample_ids(labelled.where(F.col("lang") == name).select("doc_id"), most_texts)
        chosen = ids if chosen is None else chosen.unionByName(ids)
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for at, part in slices(batch.column(1), 500_000):
                lang = np.array(batch.column(0).slice(at, len(part)).to_pylist())
                grams = gram_counts(part)
                for name in np.unique(lang).tolist():
                    sums[name] = sums.get(name, 0) + grams[lang == name].sum(0)
        for name, total in sums.items():
            gram = np.flatnonzero(total)
            columns = [pa.array([name] * len(gram)), pa.array(gram.astype(np.int32)), pa.array(total[gram].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    grams = texts.select("lang", "text").mapInArrow(count, "lang string, gram int, n long")
    chances = np.full((len(names), 1 << GRAM_BITS), 0.5)
    for row in grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect():
        chances[names.index(row["lang"]), row["gram"]] += row["n"]
    return names, (chances / chances.sum(1, keepdims=True)).astype(np.float32)


def identified(text: Column, languages: list[str], chances: np.ndarray) -> Column:
    """A struct of lang_pred, the language with the largest share of a text, and score, that
    share.  Null texts, texts without a letter and all texts of a model without languages
    get `und` and 0."""
    result = "struct<lang_pred:string,score:double>"
    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not languages:
        return unknown

    @F.arrow_udf(result)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            shares = [np.zeros((0, len(languages)))]
            for _, texts in slices(batch, 1_000_000):
                for first in range(0, len(texts), BATCH_TEXTS):
                    shares.append(infer(gram_counts(texts.slice(first, BATCH_TEXTS)), chances))
            share = np.concatenate(shares)
            names = pa.array([languages[i] for i in share.argmax(1)], pa.string())
            yield pa.StructArray.from_arrays([names, pa.array(share.max(1).astype(float))], ["lang_pred", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def identify(documents: DataFrame, languages: list[str], chances: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, as `identified` defines them."""
    rows = documents.select("doc_id", identified(F.col("text"), languages, chances).alias("_found"))
    return rows.select("doc_id", "_found.lang_pred", "_found.score")
