"""The classifier over word and n-gram vectors, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from portolan.llm import subwords
from portolan.llm.rows import bounded_sample


def feature_count(text):
    """Words, pairs of neighbours, and runs of 3 or 4 characters with blanks at their ends only."""
    words, padded = text.split(), f" {text} "
    runs = sum(not any(c.isspace() for c in padded[i + 1 : i + n - 1]) for n in (3, 4) for i in range(len(padded) - n + 1))
    return runs + len(words) + max(len(words) - 1, 0)


def test_features_belong_to_their_text_alone():
    texts = ["one two", "", None, "x", "  a  bb ", "日本 語　z", "one two", "it it it", "no no no", "é" * 9]
    owner, number = subwords.features(pa.array(texts))
    of = [sorted(number[owner == i].tolist()) for i in range(len(texts))]
    assert [len(f) for f in of] == [feature_count(t or "") for t in texts]
    assert of[0] == of[6] and of[0] == sorted(subwords.features(pa.array(["one two"]))[1].tolist())
    assert len(set(of[7]) & set(of[8])) == 1  # a word that follows itself


def test_quality_is_learned_from_some_texts_and_found_in_others(spark):
    rng = random.Random(6)
    syllables = ["lo", "mi", "tu", "ra", "be", "sk", "on", "do"]

    def text(good):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        kind = rng.randrange(3)
        if not good:
            words = [[w + "***", w.upper() + "!!", w + " " + w + " " + w][kind] for w in words]
        return " ".join(words)

    rows = [(i, text(i % 5 > 0), i) for i in range(900)]
    odd = [(1000, None, 0), (1001, "", 0), (1002, " \n", 0), (1003, "lomi " * 50_000, 0)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, label int").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(900)] + [(5, None), (None, 1), (1, 1)], "doc_id long, quality int")
    model = subwords.learn(documents, labels, "quality", F.col("doc_id") < 600)
    got = {r.doc_id: r.score for r in subwords.score_documents(documents, *model).collect()}
    assert len(got) == 904 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.7) == (i % 5 > 0) for i in range(600, 900)]) > 0.97
    assert got[1000] == got[1001] == got[1002]


def test_nothing_to_learn(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    for known, least, most in ((labels, 0.99, 1), (labels.limit(0), 0.5, 0.5)):
        model = subwords.learn(documents, known, "quality", F.lit(True))
        assert all(least <= r.score <= most for r in subwords.score_documents(documents, *model).collect())
    assert subwords.score_documents(documents.limit(0), *model).count() == 0


def test_sample_is_bounded_by_rows_and_characters(spark):
    documents = spark.createDataFrame([(i, "x" * 10) for i in range(50)] + [(50, "x" * 10_000), (None, "y")], "doc_id long, text string")
    chosen = documents.select("doc_id", F.lit(1).alias("label"))
    assert bounded_sample(documents, chosen, 100, 100_000).count() == 51
    assert bounded_sample(documents, chosen, 20, 100_000).count() == 20
    assert bounded_sample(documents, chosen, 100, 250).count() == 25
