"""Ranked word search against a plain scoring of every document.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from portolan.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def best(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    number, length = len(counted), sum(n for _, _, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 10 + 90 * n * number // length
            own = {t for t in terms(text) if t in c}
            weight = lambda t: math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own), i))
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return out


def rows(spark, docs, items, k=4):
    documents = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    found = ranking.search(documents, spark.createDataFrame(items, "item_id long, text string"), k).collect()
    got = {(r.item_id, r.rank): (r.doc_id, r.score) for r in found}
    assert len(got) == len(found)
    return got


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 4)  # many blocks and segments
    monkeypatch.setattr(ranking, "MOST_DOCUMENTS", 40)
    rng = random.Random(3)
    vocabulary = [f"w{int(rng.expovariate(0.05))}" for _ in range(300)] + ["Straße", "日本", "a", "A"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.choice([1, 5, 60])))) for i in range(500)]
    docs += [(500 + i, docs[0][1]) for i in range(9)]  # equal scores
    docs += [(600, None), (601, ""), (602, " -- "), (603, "w1 " * 70_000), (604, "W1")]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 20])))) for i in range(40)]
    items += [(90, docs[0][1]), (91, "nowhere found"), (92, None), (93, "!?")]
    assert rows(spark, docs, items) == best(docs, items, 4)
    monkeypatch.setattr(ranking, "QUERY_BLOCK", 7)
    assert rows(spark, docs, items) == best(docs, items, 4)


def test_odd_tables(spark):
    assert rows(spark, [], [(1, "one")]) == {}
    assert rows(spark, [(1, "one")], []) == {}
    assert rows(spark, [(1, None)], [(1, "one"), (None, "one")]) == {}
    # Repeated documents are ranked each for itself; items that share an id are one.
    assert set(rows(spark, [(1, "one"), (1, "one"), (2, "two"), (3, "x")], [(5, "one"), (5, "two")])) == {(5, 1), (5, 2), (5, 3)}


def test_blocks_that_cannot_matter_stay_encoded():
    statistics = ranking.Statistics(1000, 10_000, {0: 900, 1: 3})
    damping = statistics.damping(np.full(1000, 10))

    def postings(term, places):
        blocks = places[:: ranking.BLOCK]
        ones = np.ones(len(blocks))
        row = (0, term, len(places), blocks.astype(np.uint16).tobytes(), ones.astype(np.uint32).tobytes(),
               (ones * 10).astype(np.int64).tobytes(), (places - np.repeat(blocks, ranking.BLOCK)[: len(places)]).astype(np.uint16).tobytes(),
               np.ones(len(places), np.uint8).tobytes())
        return ranking.Postings(row, statistics.weights[term], statistics, damping)

    common, rare = postings(0, np.arange(900)), postings(1, np.array([5, 901, 950]))
    docs, scores = ranking.search_segment([common, rare], 1000, common.bound + 1)
    assert docs.tolist() == [5, 901, 950] and scores[0] == scores[1] + common.bound
    assert common.decoded is None and rare.decoded is not None
