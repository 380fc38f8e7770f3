"""Quotation links against a plain version on random threads.  All messages are made up."""

from __future__ import annotations

import random

from portolan.llm import quotes


def parents(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    return {r.message_id: r.parent_id for r in quotes.link_quotes(df).collect()}


def written(levels):
    """A message from its own words and the passages it quotes, nearest first."""
    return "\n".join("> " * depth + line for depth, passage in enumerate(levels) for line in passage.split("\n"))


def agreement(quoted, levels):
    """How well a message with `levels` fits what a reply quotes; None if its own words differ."""
    same = next((k for k, (a, b) in enumerate(zip(quoted, levels)) if a != b), min(len(quoted), len(levels)))
    if not same:
        return None
    if len(quoted) == 1 or len(levels) == 1:
        return 2, 1  # one side quotes nothing further, so nothing disagrees
    tried = max(n for n in (1, 2, 4, 8, 16, 32, len(quoted)) if n <= same)
    return 1 + (tried > 1), tried


def test_random_threads_equal_a_plain_search(spark):
    rng = random.Random(12)
    said = ["Yes", "No", "Hi all,\nis it red?", "Hi all,\nis it blue?", "Thanks a lot for it", "See you"]
    threads = []
    for _ in range(400):
        earlier = rng.choice(threads) if threads and rng.random() < 0.8 else []
        threads.append([rng.choice(said), *earlier])
    want = {}
    for i, levels in enumerate(threads):
        fits = [(agreement(levels[1:], threads[j]), j) for j in range(i)]
        want[i] = max((f for f in fits if f[0]), default=(0, None))[1]
    assert parents(spark, [written(t) for t in threads]) == want


def test_a_shared_greeting_links_nothing(spark):
    got = parents(spark, [
        "Hi all,\nthe meeting is on Monday",
        "Fine\n> Hi all,\n> this text was written by nobody here",
        "Fine\n> Hi all,\n> the meeting is on Monday",
        "Fine\n> the meeting is on Monday",
        "Fine\n> Hi all,",
    ])
    assert got == {0: None, 1: None, 2: 0, 3: 0, 4: 0}
