"""Quality measures against a plain version, and texts in languages whose words are not listed."""

from __future__ import annotations

import random
import re
from collections import Counter

from portolan.llm import quality


def measured(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words by the definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def judged(spark, texts):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    return {r.doc_id: r for r in quality.judge(rows).collect()}


def test_measures_of_random_texts(spark):
    rng = random.Random(9)
    parts = ["a", "bb", "a a", "#", "|", "\n", "\t", "\r", " ", "\x1c", "\xa0", "é𝄞", "x y", "\n \n"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.choice([0, 3, 12, 60]))) for _ in range(400)]
    texts += [None, "", " \n", "one two " * 20_000]
    for i, r in judged(spark, texts).items():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == measured(texts[i]), texts[i]
        assert r.base_failed == (got[0] < 10 or 100 * got[4] > 20 * got[0])


def test_prose_in_any_language_stays(spark):
    prose = [
        "Вчера вечером мы долго гуляли вдоль реки, потом вернулись домой, выпили чаю и обсудили планы поездки в горы.",
        "Zimą rzeka zamarza, dzieci jeżdżą na łyżwach, a starsi ludzie opowiadają historie przy ciepłym piecu.",
        "Vanochtend regende het hard, maar later scheen de zon weer en liepen wij samen naar het strand.",
        "Dün akşam uzun süre yürüdük, sonra eve dönüp çay içtik ve yolculuk planlarını konuştuk.",
    ]
    lists = ["apple | pear | plum | nut | fig | date | lime | kiwi | leek | corn | rice | oats",
             "apple pear plum nut fig date lime kiwi leek corn rice oats", "----- ===== " * 12]
    got = judged(spark, prose + lists)
    assert [got[i].kept for i in range(7)] == [True] * 4 + [False] * 3
    assert judged(spark, []) == {}
