"""Rule-based quality filter: a table of thresholds compiled into one projection.

Texts are measured with built-in functions only.  Words are runs of characters
other than ASCII white space; lines end at line breaks and count if they hold a word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, Spanish and French.
STOP_WORDS = """
a all an and are as at be been but by for from had has have he her his i in is it its not of on or
she that the their they this to was we were which will with you
als auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von war wird zu
al como con de del el en la las lo los más no para pero por que se su sus un una y
au avec ce dans des du elle est et il la le les ne ou par pas pour qui sur une
""".split()

# A word that ends in one of these closes a clause or sentence, whatever the language.
CLOSING = list(".,;:!?…。，、；：！？।؟،؛")

# name, measure, what it is divided by, lowest and highest accepted ratio
RULES = [
    ("word_length", "word_chars", "n_words", 2.0, 15.0),
    ("symbols_per_word", "n_symbols", "n_words", None, 0.1),
    ("exclamations_per_word", "n_exclamations", "n_words", None, 0.3),
    # Running text has function words.  In languages whose words are not listed, it has clauses.
    ("prose_words_per_word", "n_prose_words", "n_words", 0.05, None),
    ("repeated_lines_per_line", "n_dup_lines", "n_lines", None, 0.5),
]
FEWEST_WORDS = 10
MOST_REPEATED = 20  # percent of words in repeated windows


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def count_characters(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_window_words(words: Column) -> Column:
    """Number of words inside windows of WINDOW words that occur more than once."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(order: Column) -> Column:
        def start(entry: Column, k: Column) -> Column:
            same = (F.get(order, k - 1)["h"] == entry["h"]) | (F.get(order, k + 1)["h"] == entry["h"])
            return F.when(same, entry["at"])

        return F.sort_array(F.filter(F.transform(order, start), lambda at: at.isNotNull()))

    def of_windows(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
        some = bound(bound(order, repeated), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(some)

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(bound(windows, of_windows)).cast("long")


def measures(text: Column) -> Column:
    """A struct of counts of a non-null text."""

    def of_words(words: Column) -> list[Column]:
        stop = F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))
        closing = F.filter(words, lambda w: F.right(w, F.lit(1)).isin(CLOSING))
        return [
            F.size(words).cast("long").alias("n_words"),
            F.size(stop).cast("long").alias("n_stop_words"),
            (F.size(stop) + F.size(closing)).cast("long").alias("n_prose_words"),
            repeated_window_words(words).alias("n_repeat_words"),
        ]

    def of_lines(lines: Column) -> list[Column]:
        return [
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        ]

    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    counts = F.struct(
        bound(words, lambda w: F.struct(*of_words(w))).alias("w"),
        bound(lines, lambda x: F.struct(*of_lines(x))).alias("l"),
    )
    return bound(counts, lambda c: F.struct(
        *[c["w"][n].alias(n) for n in ("n_words", "n_stop_words", "n_prose_words", "n_repeat_words")],
        *[c["l"][n].alias(n) for n in ("n_lines", "n_dup_lines")],
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        count_characters(text, SYMBOLS).alias("n_symbols"),
        count_characters(text, "!").alias("n_exclamations"),
    ))


def verdict(counts: Column, rules: list[tuple] = RULES) -> Column:
    """A struct of base_failed and kept over the struct that `measures` makes.

    base_failed: fewer than FEWEST_WORDS words, or more than MOST_REPEATED percent of them
    in repeated windows.  kept: not base_failed, and within every rule of the table.
    """
    words = counts["n_words"]
    failed = (words < FEWEST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * words)
    kept = ~failed
    for _, part, whole, low, high in rules:
        if low is not None:
            kept = kept & (counts[part] >= low * counts[whole])
        if high is not None:
            kept = kept & (counts[part] <= high * counts[whole])
    return F.struct(failed.alias("base_failed"), kept.alias("kept"))


def judge(documents: DataFrame, rules: list[tuple] = RULES) -> DataFrame:
    """Every row of `documents` as doc_id, its measures, base_failed and kept.

    A null text has no words, so it fails; repeated rows are judged alike; an empty table
    gives no rows.
    """
    counted = documents.select("doc_id", measures(F.coalesce("text", F.lit(""))).alias("_m"))
    return counted.select("doc_id", "_m.*", verdict(F.col("_m"), rules).alias("_v")).select("*", "_v.*").drop("_v")


def keep_good(documents: DataFrame, rules: list[tuple] = RULES) -> DataFrame:
    """The rows of `documents`, with all their columns, whose text is kept."""
    counts = measures(F.coalesce("text", F.lit("")))
    return documents.where(bound(counts, lambda m: verdict(m, rules)["kept"]))
