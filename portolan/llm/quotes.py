"""Conversations from messages that quote each other.

A reply repeats what it answers in lines that begin with `>`, once more for every
level.  The passage at the first level names the message replied to, deeper ones those
before it: their words, without case and white space, are hashed and looked up among
the earlier messages.  Links to the answered message form trees; each tree is a
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.quality import bound
from portolan.operators.keys import PART_BITS, number_rows

QUOTE = r"^\s*(?:>\s?)+"


def quoted_lines(text: Column) -> Column:
    """An array of (level, line) for the lines of a text, quote marks removed."""
    marks = lambda line: F.regexp_extract(line, QUOTE, 0)
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(marks(line), "[^>]", "")).alias("level"),
            F.regexp_replace(line, QUOTE, "").alias("line"),
        ),
    )


def at_level(lines: Column, level: int | Column) -> Column:
    return F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["line"])


def quote_levels(lines: Column) -> Column:
    """The levels that hold words, nearest first: their number, the whole passage and its different lines,
    each as (hash, chars) without case and white space."""

    def sized(text: Column) -> Column:
        return bound(F.regexp_replace(F.lower(text), r"\s+", ""), lambda s: F.struct(F.xxhash64(s).alias("hash"), F.length(s).alias("chars")))

    def passage(level: Column) -> Column:
        own = lambda ls: F.struct(
            level.alias("level"), sized(F.array_join(ls, "\n")).alias("whole"),
            F.array_distinct(F.filter(F.transform(ls, sized), lambda l: l["chars"] > 0)).alias("lines"),
        )
        return bound(at_level(lines, level), own)

    levels = F.array_sort(F.array_distinct(F.transform(lines, lambda x: x["level"])))
    return F.filter(F.transform(levels, passage), lambda p: p["whole"]["chars"] > 0)


def _key(passages: Column) -> Column:
    return F.xxhash64(F.transform(passages, lambda p: p["whole"]["hash"]))


def _alone(passage: Column) -> Column:
    return F.xxhash64(F.lit("alone"), passage["whole"]["hash"])


def held_keys(levels: Column) -> Column:
    """Keys under which a message can be found: its own words followed by each number of the
    levels it quotes, and each of its lines, with and without the first of these levels."""
    own, quoted = levels[0], F.get(levels, F.lit(1))["whole"]["hash"]
    whole = F.transform(F.sequence(F.lit(1), F.size(levels)), lambda n: _key(F.slice(levels, 1, n)))
    alone = F.when(F.size(levels) == 1, F.array(_alone(own))).otherwise(F.array().cast("array<bigint>"))
    lines = F.flatten(F.transform(own["lines"], lambda l: F.array(F.xxhash64(F.lit("line"), l["hash"]), F.xxhash64(F.lit("line"), l["hash"], quoted))))
    keys = F.array_distinct(F.concat(whole, alone, lines))
    return F.when((F.size(levels) > 0) & (own["level"] == 0), keys).otherwise(F.array().cast("array<bigint>"))


def asked_keys(levels: Column) -> Column:
    """(key, fit, chars, of) for all that a message quotes: `chars` characters of a passage of `of`.
    Greater fits are better evidence:

    - sure: 2 if the deeper quotes agree too, or one side has none; 1 if only the passage is
      the same, 0 if only a line is
    - near: less for deeper levels
    - agreed: how many whole levels are the same, tried in powers of two and all together
    """

    def asked(key: Column, sure: Column, near: Column, agreed: Column, chars: Column, of: Column) -> Column:
        fit = F.struct(sure.alias("sure"), near.alias("near"), agreed.alias("agreed"))
        return F.struct(key.alias("key"), fit.alias("fit"), chars.alias("chars"), of.alias("of"))

    def of_level(p: Column, i: Column) -> Column:
        rest, chars, near = F.size(levels) - i, p["whole"]["chars"], -i
        deeper = F.get(levels, i + 1)["whole"]["hash"]
        of_lines = F.aggregate(p["lines"], F.lit(0), lambda total, l: total + l["chars"])
        counts = F.filter(F.sequence(F.lit(1), rest), lambda n: (n == rest) | (n.bitwiseAND(n - 1) == 0))
        whole = F.transform(counts, lambda n: asked(
            _key(F.slice(levels, i + 1, n)), F.when((n > 1) | (rest == 1), 2).otherwise(1), near, n, chars, chars))
        lines = F.transform(p["lines"], lambda l: asked(F.xxhash64(F.lit("line"), l["hash"]), F.lit(0), near, F.lit(0), l["chars"], of_lines))
        both = F.transform(p["lines"], lambda l: asked(F.xxhash64(F.lit("line"), l["hash"], deeper), F.lit(2), near, F.lit(1), l["chars"], of_lines))
        alone = F.array(asked(_alone(p), F.lit(2), near, F.lit(1), chars, chars))
        return F.when(rest > 1, F.concat(whole, alone, lines, both)).otherwise(F.concat(whole, lines))

    each = F.transform(levels, lambda p, i: F.when(p["level"] > 0, of_level(p, i)))
    return F.flatten(F.filter(each, lambda a: a.isNotNull()))


def latest_earlier(rows: DataFrame) -> DataFrame:
    """The rows of (key, message_id, fit, ...) that have a fit, each with `parent_id`: the last
    smaller message_id among the rows of its key without one.  Rows that find none are left out.

    Rows are sorted over all partitions by key and message_id and looked through in order, so
    a key that very many messages share costs no more than others.
    """
    held = F.when(F.col("fit").isNull(), F.col("message_id"))
    order = ["key", "message_id", F.col("fit").isNull()]  # a message does not find itself
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", PART_BITS))
    # A key may begin in earlier partitions: their last holder is handed on.
    last = F.max(F.when(F.col("fit").isNull(), F.struct("key", "message_id"))).alias("_last")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(last).select("_part", F.max("_last").over(before).alias("_before"))
    so_far = Window.partitionBy("_part", "key").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    found = placed.withColumn("_held", F.max(held).over(so_far)).where("fit is not null").join(F.broadcast(parts), "_part")
    handed_on = F.when(F.col("_before.key") == F.col("key"), F.col("_before.message_id"))
    return found.withColumn("parent_id", F.coalesce("_held", handed_on)).where("parent_id is not null").select(*rows.columns, "parent_id")


def link_quotes(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id): the earlier message that each one quotes, or null.

    Of messages with the same words the latest before the reply is taken whose own quotes
    agree with the reply's deeper ones.  If no message is known for the first level, the next
    one that names a message counts.  Where only lines are quoted, the parent is the message
    that holds most of their characters, and more than half of those of the passage: a greeting
    that two messages share links neither to the other.
    """
    split = messages.where(F.col("message_id").isNotNull()).select(
        "message_id", bound(quoted_lines(F.col("text")), quote_levels).alias("levels")
    ).checkpoint()
    held = split.select("message_id", F.explode(held_keys(F.col("levels"))).alias("key"))
    asked = split.select("message_id", F.explode(asked_keys(F.col("levels"))).alias("a")).select("a.key", "message_id", "a.fit", "a.chars", "a.of")
    found = latest_earlier(asked.unionByName(held, allowMissingColumns=True))
    votes = found.groupBy("message_id", "fit", "parent_id").agg(F.sum("chars").alias("chars"), F.max("of").alias("of"))
    votes = votes.where(2 * F.col("chars") > F.col("of"))
    parents = votes.groupBy("message_id").agg(F.max_by("parent_id", F.struct("fit", "chars", "parent_id")).alias("parent_id"))
    return split.select("message_id").distinct().join(parents, "message_id", "left").select("message_id", "parent_id")


def roots(links: DataFrame) -> DataFrame:
    """(message_id, parent_id, conversation_id, depth): the first message of each tree and the
    number of replies from there.

    Every message points up its tree, first to its parent.  In each round those that don't
    reach the top yet take over the pointer of the message they point to, which doubles
    their way, so long threads need few rounds and most messages only one or two."""
    parent = F.coalesce("parent_id", "message_id")
    is_top = F.col("parent_id").isNull()
    paths = links.select(
        "message_id", "parent_id", parent.alias("top"), F.when(is_top, 0).otherwise(1).alias("depth"), is_top.alias("ends")
    ).checkpoint()
    while paths.where("not ends").limit(1).count():
        above = paths.select(F.col("message_id").alias("_m"), F.col("top").alias("_top"), F.col("depth").alias("_more"), F.col("ends").alias("_ends"))
        moved = paths.where("not ends").join(above, F.col("top") == F.col("_m")).select(
            "message_id", "parent_id", F.col("_top").alias("top"), (F.col("depth") + F.col("_more")).alias("depth"), F.col("_ends").alias("ends")
        )
        paths = paths.where("ends").unionByName(moved).checkpoint()
    return paths.select("message_id", "parent_id", F.col("top").alias("conversation_id"), "depth")


def build_conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, position, message_id, parent_id, depth, text) for every row of `messages`
    (message_id in order of time, text), quotes removed from the text.

    Conversations are named by their first message and ordered by depth, then message_id.
    A message that quotes nothing known begins its own.  Null texts stay null; rows with a
    null message_id, or one that repeats, keep their text and share that id's place in the
    tree; an empty table gives no rows.
    """
    tree = roots(link_quotes(messages))
    plain = F.array_join(at_level(quoted_lines(F.col("text")), 0), "\n")
    plain = F.when(F.col("text").isNotNull(), F.regexp_replace(plain, r"^\n+|\n+$", ""))
    texts = messages.select("message_id", plain.alias("text"))
    placed = texts.join(tree, "message_id", "left").select(
        "conversation_id", "message_id", "parent_id", F.coalesce("depth", F.lit(0)).alias("depth"), "text"
    )
    ordered = number_rows(placed, ["conversation_id"], ["depth", "message_id"], "position")
    return ordered.select("conversation_id", "position", "message_id", "parent_id", "depth", "text")
