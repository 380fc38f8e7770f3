"""Keyed upserts into a versioned Parquet table: the latest row per key wins.

The table is a set of pieces.  A merge writes the rows it adds or changes as new pieces.  Rows
that they replace stay in their old pieces and are put on a list, which readers leave out; a
piece is written again once it is small, has lost many of its rows, or the list gets long.
Pieces with replaced rows are found through the stored hashes of their keys, so a small batch
reads few of them.  A large batch is
compared with all pieces by hashes alone; whole rows are read again only where they match.  Callers may place rows by a whole number, such as the file month, so that readers can skip folders.

Readers follow a manifest that lists all pieces; one small file added to it switches them over
in a single step, so a merge that stops halfway changes nothing for them.  "Latest" is an
ordering over columns: merging a batch twice, or an older batch after a newer one, changes
nothing.  Files of earlier versions stay, so readers that began before a merge can finish.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.checks import read_if_present
from portolan.operators.common import KEY_HASH, MOST_BROADCAST, common_keys, few, key_hash, with_keys
from portolan.operators.dedup import latest_by_key
from portolan.session import join_path, shared_dir

PART, VERSION, STORED = "_part", "_version", "_stored"
MANIFEST = "merge bigint, part bigint, version bigint, n_rows bigint"
ROWS_PER_PART = 1_000_000  # where the caller gives no place
MOST_PIECES = 8  # of one part; more are put together

SMALL_PIECE = 100_000  # rows; written again as soon as one is replaced
MOST_REPLACED = 0.25  # of the rows of a larger piece
MOST_PROBED = 20_000  # keys; more are looked for in all pieces


def last_merge(spark: SparkSession, table: str) -> int:
    """The number of the last finished merge, or 0."""
    entries = read_if_present(spark, join_path(table, "manifest"), MANIFEST)
    return 0 if entries is None else entries.agg(F.max("merge")).first()[0] or 0


def _manifest(spark: SparkSession, table: str, merge: int | None = None) -> list:
    """(merge, part, version, n_rows) of every piece as of one merge, by default the last."""
    number = last_merge(spark, table) if merge is None else merge
    if not number:
        return []
    entries = spark.read.schema(MANIFEST).parquet(join_path(table, "manifest"))
    return entries.where((F.col("merge") == number) & F.col("part").isNotNull()).collect()


def _read_pieces(spark: SparkSession, table: str, entries: list) -> DataFrame | None:
    """The rows of some pieces, with their part and version."""
    data = join_path(table, "data")
    paths = [join_path(data, f"{VERSION}={e['version']}", f"{PART}={e['part']}") for e in entries]
    return spark.read.option("basePath", data).parquet(*paths) if paths else None


def _replaced(spark: SparkSession, table: str, merge: int) -> DataFrame | None:
    """(keys, part, version) of the replaced rows that the pieces of a merge still hold: few enough for every task."""
    return read_if_present(spark, join_path(table, "replaced", f"merge={merge}"))


def _without(rows: DataFrame, replaced: DataFrame | None) -> DataFrame:
    """The `rows` of some pieces that are not among the `replaced` ones."""
    if replaced is None:
        return rows
    gone = replaced.drop(PART)  # a key occurs once in a version
    return rows.join(gone, _same(rows, gone, gone.columns), "left_anti")


def _in_pieces(pieces: set) -> Column:
    return reduce(Column.__or__, [(F.col(PART) == p) & (F.col(VERSION) == v) for p, v in sorted(pieces)], F.lit(False))


def write_key_hashes(spark: SparkSession, table: str, version: int, keys: Sequence[str]) -> dict[int, int]:
    """Store the hash of each key of a new version with its part; returns the number of rows of each part."""
    rows = read_if_present(spark, join_path(table, "data", f"{VERSION}={version}"))
    if rows is None:  # no files if there are no rows
        return {}
    path = join_path(table, "keys", f"{VERSION}={version}")
    rows.select(F.col(PART).cast("bigint").alias("part"), key_hash(keys)).write.mode("overwrite").parquet(path)
    return {r["part"]: r["count"] for r in spark.read.parquet(path).groupBy("part").count().collect()}


def pieces_with(spark: SparkSession, table: str, entries: list, ids: DataFrame, keys: Sequence[str]) -> list:
    """The pieces that may hold one of the keys `ids`; for many keys, all pieces."""
    if not entries or ids.count() > MOST_PROBED:
        return entries
    base = join_path(table, "keys")
    paths = [join_path(base, f"{VERSION}={v}") for v in sorted({e["version"] for e in entries})]
    stored = spark.read.option("basePath", base).parquet(*paths)
    found = stored.join(F.broadcast(ids.select(key_hash(keys))), KEY_HASH, "left_semi")  # at most MOST_PROBED keys
    hit = {(r["part"], r[VERSION]) for r in found.select("part", VERSION).distinct().collect()}
    return [e for e in entries if (e["part"], e["version"]) in hit]


def _to_put_together(entries: list) -> list:
    """Pieces of parts that have too many: all but the largest of each."""
    by_part: dict[int, list] = {}
    for e in entries:
        by_part.setdefault(e["part"], []).append(e)
    crowded = [sorted(pieces, key=lambda e: e["n_rows"])[:-1] for pieces in by_part.values() if len(pieces) >= MOST_PIECES]
    return [e for pieces in crowded for e in pieces]


def merge_latest(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column | str],
    buckets: int | None = None,
    part: Column | None = None,
) -> None:
    """Upsert `batch` into the keyed table at `table`, keeping per key the row
    with the greatest `order` (nulls earliest, ties broken by the other columns).
    `key` is one column or several; null keys are keys like any other.

    `part` places a row by a whole number computed from it; without it the rows of a large
    batch are spread by their key, over `buckets` parts at most (by default as many as the
    session has shuffle partitions).  One merge at a time may run on a table.
    """
    shared_dir(spark)
    last = last_merge(spark, table)
    entries = _manifest(spark, table, last)
    keys = [key] if isinstance(key, str) else list(key)
    changed = latest_by_key(batch, keys, order).checkpoint()
    candidates = _read_pieces(spark, table, pieces_with(spark, table, entries, changed.select(*keys), keys))
    lost = _replaced(spark, table, last) if entries else None
    if candidates is not None:
        hashes = common_keys(changed, candidates, keys)
        known = _without(with_keys(candidates, hashes, keys), lost and F.broadcast(lost)).checkpoint()
        rivals = with_keys(changed, hashes, keys).withColumn(STORED, F.lit(False))
        # Of equal rows the stored one stays, so nothing is written for it.
        best = latest_by_key(known.select(*batch.columns, F.lit(True).alias(STORED)).unionByName(rivals), keys, order)
        better = best.where(~F.col(STORED)).drop(STORED).checkpoint()
        changed = with_keys(changed, hashes, keys, "left_anti").unionByName(better)
        now = known.join(better, _same(known, better, keys), "left_semi").select(*keys, PART, VERSION)
        lost = (lost.unionByName(now) if lost else now).checkpoint()
    n_changed = changed.count()
    if not n_changed:
        return
    if part is None:
        most = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        part = F.pmod(F.xxhash64(*keys), F.lit(min(most, -(-n_changed // ROWS_PER_PART))))
    rows = changed.withColumn(PART, F.coalesce(part.cast("bigint"), F.lit(-1)))
    crowded = {(e["part"], e["version"]) for e in _to_put_together(entries)}
    cut = set() if lost is None else _to_write_again(entries, lost)

    def still_valid(pieces: set) -> DataFrame:
        kept = _read_pieces(spark, table, [e for e in entries if (e["part"], e["version"]) in pieces])
        return _without(kept, lost and few(lost.where(_in_pieces(pieces)))).select(*rows.columns)

    if crowded:
        rows = rows.unionByName(still_valid(crowded))
    rows = rows.hint("rebalance", PART)
    if cut - crowded:  # these lie by part already
        rows = rows.unionByName(still_valid(cut - crowded))
    _switch(spark, table, 1 + last, [e for e in entries if (e["part"], e["version"]) not in crowded | cut], rows, keys, lost)


def _to_write_again(entries: list, lost: DataFrame) -> set:
    """(part, version) of the pieces that are better written again without their `lost` rows."""
    sizes = {(e["part"], e["version"]): e["n_rows"] for e in entries}
    counts = {(r[PART], r[VERSION]): r["count"] for r in lost.groupBy(PART, VERSION).count().collect()}
    long = sum(counts.values()) > MOST_BROADCAST
    return {p for p, n in counts.items() if long or sizes[p] <= SMALL_PIECE or n > MOST_REPLACED * sizes[p]}


def _switch(
    spark: SparkSession, table: str, merge: int, kept: list, rows: DataFrame, keys: Sequence[str], lost: DataFrame | None
) -> None:
    """Write `rows` as the new pieces of a merge, then let readers see them and the `kept` ones without their `lost` rows, and no others."""
    # A merge that stopped before its manifest entry left files under this version.
    rows.write.mode("overwrite").partitionBy(PART).parquet(join_path(table, "data", f"{VERSION}={merge}"))
    sizes = write_key_hashes(spark, table, merge, keys)
    if lost is not None:
        still = lost.where(_in_pieces({(e["part"], e["version"]) for e in kept}))
        still.coalesce(1).write.mode("overwrite").parquet(join_path(table, "replaced", f"merge={merge}"))
    pieces = [(merge, e["part"], e["version"], e["n_rows"]) for e in kept]
    pieces += [(merge, p, merge, n) for p, n in sorted(sizes.items())]
    listed = spark.createDataFrame(pieces or [(merge, None, None, None)], MANIFEST)
    listed.coalesce(1).write.mode("append").parquet(join_path(table, "manifest"))


def replace_part(spark: SparkSession, table: str, part: int, rows: DataFrame, key: str | Sequence[str], place: Column) -> None:
    """Take all rows of a part out of the table and put `rows` in, each in the part `place`, in one step.

    No other part may hold a key of `rows`.  Without such a part nothing changes.
    """
    shared_dir(spark)
    last = last_merge(spark, table)
    entries = _manifest(spark, table, last)
    kept = [e for e in entries if e["part"] != part]
    if len(kept) < len(entries):
        keys = [key] if isinstance(key, str) else list(key)
        placed = rows.withColumn(PART, F.coalesce(place.cast("bigint"), F.lit(-1))).hint("rebalance", PART)
        _switch(spark, table, 1 + last, kept, placed, keys, _replaced(spark, table, last))


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def read_merged(spark: SparkSession, table: str, merge: int | None = None) -> DataFrame:
    """The content of a keyed table as of one merge, by default the last finished one."""
    merge = merge or last_merge(spark, table)
    rows = _read_pieces(spark, table, _manifest(spark, table, merge))
    if rows is None:  # all rows were taken out
        rows = spark.read.parquet(join_path(table, "data")).where(F.lit(False))
        return rows.drop(PART, VERSION)
    replaced = _replaced(spark, table, merge)
    return _without(rows, replaced and F.broadcast(replaced)).drop(PART, VERSION)
