"""Exact quantiles by linear interpolation, on one path for any size of group.

The values of each group are first reduced to (value, multiplicity) pairs,
combined map-side, and these are sorted over all partitions by group and value.
Each partition then holds a stretch of the sorted values, and one count per
stretch tells in which of them a wanted rank lies.  Only those stretches are
ranked, each by itself, so neither a large group nor many distinct values meet in
one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.operators.common import few
from portolan.session import shared_dir

VALUES_PER_TASK = 2_000_000
PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def tasks_for(spark: SparkSession, n_values: int) -> Iterator[None]:
    """Shuffles that run inside the block have so many partitions that none holds too many values."""
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(max(int(before), -(-n_values // VALUES_PER_TASK))))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on null-safe equal `keys`, keeping the left key columns."""
    renamed = right.withColumnsRenamed({c: f"_r{i}" for i, c in enumerate(keys)})
    cond = F.lit(True)
    for i, c in enumerate(keys):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r{i}"))
    return left.join(renamed, cond, how).drop(*[f"_r{i}" for i in range(len(keys))])


def counted_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """(*by, _v, _c, _part): each different non-null, non-NaN value of a group with its number of rows.

    They are sorted over all partitions and written out, so `df` is read only once however
    often they are used.
    """
    shared_dir(df.sparkSession)
    values = df.select(*by, F.col(value).cast("double").alias("_v")).where("_v is not null and not isnan(_v)")
    with tasks_for(df.sparkSession, df.count()):
        counts = values.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
        counts = counts.repartitionByRange(*by, "_v").sortWithinPartitions(*by, "_v").checkpoint()
    return counts.withColumn("_part", F.spark_partition_id())


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Per group of `by`: n, mean, min, max and one column per entry of `probs`.

    The quantile at p is taken at position p(n-1) of the sorted non-null, non-NaN
    values, interpolating linearly between neighbours (pandas' default).  Groups are
    null-safe: a null key is a group of its own.  A group without values has no row.
    """
    keys = list(by) or ["_all"]
    counts = counted_values(df if by else df.withColumn("_all", F.lit(0)), value, keys)
    return quantiles_of(counts, probs, keys).select(*by, "n", "mean", "min", "max", *probs)


def sample_spread(counts: DataFrame, means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(*keys, stddev): the sample standard deviation of each group of `counted_values`, given its
    `mean`; null for a single value.

    Deviations are taken from the mean before they are squared, and what the rounded mean is
    off by is taken out again, so values far from zero lose no digits.
    """
    off = F.col("_v") - F.col("mean")
    sums = _same(counts, means.select(*keys, "mean"), keys).groupBy(*keys).agg(
        F.sum("_c").alias("_n"), F.sum(F.col("_c") * off).alias("_off"), F.sum(F.col("_c") * off * off).alias("_squares")
    )
    squares = F.greatest(F.col("_squares") - F.col("_off") * F.col("_off") / F.col("_n"), F.lit(0.0))
    return sums.select(*keys, F.when(F.col("_n") > 1, F.sqrt(squares / (F.col("_n") - 1))).alias("stddev"))


def quantiles_of(counts: DataFrame, probs: Mapping[str, float], keys: Sequence[str]) -> DataFrame:
    """What `exact_quantiles` gives, from the `counted_values` of at least one key column."""
    # One row per group and partition it reaches: small, whatever the data.
    parts = counts.groupBy(*keys, "_part").agg(
        F.sum("_c").alias("_rows"), F.sum(F.col("_v") * F.col("_c")).alias("_sum"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    )
    end = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_part"))
    parts = parts.withColumn("_end", end).withColumn("_begin", F.col("_end") - F.col("_rows")).checkpoint()
    groups = parts.groupBy(*keys).agg(
        F.sum("_rows").alias("n"), (F.sum("_sum") / F.sum("_rows")).alias("mean"),
        F.min("_min").alias("min"), F.max("_max").alias("max"),
    )
    # Each quantile lies between two order statistics, at ranks below and above p(n-1).
    wanted = []
    for j, p in enumerate(probs.values()):
        position = F.lit(float(p)) * (F.col("n") - 1)
        for rank, weight in ((F.floor(position), 1 - (position - F.floor(position))), (F.ceil(position), position - F.floor(position))):
            wanted.append(F.struct(F.lit(j).alias("_j"), rank.alias("_k"), weight.alias("_w")))
    ranks = groups.select(*keys, F.explode(F.array(*wanted)).alias("_x")).select(*keys, "_x.*")
    located = _same(ranks, parts.select(*keys, "_part", "_begin", "_end"), keys).where("_begin <= _k and _k < _end")
    located = located.select(*keys, "_part", "_j", "_w", (F.col("_k") - F.col("_begin")).alias("_k")).checkpoint()
    stretches = _same(counts, few(located.select(*keys, "_part").distinct()), [*keys, "_part"])
    upto = F.sum("_c").over(Window.partitionBy(*keys, "_part").orderBy("_v"))
    ranked = stretches.withColumn("_upto", upto)
    found = _same(ranked, located, [*keys, "_part"]).where("_k < _upto and _k >= _upto - _c")
    parts_of = F.when(F.col("_w") > 0, F.col("_v") * F.col("_w")).otherwise(0.0)
    quantiles = found.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("_j") == j, parts_of)).alias(name) for j, name in enumerate(probs)]
    )
    return _same(groups, quantiles, keys).select(*keys, "n", "mean", "min", "max", *probs)
