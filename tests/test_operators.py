"""Generic operators against brute-force versions, on rows built by the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from portolan.operators.checks import check_unique_key, foreign_key_orphans, reconcile_counts
from portolan.operators.columns import rename_by_map, rename_by_position
from portolan.operators.dedup import latest_by_key
from portolan.operators.filters import dropna_any, filter_include_exclude, filter_not_in
from portolan.operators.graph import connected_components
from portolan.operators.merge import merge_latest, read_merged
from portolan.operators.nearest import nearest_place
from portolan.operators.profile import describe_numeric, profile_duplicates, profile_missing
from portolan.operators.quantiles import exact_quantiles
from portolan.session import new_run_dir


def test_rename_by_map_and_position(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert rename_by_map(df, {"a": "b", "b": "a", "zz": "q"}).columns == ["b", "a", "c"]
    assert rename_by_position(df, ["x", "y"]).columns == ["x", "y", "c"]
    with pytest.raises(ValueError):
        rename_by_map(df, {"a": "c"})


def test_filters(spark):
    airports = spark.createDataFrame(
        [("US", "small"), ("US", "closed"), ("US", None), ("us", "small"), (None, "small")], "c string, t string"
    )
    kept = filter_include_exclude(airports, {"c": "US"}, {"t": "closed"}).collect()
    assert [tuple(r) for r in kept] == [("US", "small")]
    ports = spark.createDataFrame([("AAA",), ("XXX",), (None,)], "p string")
    assert sorted(filter_not_in(ports, "p", ["XXX"]).collect(), key=str) == sorted([("AAA",), (None,)], key=str)
    deny = spark.createDataFrame([("XXX",)], "d string")
    assert filter_not_in(ports, "p", deny).count() == 2
    rows = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None)], "x double, s string")
    assert [r.s for r in dropna_any(rows).collect()] == ["a"]


def test_latest_by_key_keeps_whole_rows(spark):
    df = spark.createDataFrame(
        [(1, 1, "2016", "a"), (1, 2, None, "b"), (1, 2, "20160105", "c"), (2, 1, None, "d"), (2, 1, None, "e")],
        "k int, mon int, logged string, v string",
    )
    got = {r.k: (r.mon, r.logged, r.v) for r in latest_by_key(df, ["k"], ["mon", "logged"]).collect()}
    assert got == {1: (2, "20160105", "c"), 2: (1, None, "e")}


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 57), ("d", 3000), (None, 40)):
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.randint(0, 20), rng.random() * 1000]))))
    rows += [("c", None), ("c", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "v", {"q10": 0.1, "q50": 0.5, "q99": 0.99}, by=["g"]).collect()}
    for g in ("a", "b", "c", "d", None):
        vals = np.array([v for k, v in rows if k == g and v is not None and not np.isnan(v)])
        assert got[g].n == len(vals)
        for name, p in (("q10", 0.1), ("q50", 0.5), ("q99", 0.99)):
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-9)


def test_describe_numeric_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = describe_numeric(df).collect()[0]
    assert (r.n, r.mean, r.min, r.max) == (4, 2.5, 1.0, 4.0)
    assert r.stddev == pytest.approx(1.290994, abs=1e-6)
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)
    one = describe_numeric(spark.createDataFrame([(5.0,)], "x double")).collect()[0]
    assert one.stddev is None and one.q50 == 5.0


def test_spread_of_values_far_from_zero(spark):
    rng = np.random.default_rng(3)
    values = 1e9 + rng.integers(0, 9, 5000) * 0.125
    df = spark.createDataFrame([(float(v), float(-v), 7.0) for v in values], "a double, b double, c double").repartition(7)
    got = {r.column_name: r for r in describe_numeric(df).collect()}
    assert got["a"].stddev == pytest.approx(float(np.std(values, ddof=1)), rel=1e-9) == got["b"].stddev
    assert got["a"].mean == pytest.approx(float(values.mean()), rel=1e-15) and got["c"].stddev == 0


def test_profiles_small(spark):
    df = spark.createDataFrame(
        [(1, "a", float("nan")), (1, "a", float("nan")), (1, "b", 1.0), (2, None, None), (None, "", 2.0)],
        "k int, s string, x double",
    )
    missing = {r.column_name: (r.n_rows, r.n_null) for r in profile_missing(df, "t").collect()}
    assert missing == {"k": (5, 1), "s": (5, 1), "x": (5, 3)}
    dup = profile_duplicates(df, "t", ["k"]).collect()[0]
    assert (dup.n_rows, dup.n_distinct_rows, dup.n_distinct_keys, dup.n_surplus_rows, dup.n_conflicting_keys) == (5, 4, 3, 1, 1)


def test_checks_small(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (None,)], "cic_id double")
    assert sorted((r.cic_id, r.n_rows) for r in check_unique_key(df, ["cic_id"]).collect() if r.cic_id) == [(1.0, 2)]
    assert check_unique_key(df, ["cic_id"]).where("cic_id IS NULL").count() == 1
    parent = spark.createDataFrame([("101",), ("102",), ("x",)], "code string")
    child = spark.createDataFrame([(101.0,), (103.0,), (103.0,), (None,)], "cit double")
    r = foreign_key_orphans(child, F.col("cit"), parent, F.col("code").try_cast("bigint").cast("double")).collect()[0]
    assert (r.n_orphan_rows, r.n_orphan_values) == (2, 1)
    target = spark.createDataFrame([(1.0,), (3.0,)], "cic_id double")
    rec = reconcile_counts(df, {"t": target}, "cic_id").collect()[0]
    assert (rec.source_rows, rec.source_keys, rec.target_rows, rec.target_keys, rec.missing_keys, rec.extra_keys) == (4, 2, 2, 2, 1, 1)


def test_connected_components_brute_force(spark):
    rng = random.Random(11)
    nodes = list(range(1, 400))
    links = [(rng.choice(nodes), f"k{rng.randint(0, 250)}") for _ in range(300)]
    links += [(5, "chain1"), (6, "chain1"), (6, "chain2"), (7, "chain2"), (7, "chain3"), (8, "chain3")]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in links:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    size = {c: list(comp.values()).count(c) for c in set(comp.values())}
    nodes_df = spark.createDataFrame([(float(n),) for n in nodes], "node double")
    links_df = spark.createDataFrame([(float(n), k) for n, k in links], "node double, key string")
    got = {int(r.node): (int(r.component), r.component_size) for r in connected_components(nodes_df, links_df).collect()}
    assert got == {n: (comp[n], size[comp[n]]) for n in nodes}


def test_merge_latest_is_idempotent_and_order_free(spark):
    table = new_run_dir(spark, "merge-test") + "/t.parquet"
    jan = spark.createDataFrame([(1.0, 1, "20160101", "a"), (2.0, 1, None, "b")], "k double, mon int, logged string, v string")
    feb = spark.createDataFrame([(1.0, 2, "20160203", "c"), (3.0, 2, "20160201", "d"), (2.0, 1, "20160120", "e")],
                                "k double, mon int, logged string, v string")
    merge_latest(spark, table, feb, "k", ["mon", "logged"], buckets=4)
    merge_latest(spark, table, jan, "k", ["mon", "logged"], buckets=4)
    merge_latest(spark, table, jan, "k", ["mon", "logged"], buckets=4)
    got = {r.k: r.v for r in read_merged(spark, table).collect()}
    assert got == {1.0: "c", 2.0: "e", 3.0: "d"}


def test_merge_keeps_its_layout_and_replaces_in_one_step(spark, monkeypatch):
    from portolan.operators import merge

    table = new_run_dir(spark, "merge-layout") + "/t.parquet"
    rows = spark.range(40).select(F.col("id").alias("k"), F.lit(1).alias("mon"))
    merge_latest(spark, table, rows, "k", ["mon"])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        merge_latest(spark, table, rows.where("k < 2").withColumn("mon", F.lit(2)), "k", ["mon"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = {r.k: r.mon for r in read_merged(spark, table).collect()}
    assert got == {k: 2 if k < 2 else 1 for k in range(40)} and read_merged(spark, table).count() == 40

    # A merge that stops after its data are written, but before readers are switched over.
    monkeypatch.setattr(merge, "MANIFEST", "not a schema")
    with pytest.raises(Exception):
        merge_latest(spark, table, rows.withColumn("mon", F.lit(3)), "k", ["mon"])
    monkeypatch.undo()
    assert {r.k: r.mon for r in read_merged(spark, table).collect()} == got
    merge_latest(spark, table, rows.withColumn("mon", F.lit(3)), "k", ["mon"])
    assert {r.mon for r in read_merged(spark, table).collect()} == {3} and read_merged(spark, table).count() == 40


def _pieces(spark, table):
    """(part, version, rows) that the last merge lists."""
    from portolan.operators.merge import _manifest

    return {(e["part"], e["version"], e["n_rows"]) for e in _manifest(spark, table)}


def test_merge_writes_only_what_changes(spark, monkeypatch):
    from portolan.operators import merge

    table = new_run_dir(spark, "merge-small") + "/t.parquet"
    rows = lambda low, high, mon: spark.range(low, high).select(F.col("id").alias("k"), F.lit(mon).alias("mon"))
    month = F.col("mon")
    for mon in (1, 2, 3):
        merge_latest(spark, table, rows(20_000 * mon, 20_000 * (mon + 1), mon), "k", ["mon"], part=month)
    before = _pieces(spark, table)
    assert before == {(1, 1, 20_000), (2, 2, 20_000), (3, 3, 20_000)}

    read = []
    monkeypatch.setattr(merge, "_read_pieces", lambda s, t, e, f=merge._read_pieces: read.append({(x["part"], x["version"]) for x in e}) or f(s, t, e))
    merge_latest(spark, table, rows(100_000, 100_100, 3), "k", ["mon"], part=month)
    assert _pieces(spark, table) == before | {(3, 4, 100)} and read[0] == set()  # no old piece is even opened
    merge_latest(spark, table, rows(40_000, 40_001, 4), "k", ["mon"], part=month)  # replaces one row of month 2
    assert _pieces(spark, table) == {(1, 1, 20_000), (3, 3, 20_000), (3, 4, 100), (2, 5, 19_999), (4, 5, 1)}
    merge_latest(spark, table, rows(40_000, 40_001, 4), "k", ["mon"], part=month)
    merge_latest(spark, table, rows(40_000, 40_100, 1), "k", ["mon"], part=month)  # older than what is stored
    assert max(v for _, v, _ in _pieces(spark, table)) == 5
    assert read_merged(spark, table).groupBy("mon").count().where("count > 0").count() == 4
    assert read_merged(spark, table).count() == read_merged(spark, table).select("k").distinct().count() == 60_100


def test_many_small_merges_equal_one_rule(spark, monkeypatch):
    from portolan.operators import merge

    monkeypatch.setattr(merge, "MOST_PIECES", 3)
    monkeypatch.setattr(merge, "ROWS_PER_PART", 20)
    rng, table, want = random.Random(5), new_run_dir(spark, "merge-random") + "/t.parquet", {}
    for step in range(9):
        monkeypatch.setattr(merge, "MOST_PROBED", rng.choice([0, 1000]))  # with and without the key filters
        batch = [(rng.choice([None, *range(60)]), rng.choice(["a", None]), rng.randrange(6), step) for _ in range(rng.choice([1, 9, 50]))]
        for k, g, mon, s in batch:
            want[k, g] = max(want.get((k, g), (-1, -1)), (mon, s))
        merge_latest(spark, table, spark.createDataFrame(batch, "k int, g string, mon int, s int"), ["k", "g"], ["mon"], buckets=4)
        got = {(r.k, r.g): (r.mon, r.s) for r in read_merged(spark, table).collect()}
        assert got == want and read_merged(spark, table).count() == len(want)
    assert len(_pieces(spark, table)) <= 4 * 4


def test_describe_keeps_columns_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    got = {r.column_name: r for r in describe_numeric(df).collect()}
    assert (got["a"].n, got["a"].q50, got["a"].stddev) == (2, 2.0, pytest.approx(2**0.5))
    assert (got["b"].n, got["b"].mean, got["b"].q50) == (0, None, None)


def test_long_chains_join_in_few_rounds(spark, monkeypatch):
    from portolan.operators import graph

    rounds, step = [], graph._larger_to_smallest
    monkeypatch.setattr(graph, "_larger_to_smallest", lambda edges: rounds.append(1) or step(edges))
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = graph.components_of_edges(chain)
    assert got.count() == 1001 and got.where("component <> 0").count() == 0
    assert len(rounds) <= 15


def test_exact_quantiles_of_large_groups(spark):
    n = 250_000
    ids = np.arange(n)
    values = ((ids * 7919) % 100_003) / 3.0
    values[ids % 50 == 0] = 42.0
    groups = np.where(ids % 3 == 0, "big", "other")
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, "big").otherwise("other").alias("g"),
        F.when(F.col("id") % 50 == 0, F.lit(42.0)).otherwise(((F.col("id") * 7919) % 100_003) / 3.0).alias("v"),
    )
    probs = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q999": 0.999}
    got = {r.g: r for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for g in ("big", "other"):
        vals = values[groups == g]
        assert got[g].n == len(vals) and len(vals) > 80_000
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12)


def test_exact_quantiles_without_groups_and_many_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 4, 2, 3]], "v double")
    row = exact_quantiles(df, "v", {"q50": 0.5, "q25": 0.25}).collect()[0]
    assert (row.n, row.q50, row.q25) == (5, 3.0, 2.0)
    grouped = spark.createDataFrame([(g, float(v)) for g in range(30) for v in range(g + 1)], "g int, v double")
    got = {r.g: r.q50 for r in exact_quantiles(grouped, "v", {"q50": 0.5}, by=["g"]).collect()}
    assert got == {g: g / 2 for g in range(30)}


def test_contents_compare_as_bags_of_rows(spark):
    from portolan.operators.content import compare_contents, content_hash

    rng = random.Random(8)
    row = lambda: (rng.choice([None, 1, 2]), rng.choice([None, "", "a", "A"]), rng.choice([None, 0.5]))
    schema = "a int, b string, c double"
    for _ in range(4):
        left = [row() for _ in range(60)]
        right = left[rng.randrange(5):] + [row() for _ in range(rng.randrange(5))]
        rng.shuffle(right)
        a, b = Counter(left), Counter(right)
        dfs = [spark.createDataFrame(rows, schema).repartition(3) for rows in (left, right)]
        assert tuple(compare_contents(*dfs).first()) == (len(left), len(right), (a - b).total(), (b - a).total())
        assert (content_hash(dfs[0]) == content_hash(dfs[1])) == (a == b)
        assert content_hash(dfs[0]) == content_hash(dfs[0].repartition(2, "b"))
    other = spark.createDataFrame(left, "a int, b string, d double")
    assert tuple(compare_contents(dfs[0], other).first()) == (60, 60, 60, 60)
    none = dfs[0].limit(0)
    assert tuple(compare_contents(none, none).first()) == (0, 0, 0, 0)


def test_nearest_places_across_seams(spark):
    """Made-up places at the date line, the poles and on top of each other, against all pairs."""
    rng = np.random.default_rng(5)
    points = [("a", 180.0, 0.0), ("b", -180.0, 0.01), ("c", 12.0, 90.0), ("d", -100.0, 89.9), ("e", 0.0, 0.0), ("f", 0.0, 0.0), ("g", None, 1.0), ("h", 181.0, 1.0)]
    points += [(f"r{i}", float(x), float(y)) for i, (x, y) in enumerate(zip(rng.uniform(-180, 180, 150), rng.uniform(-90, 90, 150)))]
    points += [(f"s{i}", 10 + float(x), 50 + float(y)) for i, (x, y) in enumerate(rng.normal(0, 0.05, (60, 2)))]
    places = spark.createDataFrame(points, "id string, longitude double, latitude double")
    targets = [p for i, p in enumerate(points) if i < 8 or i % 3 == 0]

    def km(p, q):
        (a, b), (c, d) = np.radians(p[1:]), np.radians(q[1:])
        return 2 * 6371 * np.arcsin(np.sqrt(min(1, np.sin((d - b) / 2) ** 2 + np.cos(b) * np.cos(d) * np.sin((c - a) / 2) ** 2)))

    on_earth = lambda p: p[1] is not None and abs(p[1]) <= 180
    want = {p[0]: min((round(km(p, q), 6), q[0]) for q in targets if on_earth(q) and q[0] != p[0]) if on_earth(p) else None for p in points}
    got = nearest_place(places, places.where(F.col("id").isin([t[0] for t in targets]))).collect()
    assert {r.id: (round(r.distance_km, 6), r.nearest_id) if r.nearest_id else None for r in got} == want
    alone = nearest_place(places.where("id IN ('a', 'b')"), places.where("id = 'a'")).collect()
    assert {r.id: r.nearest_id for r in alone} == {"a": None, "b": "a"}


@pytest.mark.parametrize("most", [0, 1000])
def test_rows_not_in_another_table(spark, monkeypatch, most):
    from portolan.operators import common

    monkeypatch.setattr(common, "MOST_BROADCAST", most)
    # Nulls in different columns give equal hashes but are different keys.
    rows = spark.createDataFrame([("a", None, 1), (None, "a", 2), (None, None, 3), ("b", "c", 4)], "x string, y string, n int")
    known = spark.createDataFrame([("a", None), (None, None), ("d", "e")], "x string, y string")
    assert {r.n for r in common.not_in(rows, known, ["x", "y"]).collect()} == {2, 4}
    assert common.common_keys(rows, known, ["x", "y"]).columns == [common.KEY_HASH]  # all that is compared at first


def test_quantiles_spread_many_values_over_more_tasks(spark, monkeypatch):
    from portolan.operators import quantiles

    monkeypatch.setattr(quantiles, "VALUES_PER_TASK", 10)
    before, seen = spark.conf.get(quantiles.PARTITIONS), []
    keep = quantiles.tasks_for
    monkeypatch.setattr(quantiles, "tasks_for", lambda s, n: seen.append(n) or keep(s, n))
    got = exact_quantiles(spark.range(1001), "id", {"q50": 0.5}).first()
    assert (got.n, got.q50, seen) == (1001, 500.0, [1001])
    with keep(spark, 1001):
        assert int(spark.conf.get(quantiles.PARTITIONS)) >= 101
    assert spark.conf.get(quantiles.PARTITIONS) == before


def test_large_pieces_outlast_replaced_rows(spark, monkeypatch):
    from portolan.operators import merge

    monkeypatch.setattr(merge, "SMALL_PIECE", 10)
    table = new_run_dir(spark, "merge-replaced") + "/t.parquet"
    rows = lambda keys, mon: spark.createDataFrame([(k, mon) for k in keys], "k int, mon int")
    merge_latest(spark, table, rows([None, *range(99)], 1), "k", ["mon"], part=F.col("mon"))
    merge_latest(spark, table, rows([None, 3, 200], 2), "k", ["mon"], part=F.col("mon"))
    merge_latest(spark, table, rows([3, 4], 3), "k", ["mon"], part=F.col("mon"))
    months = lambda merge=None: {r.k: r.mon for r in read_merged(spark, table, merge).collect()}
    want = {k: 1 for k in range(99)} | {None: 2, 3: 3, 4: 3, 200: 2}
    assert (1, 1, 100) in _pieces(spark, table)  # not written again for three rows
    assert months() == want and read_merged(spark, table).count() == 101
    assert months(2) == want | {3: 2, 4: 1} and read_merged(spark, table, 2).count() == 101
    merge.replace_part(spark, table, 3, rows([3], 2), "k", F.col("mon"))
    assert months() == {k: m for k, m in want.items() if k != 4} | {3: 2}
    monkeypatch.setattr(merge, "MOST_BROADCAST", 3)  # a longer list of replaced rows is worked off
    merge_latest(spark, table, rows([5], 4), "k", ["mon"], part=F.col("mon"))
    assert (1, 5, 96) in _pieces(spark, table) and months()[5] == 4 and read_merged(spark, table).count() == 100
