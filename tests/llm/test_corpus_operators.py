"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows.

All texts here are invented for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from portolan.llm import byte_bpe, language, packing, quality, quotes, sharding, simhash, token_files, topk, toxicity
from portolan.llm.queries import vocabulary
from portolan.session import new_run_dir

ODD_TEXTS = [
    None, "", "   ", "\n\n\t", "one", "a  b   c \n\n d", "it's  don't 've", "Straße, çà! 日本 語", "x   y", "a\x0b  b",
    "same words again. " * 40, "same words again. " * 40, "<|endoftext|> plain", "word " * 6000, "é" * 5000,
]


def documents(spark, texts):
    # Extra columns whose names the operators use themselves.
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, size long").repartition(3)


def words(rng, stems, n):
    return " ".join(rng.choice(stems) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD_TEXTS)


def test_cuts_are_minimax_and_even():
    rng = random.Random(5)
    for _ in range(200):
        sizes = [rng.choice([1, 2, 3, 50]) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 5)

        def best(at, left):
            if left == 1 or at == len(sizes):
                return sum(sizes[at:])
            return min(max(sum(sizes[at:k]), best(k, left - 1)) for k in range(at, len(sizes) + 1))

        cuts = [0, *sharding.contiguous_cuts(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and len(cuts) == shards + 1
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(0, shards)


def test_shards_keep_equal_texts_and_number_rows(spark, odd):
    got = sharding.assign_shards(odd, 4).toPandas()
    assert sorted(got.doc_id) == list(range(len(ODD_TEXTS)))
    assert (got.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert sharding.assign_shards(odd.limit(0), 4).count() == 0


def test_packing_keeps_every_token_in_order(spark, odd):
    from tokenizers import Tokenizer

    text = vocabulary("word_bpe_49k.json", None)
    tokenizer = Tokenizer.from_str(text)
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(odd, text, 256, 2).collect()
    lengths = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0)
        lengths[r.sequence_id] = r.offset + r.length
    assert max(lengths.values()) <= 256
    for i, t in enumerate(ODD_TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), np.uint32)
        assert ids.tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
    assert packing.pack_documents(odd.limit(0), text, 256, 2).count() == 0


def test_cuts_of_a_stream_cost_least():
    rng = random.Random(2)
    for _ in range(100):
        at = sorted({0, *rng.sample(range(1, 40), 12)})
        at = np.array([a for k, a in enumerate(at)] + [40])
        if np.diff(at).max() > 10:
            continue
        penalty = np.array([rng.choice([0, 2, 5]) for _ in at])
        cost = {0: 0}
        for j in range(1, len(at)):
            cost[j] = min(cost[i] + 10 - (at[j] - at[i]) + penalty[j] for i in range(j) if at[j] - at[i] <= 10)
        cuts = packing.best_cuts(at, penalty, 10)
        where = {int(a): k for k, a in enumerate(at)}
        assert sum(10 - (b - a) + penalty[where[b]] for a, b in zip(cuts, cuts[1:])) == cost[len(at) - 1]


def test_sentence_ends_are_cut_before_clause_ends():
    from tokenizers import Tokenizer

    text = vocabulary("word_bpe_49k.json", None)
    ids = Tokenizer.from_str(text).encode("one two three. four five, six seven eight nine ten", add_special_tokens=False)
    ends = packing.end_penalties(text)[ids.ids]
    cuts = packing.best_cuts(*packing.candidate_cuts(np.array([0]), ends, len(ends) - 1), len(ends) - 1)
    assert cuts == [0, ids.tokens.index(".</w>") + 1, len(ends)]


def test_byte_pairs_equal_the_merges(spark, odd):
    import tiktoken

    text = vocabulary("byte_bpe_50k.tiktoken", None)
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(text), special_tokens={})
    for r in byte_bpe.encode_and_decode(odd, text).collect():
        t = ODD_TEXTS[r.doc_id] or ""
        assert r.ids == reference.encode_ordinary(t) and bytes(r.decoded).decode() == t
    pairs = byte_bpe.PairEncoder(byte_bpe.read_ranks(text))
    rng = random.Random(4)
    for _ in range(3000):
        piece = bytes(rng.choice(b"aaabtheinor sn1!\xc3\xa9") for _ in range(rng.randint(1, 25)))
        assert pairs.encode(piece) == reference._encode_single_piece(piece)


def test_token_files_give_single_documents(spark, odd):
    from tokenizers import Tokenizer

    text, folder = vocabulary("byte_bpe_50k.json", None), new_run_dir(spark, "token-files-test")
    tokenizer = Tokenizer.from_str(text)
    tokenizer.encode_special_tokens = True
    index = token_files.write_token_files(odd, text, 2, folder)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, folder, index).collect()}
    start = 0
    for i, t in enumerate(ODD_TEXTS):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(bytes(rows[i].ids), np.uint32).tolist() == ids
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids))
        start += len(ids)
    one = token_files.read_token_files(spark, folder, index.where("doc_id = 7")).collect()
    assert one == [rows[7]]


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    bits = set(base.tolist())
    for _ in range(400):  # chains and clusters a few bits wide
        b = int(rng.choice(list(bits)[:60]))
        for k in rng.choice(64, rng.integers(1, 6), replace=False):
            b ^= 1 << int(k)
        bits.add(b)
    values = np.array(sorted(bits), np.uint64)
    group = {int(v): int(v) for v in values.view(np.int64)}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, v in enumerate(values):
        for w in values[i + 1 :][np.bitwise_count(values[i + 1 :] ^ v) <= 4]:
            a, b = find(int(v.view(np.int64))), find(int(w.view(np.int64)))
            group[max(a, b)] = min(a, b)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "bits long")
    links = simhash.near_links(df)
    got = {r.node: r.component for r in simhash.components_of_edges(links).collect()}
    assert all(got.get(v, v) == find(v) for v in group)
    monkeypatch.setattr(simhash, "BLOCK", 7)  # keys with many fingerprints are compared block by block
    for most in (simhash.MOST_BROADCAST, 0):
        monkeypatch.setattr(simhash, "MOST_BROADCAST", most)
        got = {r.node: r.component for r in simhash.components_of_edges(simhash.near_links(df)).collect()}
        assert all(got.get(v, v) == find(v) for v in group)


def test_near_duplicate_documents(spark, odd):
    got = {r.doc_id: r for r in simhash.near_duplicates(odd, 4).collect()}
    assert [got[i].component_id for i in (0, 1, 2, 3)] == [0] * 4 and got[0].bits == 0
    assert got[10].component_id == got[11].component_id == 10
    kept = simhash.keep_one(odd.unionByName(odd), 4)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in got.values()})
    assert kept.columns == odd.columns
    rows = [(None, "one text about cats"), (None, "another on rivers and boats"), (7, "one text about cats"), (7, "bread is baked at dawn")]
    kept = simhash.keep_one(spark.createDataFrame(rows + rows, "doc_id long, text string"), 4)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:], key=str)
    assert simhash.near_duplicates(odd.limit(0), 4).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(600, 8)) * rng.choice([0.1, 1, 6], (600, 1))
    vectors[50:60] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    scaled = topk.scaled_vectors(df, 256)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.search(scaled, F.col("vec_id") % 7 == 0, 5).collect()}
    whole = np.floor(vectors * 256)
    want = {}
    for q in range(0, 600, 7):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        want |= {(q, k + 1): (int(i), int(scores[i])) for k, i in enumerate(best)}
    assert got == want
    monkeypatch.setattr(topk, "QUERY_BLOCK", 20)  # several blocks of queries
    again = topk.search(scaled, F.col("vec_id") % 7 == 0, 5).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in again} == want and len(again) == len(want)
    assert topk.search(topk.scaled_vectors(df.limit(0), 256), F.lit(True), 5).count() == 0


def test_search_among_long_vectors_is_exact(spark):
    rng = np.random.default_rng(4)
    vectors = [[int(v) for v in rng.integers(-3, 4, 3)] for _ in range(60)]
    vectors += [[int(v) * 2**20 + int(d) for v, d in zip(rng.integers(-9, 10, 3), rng.integers(-2, 3, 3))] for _ in range(60)]
    vectors += [vectors[70], vectors[70], [2**30, 0, 1], [2**30, 0, 0], [1, 0, 0]]  # ties, and one beyond double precision
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in topk.search(topk.scaled_vectors(df, 256), F.lit(True), 4).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for q, own in enumerate(vectors):
        scores = sorted((-min(sum(a * b for a, b in zip(own, v)) * 256**2, 2**63 - 1), i) for i, v in enumerate(vectors) if i != q)
        assert got[q] == {k: (i, -s) for k, (s, i) in enumerate(scores[:4], 1)}
    huge = spark.createDataFrame([(1, [1e300, 1.0]), (2, [1e300, 0.0]), (3, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert topk.search(topk.scaled_vectors(huge, 256), F.lit(True), 5).where("rank = 1").count() == 3


def test_search_among_zero_vectors_gives_the_smallest_ids():
    best = topk.TopK(np.array([0, 9]), np.array([[0.0, 0.0], [3.0, 4.0]]), np.array([0.0, 5.0]), 2)
    best.add_bucket(np.array([7, 8]), np.array([[1.0, 0.0], [2.0, 1.0]]))
    best.add_bucket(np.array([0, 4, 3, 5]), np.zeros((4, 2)))
    assert [[i for _, i in found] for found in best.found] == [[3, 4], [8]]


def test_quality_measures_and_rules(spark, odd):
    good = "The cat was here and it sat on the mat with a hat for all to see in the sun."
    texts = [good, good.replace(" ", " ### "), "the cat and " * 30, "zz qq " * 3 + "aa bb cc dd ee ff gg hh", None, "a b", good + "\n" + "x\n" * 20]
    got = {r.doc_id: r for r in quality.judge(documents(spark, texts)).collect()}
    assert [got[i].kept for i in range(7)] == [True, False, False, False, False, False, False]
    assert [got[i].base_failed for i in range(7)] == [False, False, True, False, True, True, True]
    assert got[2].n_repeat_words == 90 and got[0].n_repeat_words == 0 and got[6].n_dup_lines == 19
    assert [r.text for r in quality.keep_good(documents(spark, texts)).collect()] == [good]
    assert quality.judge(odd).count() == len(ODD_TEXTS)


STEMS = {"aa": ["lomi", "tura", "besk", "ondo"], "bb": ["xix", "queq", "wyrr", "zzax"], "cc": ["élan", "öhü", "ñaña", "çéç"]}


def test_fingerprints_are_bit_majorities(spark):
    from xxhash import xxh64_intdigest

    texts = ["One two THREE four five", "a b", "Ä ä", "x " * 300, None, " "]
    for r in simhash.fingerprints(documents(spark, texts), 4).collect():
        own = (texts[r.doc_id] or "").translate({i: i + 32 for i in range(65, 91)}).encode().split()
        shingles = [b" ".join(own[i : i + 4]) for i in range(max(len(own) - 3, 1))] if own else []
        hashes = [xxh64_intdigest(x, 42) for x in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert r.bits % 2**64 == want


def test_packing_over_several_blocks(spark, odd, monkeypatch):
    whole = packing.pack_documents(odd, vocabulary("word_bpe_49k.json", None), 256, 2).collect()
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 1_500)
    rows = packing.pack_documents(odd, vocabulary("word_bpe_49k.json", None), 256, 2).collect()
    ids = lambda found, i: b"".join(bytes(r.ids) for r in sorted(found, key=lambda r: r.start) if r.doc_id == i)
    assert all(ids(rows, i) == ids(whole, i) for i in range(len(ODD_TEXTS)))
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256


def test_empty_tables_give_empty_results(spark, odd):
    none, labels = odd.limit(0).withColumn("lang", F.lit("aa")), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_documents(none, *toxicity.learn(none, labels, F.lit(True))).count() == 0
    assert language.identify(none, *language.learn(none, F.lit(True))).count() == 0
    assert byte_bpe.encode_and_decode(none, vocabulary("byte_bpe_50k.tiktoken", None)).count() == 0
    assert quality.judge(none).count() == quality.keep_good(none).count() == 0
    assert quotes.build_conversations(none.withColumnRenamed("doc_id", "message_id")).count() == 0
    folder = new_run_dir(spark, "no-tokens")
    index = token_files.write_token_files(none, vocabulary("byte_bpe_50k.json", None), 2, folder)
    assert token_files.read_token_files(spark, folder, index).count() == 0


def test_one_row_of_each_group_keeps_all_its_columns(spark):
    rows = [(1, "one text about cats", 5), (2, "one text about cats", 6)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string, _text_hash int"), 4)
    assert [tuple(r) for r in kept.collect()] == rows[:1]


def test_folders_that_token_files_can_lie_in():
    assert token_files.arrow_uri("s3a://bucket/x") == "s3://bucket/x"
    assert token_files.arrow_uri("file:/tmp/x") == "file:///tmp/x" and token_files.arrow_uri("/tmp/x") == "/tmp/x"
    with pytest.raises(ValueError, match="token files"):
        token_files.arrow_uri("dbfs://x/y")


def test_languages_of_pure_and_mixed_texts(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, STEMS[lang], 60), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    rows += [(200, words(rng, STEMS["aa"], 300) + " " + words(rng, STEMS["bb"], 100), None), (201, None, "aa"), (202, "12 !", "bb"), (203, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(df, *language.learn(df, F.col("doc_id") < 60)).collect()}
    assert all(got[i].lang_pred == lang and got[i].score > 0.95 for i, _, lang in rows[60:90])
    assert got[200].lang_pred == "aa" and 0.6 < got[200].score < 0.9
    assert [(got[i].lang_pred, got[i].score) for i in (201, 202, 203)] == [("und", 0.0)] * 3
    assert {r.lang_pred for r in language.identify(df, *language.learn(df, F.lit(False))).collect()} == {"und"}


def test_toxicity_from_positive_and_unlabelled_texts(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        toxic = i % 9 == 0
        text = words(rng, [w + s for w in STEMS["aa"] for s in ("n", "sa", "ri")], 40)
        rows.append((i, text + (" vileword" + rng.choice(["s", "ed", "ing"]) if toxic else "")))
        if i % 2 == 0:
            labels.append((i, int(toxic)))
    rows += [(1000, None), (1001, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn(df, marks, F.col("doc_id") < 600)
    got = {r.doc_id: r.score for r in toxicity.score_documents(df, *model).collect()}
    assert all((got[i] > 0.7) == (i % 9 == 0) for i in range(600, 900))
    assert got[1000] == got[1001] < 0.1


def test_conversations_from_quotes(spark):
    rows = [
        (1, "First question\nwith two lines"),
        (2, "An answer\n> first  QUESTION\n> with two lines"),
        (3, "A reply to it\n> An answer\n> > First question\n> > with two lines"),
        (4, "Unrelated"), (5, "Partly\n> with two lines"), (6, None), (7, "> nobody wrote this"), (8, "Unrelated"), (None, "no id"),
    ]
    df = spark.createDataFrame(rows, "message_id long, text string")
    got = {r.message_id: r for r in quotes.build_conversations(df).collect()}
    assert {i: (r.conversation_id, r.parent_id, r.depth, r.position) for i, r in got.items() if i} == {
        1: (1, None, 0, 0), 2: (1, 1, 1, 1), 5: (1, 1, 1, 2), 3: (1, 2, 2, 3),
        4: (4, None, 0, 0), 6: (6, None, 0, 0), 7: (7, None, 0, 0), 8: (8, None, 0, 0),
    }
    assert (got[3].text, got[6].text, got[7].text) == ("A reply to it", None, "")


def test_toxicity_with_a_wide_vocabulary():
    rng = random.Random(4)

    def texts(n, toxic):  # made-up words: 2,000 harmless ones, 200 toxic ones
        spelled = lambda: [f"{rng.randrange(2000)}plain" for _ in range(30)] + [f"{rng.randrange(200)}vile" for _ in range(3 * toxic)]
        return [np.array(sorted(set().union(*(toxicity.word_features(w.encode()) for w in spelled()))), np.uint32) for _ in range(n)]

    weights, bias = toxicity.fit(texts(1500, True), texts(4000, False) + texts(200, True), 0.05)
    found = lambda some: np.mean([bias + weights[f].sum() > np.log(0.7 / 0.3) for f in some])
    assert found(texts(500, True)) > 0.95 and found(texts(500, False)) < 0.02


def parents(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts, 1)), "message_id long, text string")
    return {r.message_id: r.parent_id for r in quotes.link_quotes(df).collect()}


def test_same_words_in_several_threads_stay_apart(spark):
    got = parents(spark, [
        "Is it red?", "Thanks!\n> Is it red?", "Is it blue?", "Thanks!\n> Is it blue?",
        "Welcome\n> Thanks!\n> > Is it red?", "Bye\n> Thanks!\n> > Is it blue?", "Latest\n> Thanks!",
    ])
    assert got == {1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: 4, 7: 4}
    # One key over many partitions: each reply still finds the message just before it.
    got = parents(spark, ["Yes" if i % 2 == 0 else "No\n> Yes" for i in range(3000)])
    assert all(got[i] == (i - 1 if i % 2 == 0 else None) for i in got)


def test_deeper_quotes_link_where_the_first_level_is_unknown(spark):
    got = parents(spark, [
        "Is it red?", "Thanks!\n> Is it blue?", "Hello\n> > Is it red?", "Hello\n> lost words\n> > Is it red?",
        "Hello\n> Thanks!\n> > Is it red?",
    ])
    assert got == {1: None, 2: None, 3: 1, 4: 1, 5: 1}


def test_checksum_of_ids_is_that_of_the_bytes(spark):
    ids = np.array([1, 70000], "<u4").tobytes()
    row = spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(ids)


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(root + "/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        path = new_run_dir(spark, "stage-test")
        kept.write.parquet(path)
        before, docs = docs.count(), spark.read.parquet(path)
        assert 0.8 * before < docs.count() < before + 1
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
