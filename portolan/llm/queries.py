"""The corpus operators applied to the tables of one folder, with production settings.

Each function takes the session and the folder that holds `documents.parquet` and the
other tables, and returns one table over all of its rows.  Tokenizer files are read from
the folder `tokenizers`, by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import (
    byte_bpe,
    language,
    packing,
    quality,
    ranking,
    sharding,
    simhash,
    subwords,
    token_files,
    topk,
    toxicity,
    whitening,
)
from portolan.llm.rows import held_out
from portolan.session import join_path, new_run_dir, shared_dir

SHARDS = 40
WINDOW_TOKENS = 4096
END_ID = 2
TOXIC_FROM = 0.7
SHINGLE_WORDS = 4
VECTOR_SCALE = 256
NEIGHBOURS = 5
QUERY_EVERY = 50
COMPONENTS = 32
WHITENING_SCALE, WHITENING_SHIFT = 64, 1_000_000
ANSWERS = 10
GOOD_FROM = 0.7
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    shared_dir(spark)
    return spark.read.parquet(join_path(root, f"{table}.parquet"))


def vocabulary(name: str, tokenizers: str | None) -> str:
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training shard of each document, by bytes: shards are of near-equal size and equal
    texts stay together.  No hash ring is kept, so grown_shard is null."""
    placed = sharding.assign_shards(read(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic, learned from confirmed toxic ones and unlabelled text."""
    documents = read(spark, root, "documents")
    model = toxicity.learn(documents, read(spark, root, "labels"), ~held_out(F.col("doc_id")))
    scored = toxicity.score_documents(documents, *model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """The main language of each document and its share of the text."""
    documents = read(spark, root, "documents")
    model = language.learn(documents, ~held_out(F.col("doc_id")))
    found = language.identify(documents, *model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def pack_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed training sequences."""
    return pack(read(spark, root, "documents"), tokenizers)


def pack(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    pieces = packing.pack_documents(documents, vocabulary("word_bpe_49k.json", tokenizers), WINDOW_TOKENS, END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five other vectors with the highest inner product with every fiftieth vector."""
    vectors = topk.scaled_vectors(read(spark, root, "embeddings"), VECTOR_SCALE)
    return topk.search(vectors, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and its group of near duplicates."""
    groups = simhash.near_duplicates(read(spark, root, "documents"), SHINGLE_WORDS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def encode_bytes(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's byte-pair token ids and of the bytes they decode to."""
    encoded = byte_bpe.encode_and_decode(read(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken", tokenizers))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """The measures of each document and whether the quality rules keep it."""
    return quality.judge(read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_exclamations", "n_lines",
    )


def store_token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents' token ids to seekable files, reads them back and returns their place
    in the corpus and a checksum."""
    folder = new_run_dir(spark, "token-files")
    text = vocabulary("byte_bpe_50k.json", tokenizers)
    index = token_files.write_token_files(read(spark, root, "documents"), text, END_ID, folder)
    stored = token_files.read_token_files(spark, folder, index)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the leading principal components, scaled to unit variance: one row per
    vector and component, with the component's share of all variance and the error of the whole."""
    vectors = whitening.whole_vectors(read(spark, root, "embeddings"), WHITENING_SCALE, WHITENING_SHIFT)
    model = whitening.fit(vectors, COMPONENTS, WHITENING_SHIFT)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    shares = (model.variances / model.total_variance).tolist()
    rows = whitening.apply(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(s) for s in shares]).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return ranking.search(read(spark, root, "documents"), read(spark, root, "benchmark"), ANSWERS)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, learned from labelled ones."""
    documents, tested = read(spark, root, "documents"), held_out(F.col("doc_id"), 4, 2)
    model = subwords.learn(documents, read(spark, root, "labels"), "quality", ~tested)
    return subwords.score_documents(documents, *model).select(
        "doc_id", tested.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
