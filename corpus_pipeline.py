"""From raw documents to packed training sequences, in four stages.

Each stage is a function of (session, documents, folder of the tables).  Its result
is written as Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import language, quality, simhash
from portolan.llm.queries import SHINGLE_WORDS, pack, read
from portolan.llm.rows import held_out
from portolan.session import join_path, new_run_dir

MAIN_SHARE = 0.5


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that meet every quality rule."""
    return quality.keep_good(docs)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents of which one known language makes up at least half."""
    model = language.learn(docs, ~held_out(F.col("doc_id")))
    found = language.identified(F.col("text"), *model)
    return docs.where(found["score"] >= MAIN_SHARE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one(docs, SHINGLE_WORDS)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into token sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("language ID", keep_clear_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; the tables between them lie in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
