"""From raw documents to training tokens.

Documents of poor quality go, then exact copies, then near copies; what is
left is mixed from its sources to target weights and encoded.  Each stage gets
all that the one before it kept, and writes its result to shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm import exact_dedup, ngram_quality, simhash, source_mix, word_bpe
from steerage.llm.tables import read_table, stored


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``; rows without an id stand and fall together.

    The ids grow with the documents, so they are never broadcast.
    """
    ids = stored(ids.select(F.col("doc_id").alias("kept_id")).distinct(), "kept-ids").hint("merge")
    return docs.join(ids, docs.doc_id.eqNullSafe(ids.kept_id), "left_semi")


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike their language."""
    return _only(docs, ngram_quality.judge_quality(docs).where("kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text; of rows that repeat a doc_id and its text, one stays."""
    return _only(docs, exact_dedup.exact_duplicates(docs).where("kept")).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return _only(docs, simhash.near_duplicates(docs).where("doc_id <=> component_id"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and sample documents so that the sources reach their target weights."""
    copies = source_mix.mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    copies = stored(copies.where("copies > 0"), "copies").hint("merge")
    documents = docs.select(F.struct("*").alias("document"))  # whose columns may have any names
    mixed = documents.join(copies, F.col("document.doc_id").eqNullSafe(F.col("mixed_id")))
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with a digest of what they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY)
    decoded = word_bpe.decode_documents(word_bpe.encode_documents(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the documents below ``base_dir`` through all stages."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
