"""Exact duplicate documents by an exchange of compressed fingerprints.

Most documents of a corpus are unique, so their texts should not travel to
prove it.  Each partition sorts its 64-bit fingerprints and sends them,
Golomb-coded, to the owners of their hash ranges (a few bytes a document).
An owner answers every partition with a bitmap of the fingerprints that
another partition holds too.  Only documents so marked are suspects: their
texts are grouped by their full bytes, and the groups give the duplicates.

A fingerprint that one partition holds many times is sent once, and equal
texts are combined before the shuffle, so a text that makes up a third of the
corpus costs each partition one row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm import golomb
from steerage.llm.tables import read_table, shuffle_partitions, stored
from steerage.session import checkpoint_dir

TOP = np.uint64(1 << 63)


def _owner_bits(partitions: int) -> int:
    return max(1, (partitions - 1).bit_length())


def _unsigned(signed: pd.Series) -> np.ndarray:
    return signed.to_numpy(np.int64).view(np.uint64) ^ TOP


def duplicate_fingerprints(keys: DataFrame) -> DataFrame:
    """Of ``keys`` (part, doc_id, fingerprint), the rows whose fingerprint occurs more than once.

    ``part`` must be the partition that holds the row, as it is after a
    checkpoint; all rows of a part are one partition.
    """
    bits = _owner_bits(shuffle_partitions(keys.sparkSession))
    shift = np.uint64(64 - bits)

    def send(batches):
        parts, found = None, []
        for pdf in batches:
            if len(pdf):
                parts = pdf["part"].iloc[0]
                found.append(np.unique(_unsigned(pdf["fingerprint"])))
        if found:
            values = np.unique(np.concatenate(found))
            owners = (values >> shift).astype(np.int64)
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            rows = []
            for start, end in zip(starts, [*starts[1:], len(values)]):
                k, quotients, remainders = golomb.encode(values[start:end], int(owners[start]) << int(shift))
                rows.append((int(owners[start]), parts, int(end - start), k, quotients, remainders))
            yield pd.DataFrame(rows, columns=["owner", "part", "n", "k", "quotients", "remainders"])

    def answer(pdf: pd.DataFrame) -> pd.DataFrame:
        low = int(pdf["owner"].iloc[0]) << int(shift)
        lists = [golomb.decode(r.n, r.k, r.quotients, r.remainders, low) for r in pdf.itertuples()]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[counts > 1]
        bitmaps = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in lists]
        return pd.DataFrame({"part": pdf["part"], "owner": pdf["owner"], "bitmap": bitmaps})

    def mark(own: pd.DataFrame, bitmaps: pd.DataFrame) -> pd.DataFrame:
        fingerprints = _unsigned(own["fingerprint"])
        values, back, counts = np.unique(fingerprints, return_inverse=True, return_counts=True)
        sizes = np.bincount((values >> shift).astype(np.int64), minlength=1 << bits)
        ends = np.cumsum(sizes)
        shared = np.zeros(len(values), bool)
        for row in bitmaps.itertuples():
            end, n = ends[row.owner], sizes[row.owner]
            shared[end - n:end] = np.unpackbits(np.frombuffer(row.bitmap, np.uint8), count=n).astype(bool)
        return own.loc[(shared | (counts > 1))[back], ["doc_id", "fingerprint"]]

    sent = keys.select("part", "fingerprint").mapInPandas(
        send, "owner long, part long, n long, k int, quotients binary, remainders binary")
    answers = sent.groupBy("owner").applyInPandas(answer, "part long, owner long, bitmap binary")
    return keys.select("part", "doc_id", "fingerprint").groupBy("part").cogroup(
        answers.groupBy("part")).applyInPandas(mark, "doc_id long, fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; null counts as the empty text.  The
    largest doc_id of a group stays.  Rows that repeat a doc_id count in
    group_size, and all rows of the id that stays are marked kept.  Columns
    other than doc_id and text are ignored.  A null doc_id never outranks
    another; where a whole group has none, keep_id is null and all are kept.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keys = texts.select(F.spark_partition_id().cast("long").alias("part"), "doc_id",
                        F.xxhash64("text").alias("fingerprint"),
                        F.unhex(F.sha2("text", 256)).alias("digest")).checkpoint()
    suspects = stored(duplicate_fingerprints(keys).select("doc_id").distinct(), "suspects")
    suspect_texts = texts.join(suspects, texts.doc_id.eqNullSafe(suspects.doc_id), "left_semi")
    groups = (suspect_texts.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    found = keys.join(stored(groups, "equal-texts"), "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, and which of them stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))


DOCUMENT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
