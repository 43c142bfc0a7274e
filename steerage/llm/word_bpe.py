"""BPE encoding and decoding of a corpus through a table of its distinct words.

The vocabulary drops white space, and neither its normalisation nor its splits
reach across it, so the ids of a text are those of its words one after the
other.  Each distinct word is encoded once, wherever it stands, and its ids
are joined back by position.  Decoding looks every id up in the table of
pieces, which is as long as the vocabulary.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from steerage.llm.tables import read_table
from steerage.llm.word_exchange import ask_owners, chunk_documents, text_bytes, with_answers

VOCABULARY = "word_bpe_49k.json"
WORDS_AT_ONCE = 5000
ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("n_tokens", pa.int64())])


@lru_cache(1)
def _tokenizer(vocabulary: bytes):
    """One tokenizer for each Python worker; its threads would only take memory from other tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """(doc_id, ids, n_tokens) for every row of ``docs`` (doc_id, text).

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers, as
    the vocabulary's own library gives them without added special tokens.
    Null and empty texts have no ids.  Rows that repeat, and null doc_ids, are
    encoded one by one.  Other columns are ignored.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(words: list[bytes], counts: np.ndarray) -> list[bytes]:
        tokenizer, out = _tokenizer(vocabulary.value), []
        for start in range(0, len(words), WORDS_AT_ONCE):  # an encoding holds much besides the ids
            some = [w.decode() for w in words[start:start + WORDS_AT_ONCE]]
            out += [" ".join(map(str, x.ids)).encode() for x in tokenizer.encode_batch(some, add_special_tokens=False)]
        return out

    def join(ids, marks, lengths, codes, words, answers):
        numbers = np.array([*(np.array(x.split(), "<u4").tobytes() for x in answers), None], object)
        ends = np.cumsum(lengths)
        data = [b"".join(numbers[codes[start:end]].tolist()) for start, end in zip(ends - lengths, ends)]
        yield {"doc_id": ids, "ids": data, "n_tokens": [len(x) // 4 for x in data]}

    chunks = chunk_documents(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"),
                                         F.lit(False).alias("mark")))
    return with_answers(chunks, ask_owners(chunks, encode, with_words=False), join, ENCODED)


def decode_documents(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``decoded`` to ``encoded``: the pieces of its ``ids``, as the vocabulary's library joins them."""
    with open(vocabulary_file, "rb") as file:
        tokenizer = _tokenizer(file.read())
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    table = encoded.sparkSession.sparkContext.broadcast(names)
    columns = encoded.columns

    def decode(batches):
        pieces = np.array(table.value, object)
        for batch in batches:
            for start in range(0, len(batch), 100):
                some = batch.slice(start, 100)
                texts = [" ".join(pieces[np.frombuffer(ids, "<u4")].tolist())
                         for ids in some.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [*columns, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def document_tokens(spark: SparkSession, base_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    decoded = decode_documents(encode_documents(read_table(spark, base_dir, "documents"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
