"""Look up every distinct word of a corpus once and bring the answers back to the documents.

Exploding a corpus into one row per word multiplies its size.  Here documents
stay in chunks: a chunk numbers its distinct words by frequency and keeps its
documents as number sequences, compressed to about a byte and a half a word.
Only the distinct words travel, in one packed message per chunk and owner,
where the owner of a word follows from its hash.  An owner sees each of its
words once with the counts of all chunks, and answers each message in the
order of its words.  At last each chunk meets its answers.

A word that makes up a third of the corpus is one entry of each chunk.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from steerage.llm.tables import shared_path, shuffle_partitions

CHUNK_BYTES = 12 << 20
ROWS_AT_ONCE = 500  # whole documents to a worker; the default of 10,000 may be hundreds of megabytes
CHUNK_SCHEMA = ("chunk long, owner long, ids array<long>, marks array<boolean>, lengths array<long>, codes binary, "
                "words binary, counts binary")
ARROW_SCHEMA = pa.schema([
    ("chunk", pa.int64()), ("owner", pa.int64()), ("ids", pa.list_(pa.int64())), ("marks", pa.list_(pa.bool_())),
    ("lengths", pa.list_(pa.int64())), ("codes", pa.binary()), ("words", pa.binary()), ("counts", pa.binary())])


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers below 2^32, byte by byte position."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pack_words(words: list[bytes]) -> bytes:
    return zstandard.compress(b"\n".join(words), 3)


def unpack_words(data: bytes) -> list[bytes]:
    return zstandard.decompress(data).split(b"\n")


class _Chunk:
    def __init__(self):
        self.ids, self.marks, self.codes, self.size = [], [], [], 0
        self.table = defaultdict()
        self.table.default_factory = self.table.__len__

    def add(self, doc_id, mark: bool, text: bytes) -> None:
        words = text.split()
        self.codes.append(np.fromiter(map(self.table.__getitem__, words), np.int32, len(words)))
        self.ids.append(doc_id)
        self.marks.append(mark)
        self.size += len(text) + 100

    def rows(self, number: int, owners: int) -> Iterator[dict]:
        lengths = np.array([len(x) for x in self.codes])
        codes, n = np.concatenate(self.codes), len(self.table)
        order = np.argsort(-np.bincount(codes, minlength=n), kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        codes = rank[codes]
        yield {"chunk": number, "owner": None, "ids": self.ids, "marks": self.marks, "lengths": lengths,
               "codes": pack(codes)}
        counts = np.bincount(codes[np.repeat(np.array(self.marks), lengths)], minlength=n)
        words = list(self.table)
        words = [words[i] for i in order]
        owner = np.fromiter(map(zlib.crc32, words), np.int64, n) % owners
        by_owner = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=owners))
        for k, some in enumerate(np.split(by_owner, ends[:-1])):
            if len(some):
                some = np.array(sorted(some.tolist(), key=words.__getitem__))  # neighbours alike compress well
                yield {"chunk": number, "owner": k, "codes": pack(some), "counts": pack(counts[some]),
                       "words": pack_words([words[i] for i in some])}


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Store ``docs`` (doc_id, text bytes, mark) as chunks and their words.

    Words are what stands between ASCII white space.  Only documents with
    ``mark`` count in the words' counts.  Rows with an owner are messages of
    words, the others documents.
    """
    owners = shuffle_partitions(docs.sparkSession)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))

    def chunked(batches):
        from pyspark import TaskContext

        number, chunk = TaskContext.get().partitionId() << 32, _Chunk()
        slices = (batch.slice(at, 200) for batch in batches for at in range(0, len(batch), 200))  # few texts at once
        for some in slices:
            for doc_id, mark, text in zip(*(some.column(c).to_pylist() for c in ("doc_id", "mark", "text"))):
                chunk.add(doc_id, mark, text)
                if chunk.size >= CHUNK_BYTES:
                    for row in chunk.rows(number, owners):
                        yield pa.RecordBatch.from_pylist([row], ARROW_SCHEMA)
                    number, chunk = number + 1, _Chunk()
        if chunk.ids:
            for row in chunk.rows(number, owners):
                yield pa.RecordBatch.from_pylist([row], ARROW_SCHEMA)

    return _in_buckets(docs.select("doc_id", "mark", "text").mapInArrow(chunked, CHUNK_SCHEMA), owners)


def _in_buckets(chunks: DataFrame, buckets: int) -> DataFrame:
    """Store the chunks in buckets, so that they need no shuffle when they meet their answers.

    The table's entry in the catalog is only needed to read the buckets; its files stay.
    """
    spark, path = chunks.sparkSession, shared_path(chunks.sparkSession, "chunks")
    name = "chunks_" + path[-12:]
    chunks.write.bucketBy(buckets, "chunk").option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def gather_words(messages: pd.DataFrame) -> tuple[list[bytes], np.ndarray, list[np.ndarray]]:
    """An owner's distinct words, their counts, and for each message the places of its words."""
    table = defaultdict()
    table.default_factory = table.__len__
    places = [np.fromiter(map(table.__getitem__, words), np.int64, len(words))
              for words in map(unpack_words, messages["words"])]
    counts = np.zeros(len(table), np.int64)
    for place, more in zip(places, messages["counts"]):
        counts[place] += unpack(more)
    return list(table), counts, places


def word_messages(chunks: DataFrame) -> DataFrame:
    """The messages of ``chunks``; group them by owner."""
    return chunks.where("owner is not null").select("owner", "chunk", "codes", "words", "counts")


def ask_owners(chunks: DataFrame, answer: Callable[[list[bytes], np.ndarray], list[bytes]],
               with_words: bool = True) -> DataFrame:
    """Answer all messages: (chunk, codes, words, answers).  ``words`` are null without ``with_words``.

    ``answer`` gets distinct words and their counts over the corpus, and
    returns one answer for each word, without line ends.
    """
    def answered(pdf: pd.DataFrame) -> pd.DataFrame:
        words, counts, places = gather_words(pdf)
        answers = answer(words, counts)
        packed = [pack_words([answers[i] for i in place]) for place in places]
        return pdf[["chunk", "codes", "words"]].assign(answers=packed, **({} if with_words else {"words": None}))

    return word_messages(chunks).groupBy("owner").applyInPandas(
        answered, "chunk long, codes binary, words binary, answers binary")


def with_answers(chunks: DataFrame, answers: DataFrame, finish: Callable, schema: pa.Schema) -> DataFrame:
    """Bring chunks and answers together.

    ``finish(ids, marks, lengths, codes, words, answers)`` gets the documents
    of a chunk as one sequence of ``codes`` that index ``words`` (if they were
    asked for) and ``answers``, and yields columns of ``schema`` by name.
    """
    def finished(documents: pa.Table, replies: pa.Table) -> pa.Table:
        replies, out = [(unpack(row["codes"]), row) for row in replies.to_pylist()], []
        size = sum(len(codes) for codes, _ in replies)
        words, found = np.empty(size, object), np.empty(size, object)
        for codes, row in replies:
            if row["words"] is not None:
                words[codes] = unpack_words(row["words"])
            found[codes] = unpack_words(row["answers"])
        for row in documents.to_pylist():
            out.extend(finish(row["ids"], row["marks"], np.array(row["lengths"], np.int64), unpack(row["codes"]),
                              words, found))
        return pa.concat_tables([pa.Table.from_pydict(x, schema) for x in out] or [schema.empty_table()])

    documents = chunks.where("owner is null").select("chunk", "ids", "marks", "lengths", "codes")
    replies = answers.select("chunk", "codes", "words", "answers")
    return documents.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(
        finished, from_arrow_schema(schema))


def text_bytes(column: str = "text"):
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
