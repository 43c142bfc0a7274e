"""WARC archives as a Spark data source, and archiving of web pages.

``spark.read.format("warc")`` plans partitions from the list of files, takes
over filters on the record headers, and reads the headers of a record before
anything else: the payload of a record that no filter lets through is skipped,
not decoded.  ``option("payload", "false")`` skips all payloads.

Written archives have each record compressed by itself, so that other tools can
jump to one.  Tasks write to a pending folder; only the files of the attempts
that Spark commits are moved to where readers look.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)

from steerage.llm.tables import read_table, shared_path, stored

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
ARROW_SCHEMA = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to",
                                                     "payload_digest")]
                         + [("payload_length", pa.int64()), ("payload", pa.binary())])
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
BATCH_BYTES = 8 << 20
PARTITION_BYTES = 64 << 20
REVISIT_FROM_BYTES = 100
#: What the format's standard calls a record whose payload is stored in another one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


class WarcFiles(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


def _file_system(path: str):
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def _skip(stream, size: int) -> None:
    while size > 0:
        got = len(stream.read(min(size, 1 << 20)))
        if not got:
            raise EOFError("the archive ends inside a record")
        size -= got


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.with_payload = str(options.get("payload", "true")).lower() != "false"
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        """Take over comparisons with header values; the others stay with Spark."""
        for test in filters:
            column = test.attribute[0] if len(getattr(test, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(test, EqualTo):
                self.tests.append((column, "in", (test.value,)))
            elif column in HEADERS and isinstance(test, In):
                self.tests.append((column, "in", tuple(test.value)))
            elif column in HEADERS and isinstance(test, StringStartsWith):
                self.tests.append((column, "starts", test.value))
            else:
                yield test

    def partitions(self):
        store, root = _file_system(self.path)
        files = [x for x in store.get_file_info(fs.FileSelector(root, recursive=True))
                 if x.is_file and x.size and not x.base_name.startswith(("_", "."))]
        packs, room = [], 0
        for info in sorted(files, key=lambda x: x.path):
            if info.size > room:
                packs.append([])
                room = PARTITION_BYTES
            packs[-1].append(info.path)
            room -= info.size
        return [WarcFiles(paths) for paths in packs] or [WarcFiles([])]

    def _wanted(self, record: dict) -> bool:
        return all(record[column] is not None and (record[column] in value if how == "in"
                                                   else record[column].startswith(value))
                   for column, how, value in self.tests)

    def read(self, partition):
        store, _ = _file_system(self.path)
        rows, size = [], 0
        for path in partition.paths:
            raw = store.open_input_stream(path, compression=None)
            stream = io.BufferedReader(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, 1 << 20)
            for record in self._records(stream):
                rows.append(record)
                size += len(record["payload"] or b"") + 500
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)

    def _records(self, stream):
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a record should begin here, not {line[:40]!r}")
            headers = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            length = int(headers["content-length"])
            record = {column: headers.get(name) for column, name in HEADERS.items()}
            given = headers.get("payload-length")
            record |= {"payload_length": int(given) if given else None, "payload": None}
            if not self._wanted(record):
                _skip(stream, length)
                continue
            if headers.get("content-type", "").startswith("application/http"):
                while line := stream.readline():
                    length -= len(line)
                    if not line.strip():
                        break
            if self.with_payload and record["record_type"] != "revisit":
                record["payload"] = stream.read(length)
            else:
                _skip(stream, length)
            if record["record_type"] != "revisit":
                record["payload_length"] = length
            yield record


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of one column, the text of a record, as ``.warc.gz`` files."""

    def __init__(self, path: str):
        self.path, self.pending = path, f"_pending-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, root = _file_system(self.path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        store.create_dir(f"{root}/{self.pending}")
        with store.open_output_stream(f"{root}/{self.pending}/{name}", compression=None) as out:
            for batch in iterator:
                for record in batch.column(0).cast(pa.binary()):
                    out.write(gzip.compress(record.as_py() + b"\r\n\r\n", 6, mtime=0))
        return WrittenFile(name)

    def commit(self, messages) -> None:
        store, root = _file_system(self.path)
        for message in messages:
            store.move(f"{root}/{self.pending}/{message.name}", f"{root}/{message.name}")
        self.abort(messages)

    def abort(self, messages) -> None:
        """Remove the pending folder, with what attempts that failed left there."""
        store, root = _file_system(self.path)
        if store.get_file_info(f"{root}/{self.pending}").type == fs.FileType.Directory:
            store.delete_dir(f"{root}/{self.pending}")


class WarcSource(DataSource):
    """``format("warc")``: reads ``.warc`` and ``.gz`` files below a folder, one row per record, and writes records."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options)

    def writer(self, schema, overwrite):
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def _record(body, digest) -> F.Column:
    """The text of a WARC record, without the two line ends behind it."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    urn = lambda key: F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body)
    revisits = F.col("refers_to").isNotNull()
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    block = F.when(revisits, F.lit("")).otherwise(http)
    return F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))), line("WARC-Date", now),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x1F]", "")),
        F.when(revisits, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", urn(F.col("refers_to"))),
                                  line("Payload-Length", F.octet_length(body).cast("string")))).otherwise(F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, revisit_from: int = REVISIT_FROM_BYTES) -> None:
    """Archive ``pages`` (page_id, url, html) as gzipped WARC files below ``path``.

    Of equal payloads of at least ``revisit_from`` bytes the one with the
    smallest page_id is kept as a response; the others refer to it.
    """
    bodies = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("body"))
    bodies = bodies.withColumn("digest", F.sha2("body", 256))
    large = bodies.where(F.octet_length("body") >= revisit_from).select("page_id", "digest")
    firsts = (large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    repeats = (large.join(stored(firsts, "repeated-payloads"), "digest").where("page_id <> refers_to").distinct())
    records = bodies.join(stored(repeats, "revisits"), ["page_id", "digest"], "left")
    pages.sparkSession.dataSource.register(WarcSource)
    records.select(_record(F.col("body"), F.col("digest")).alias("record")).write.format("warc").mode("append").save(path)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` and list the records as read back.

    Per page: page_id, payload_bytes, payload_digest, record_type, refers_to,
    target_uri.  A null html is an empty payload; empty and other short
    payloads are all responses.  Rows that repeat a page_id and its html are
    one record each, none a revisit of the other.  Other columns are ignored.
    """
    path = shared_path(pages.sparkSession, "archive")
    write_archives(pages, path)
    number = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    stays = F.col("payload").isNotNull()
    return read_archives(pages.sparkSession, path).select(
        number("record_id").alias("page_id"),
        F.when(stays, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stays, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", ""))
        .alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"), "target_uri")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC and list what the archives hold."""
    return archived_pages(read_table(spark, base_dir, "pages"))


PAGE_ARCHIVE_SQL = """
WITH bodies AS (SELECT page_id, coalesce(html, '') AS body, url FROM pages),
sized AS (SELECT page_id, strlen(body) AS payload_bytes, sha256(body) AS payload_digest,
                 min(page_id) OVER (PARTITION BY body) AS first_id FROM bodies)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN first_id END AS refers_to
FROM sized
"""
