"""The corpus jobs against plain re-computations, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from steerage.llm import (components, exact_dedup, golomb, main_text, ngram_quality, secret_scan,
                          simhash, source_mix, url_rules, warc, word_bpe)

DOCUMENTS = "doc_id long, text string, lang string, source string, part string, size string, of string, n string"
PAGES = "page_id long, url string, html string, key string, body string, slice string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), word_bpe.VOCABULARY)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, nulls, blanks, a repeated row and a long text."""
    draw = random.Random(3)
    words = ["the", "Of", "river", "stone", "light", "É", "naïve", "42", "end.", "(so)", "x#y", "winter"]
    plain = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(40)]
    long = " ".join(draw.choices(words, k=30_000))
    return [*plain, plain[3], plain[3], plain[5] + " more", None, "", " \t\n ", "one", "one", "ONE", long, long + " z"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "c"][i % 4], "x", "y", "z", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], DOCUMENTS).repartition(3)


@pytest.mark.parametrize("job", [warc.archived_pages, main_text.extract_main_text, lambda pages: url_rules.judge_urls(
    pages, pages.sparkSession.createDataFrame(url_rules.RULES, "verdict string, host string, path string"))])
def test_empty_and_odd_pages(spark, job):
    assert job(spark.createDataFrame([], PAGES)).count() == 0
    rows = [(1, None, None, "a", "b", "c"), (2, "no scheme", "", "a", "b", "c"), (3, "http://", "<p>x", "a", "b", "c"),
            (3, "http://", "<p>x", "a", "b", "c")]
    assert sorted(r.page_id for r in job(spark.createDataFrame(rows, PAGES)).collect()) == [1, 2, 3, 3]


def test_golomb_codes_round_trip():
    draw = np.random.default_rng(1)
    for size, top in ((1, 10), (5, 5), (1000, 1 << 62), (3000, 4000)):
        values = np.unique(draw.integers(0, top, size, dtype=np.uint64)) + np.uint64(1 << 63)
        assert (golomb.decode(len(values), *golomb.encode(values, 1 << 63), 1 << 63) == values).all()


def test_exact_duplicates(docs, texts):
    found = {row.doc_id: row for row in exact_dedup.exact_duplicates(docs).collect()}
    groups = Counter([*(t or "" for t in texts), texts[7]])
    for i, text in enumerate(texts):
        last = max(j for j, other in enumerate(texts) if (other or "") == (text or ""))
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (last, groups[text or ""], i == last)
        assert found[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_components_of_a_long_chain_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 200), (7, 3)]
    found = dict(components.connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 140), 100)}


def plain_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_links_what_brute_force_links(docs, texts):
    found = {row.doc_id: row for row in simhash.near_duplicates(docs).collect()}
    bits = [plain_simhash(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{b:016x}" for b in bits]
    names = list(range(len(texts)))
    for _ in texts:
        names = [min(names[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 4) for i in names and
                 range(len(texts))]
    assert [found[i].component_id for i in range(len(texts))] == names


def test_links_inside_crowded_cells():
    draw = np.random.default_rng(2)
    bits = np.uint64(12345) ^ (np.uint64(1) << draw.integers(0, 64, 60, dtype=np.uint64))
    a, b = simhash.cell_links(np.zeros(60, np.int64), np.concatenate([bits[:59], ~bits[59:]]), 4)
    assert set(a) | set(b) == set(range(59)) and len(a) < 60


def test_mix_reaches_targets_and_repeats_itself(docs):
    rows = source_mix.mix_sources(docs).collect()
    assert sorted(rows) == sorted(source_mix.mix_sources(docs.repartition(7)).collect())
    assert all(row.taken == row.copies * row.size and row.copies <= 2 for row in rows)
    total = sum(row.size for row in rows)
    targets = {row.source_size: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(target <= 2 * size + 1e-6 for size, target in targets.items())


def test_mix_fills_every_source(spark):
    draw = random.Random(9)
    # Many short documents, some long ones, and one that is a quarter of its source.
    sizes = [(s, draw.choice([1, 5, 40, 900])) for s in "abcde" for _ in range(80)] + [("b", 6000), (None, 7), (None, 7)]
    rows = [(i % 390, "w " * size, source) for i, (source, size) in enumerate(sizes)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert Counter((r.doc_id, r.size) for r in mixed) == Counter((i, len(t) // 2) for i, t, _ in rows)
    for target, size in {(r.target, r.source_size) for r in mixed}:
        own = [r for r in mixed if (r.target, r.source_size) == (target, size)]
        missing = target - sum(r.taken for r in own)
        left_out = [r.size for r in own if r.copies < max(r.copies for r in own)]
        assert -1e-6 <= missing < max(0.001 * target, min(left_out, default=1e-6))


def test_long_documents_are_sampled_less_often(spark):
    rows = [(i, "w " * (10 if i % 2 else 100), "a") for i in range(2000)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    short, long = (sum(r.copies - 1 for r in mixed if r.size == size) / 1000 for size in (10, 100))
    # Odds of inclusion are inverse to length.
    assert short / (1 - short) == pytest.approx(10 * long / (1 - long), rel=0.4)


def test_kneser_ney_probabilities_add_up(docs):
    table = ngram_quality.count_ngrams(docs.select(F.coalesce("text", F.lit("")).alias("text"))).toPandas()
    model = ngram_quality.WordModel(table["gram"].to_numpy(), table["n"].to_numpy()).spelling
    for context in (0, int(table["gram"].iloc[0]) >> 6, 63 * 64 + 5):
        assert (10 ** model.score(context * 64 + np.arange(64))).sum() == pytest.approx(1, abs=1e-6)


def test_text_counts():
    assert ngram_quality.text_counts("a b c\n \na b c d #\na b c") == (11, 11, 1, 1, 9)
    assert ngram_quality.text_counts("") == (0, 0, 0, 0, 0)


def test_tokens_equal_those_of_the_library(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    odd = ["<|endoftext|> it's ΑΣ İx y é ́a", "don't<|startoftext|>", "\x85 \x1c a b"]
    more = docs.sparkSession.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    every = docs.select("doc_id", "text").union(more)
    for row in word_bpe.decode_documents(word_bpe.encode_documents(every, VOCABULARY), VOCABULARY).collect():
        text = odd[row.doc_id - 1000] if row.doc_id >= 1000 else texts[row.doc_id]
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_archives_filter_by_header_and_skip_payloads(spark, tmp_path):
    body = "<p>" + "é" * 100
    rows = [(1, "http://a/1", body), (2, "http://a/2", body), (3, "http://b/3", "WARC/1.0\r\n\r\n"), (4, None, None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/files")
    records = warc.read_archives(spark, f"{tmp_path}/files")
    assert {bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()} == {
        body, rows[2][2], ""}
    assert [r.refers_to for r in records.where("record_type = 'revisit'").collect()] == ["<urn:page:1>"]
    assert records.where(F.col("target_uri").startswith("http://a/")).count() == 2
    files = sorted(tmp_path.glob("files/*"))
    assert files and all(file.name.endswith(".warc.gz") for file in files)
    members = b"".join(file.read_bytes() for file in files).split(b"\x1f\x8b\x08\x00")[1:]
    assert len(members) == len(rows)  # one for each record
    for member in members:
        record = gzip.decompress(b"\x1f\x8b\x08\x00" + member)
        assert record.startswith(b"WARC/1.0\r\n") and record.endswith(b"\r\n\r\n")
        assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", record)
        assert (b"WARC-Profile: http" in record) == (b"WARC-Type: revisit" in record)
    heads = warc.read_archives(spark, f"{tmp_path}/files", payload=False).collect()
    assert {r.payload for r in heads} == {None} and sorted(r.payload_length for r in heads) == [0, 12, 203, 203]


def test_secrets_are_told_from_look_alikes(spark):
    """All values here are made up."""
    draw = random.Random(4)
    code = lambda n, of="0123456789abcdef": "".join(draw.choices(of, k=n))
    rows = [(i, f'so the token = "{code(40)}" and mail {code(9, "abcdef")}.12@mail.example.com or 4111111111111{i:03d}')
            for i in range(60)]
    found = secret_scan.scan_secrets(spark.createDataFrame([*rows, (99, None)], "doc_id long, text string")).collect()
    assert Counter((r.name, r.is_secret) for r in found) == {("token", True): 60, ("", False): 120}
    assert secret_scan.scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_main_text_under_other_names(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    trees = main_text.fit_trees(pages.select("page_id", "html"))
    story = "The long story of a town by the river goes on with many words about life. " * 4
    page = (f"<body><div class=menu><a href=1>One</a></div><div class='post-content'><p>{story}<p>{story}</div>"
            f"<div id=comments><p>{story}</p></div><footer>&copy; us</footer>")
    nodes, blocks = main_text.read_page(page)
    kept = main_text.kept_nodes(nodes, main_text.main_odds(trees, main_text.node_features(nodes)))
    assert [kept[node] for node, _ in blocks] == [False, True, True, False, False]


@pytest.mark.parametrize("job, table, sql", [
    (exact_dedup.document_duplicates, "documents", exact_dedup.DOCUMENT_DUPLICATES_SQL),
    (url_rules.page_url_verdicts, "pages", url_rules.PAGE_URL_VERDICTS_SQL),
    (warc.page_archive, "pages", warc.PAGE_ARCHIVE_SQL)])
def test_reference_sql(spark, sf001, job, table, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf001}/{table}.parquet'")
    expected = con.execute(sql)
    names = [column[0] for column in expected.description]
    assert sorted(map(str, map(tuple, job(spark, sf001).select(*names).collect()))) == sorted(
        map(str, expected.fetchall()))
