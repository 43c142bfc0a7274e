"""Benchmark passages in documents against a search that compares every run of words."""

from __future__ import annotations

import hashlib
import random
import re

from steerage.llm.benchmark_overlap import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def every_run(docs, items, span=10):
    runs = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(span, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            runs.setdefault(tuple(words[i:i + size]), set()).add(item_id)
    rows = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for i in range(len(words)):
            for size in {len(run) for run in runs}:
                ids = runs.get(tuple(words[i:i + size]))
                if ids and i + size <= len(words):
                    hit.update(range(i, i + size))
                    found |= ids
        ids = sorted(str(i) for i in found if i is not None)
        rows.append((doc_id, len(words), len(hit), len(ids),
                     hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return rows


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def compare(spark, docs, items):
    found = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert in_order(found) == in_order(every_run(docs, items))


def test_equals_the_search_over_every_run(spark):
    rng = random.Random(3)
    vocabulary = ["a", "be", "Sea", "dog", "été", "x1", "日本"]  # few words, so that runs repeat by chance
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 6, 9, 10, 11, 25]) + 3)) for i in range(12)]
    items += [(50, text(6)), (51, text(8)), (52, items[0][1]), (0, text(14)), (None, text(12)), (53, None), (54, "!?")]
    docs = [(i, text(rng.randrange(0, 60))) for i in range(60)]
    docs += [(100 + i, f"{text(5)}, {item or ''}; {text(7)}") for i, (_, item) in enumerate(items)]
    docs += [(1, docs[1][1]), (1, items[3][1]), (None, items[4][1]), (None, None), (200, ""), (201, "... --- ...")]
    compare(spark, docs, items)


def test_repeated_words_and_long_texts(spark):
    items = [(1, "go " * 15), (2, "one two three four five six seven eight nine ten")]
    docs = [(1, "go " * 9), (2, "go " * 10), (3, "go " * 3000), (4, "far " * 40000 + items[1][1] + " far" * 40000),
            (5, "one two three four five six seven eight nine, TEN!"), (6, "two three four five six seven eight nine ten")]
    compare(spark, docs, items)


def test_single_words_as_items(spark):
    compare(spark, [(1, "a b c a"), (2, "c"), (3, None)], [(7, "a"), (8, "b c"), (9, "c a")])


def test_empty_tables(spark):
    assert [r.contaminated for r in benchmark_overlap(
        spark.createDataFrame([(1, "a b")], "doc_id long, text string"),
        spark.createDataFrame([], "item_id long, text string")).collect()] == [False]
    assert not benchmark_overlap(spark.createDataFrame([], "doc_id long, text string, span int, words int"),
                                 spark.createDataFrame([(1, "a b")], "item_id long, text string")).collect()
