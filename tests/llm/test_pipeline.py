"""The corpus pipeline on a small table made up for the test: which documents each stage keeps."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from steerage.llm.tables import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies int, kept boolean"


def test_stages_keep_what_they_should(spark):
    draw = random.Random(12)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(400)]
    plain = [" ".join(draw.choices(words, k=400)) for _ in range(60)]
    texts = [*plain, plain[0], plain[0], plain[1] + " more", "too short", "go on " * 200, None, ""]
    rows = [(i, text, "en", "ab"[i % 2], None, 5, None) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3], (None, plain[5] + " x y", None, None, None, None, None)], COLUMNS)
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        left[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())
        if name != "tokens":
            assert docs.columns == [column.split()[0] for column in COLUMNS.split(", ")]
    quality = set(left["quality"])
    assert not quality & {63, 64, 65, 66} and len(quality & set(range(60))) >= 57
    assert set(left["exact copies"]) == quality - {0, 60} and set(left["exact copies"].values()) == {1}
    assert not {1, 62} <= set(left["near copies"]) and len(left["near copies"]) >= len(left["exact copies"]) - 2
    assert set(left["source mix"]) <= set(left["near copies"]) and max(left["source mix"].values()) == 2
    assert left["tokens"] == left["source mix"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
    assert docs.isEmpty()
