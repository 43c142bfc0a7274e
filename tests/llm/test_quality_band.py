"""The perplexity band of the quality rules, on texts made up for the tests."""

from __future__ import annotations

import random

from steerage.llm import ngram_quality


def test_copies_of_one_text_leave_the_band_alone(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=120)) for _ in range(60)]
    rows = [(i, text, "en") for i, text in enumerate(texts + [texts[0]] * 240)]
    judged = ngram_quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sum(row.kept for row in judged if 0 < row.doc_id < 60) >= 57
    assert all(row.kept for row in judged if row.doc_id == 0 or row.doc_id >= 60)
