"""The word model of the quality rules, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from steerage.llm import ngram_quality

TEXTS = ["The cat  sat\non the mat", "", " \t ", "the", "Größe \U0001F600 x" + "y" * 5000, "mat ", "İstanbul the\vcat"]


def fitted(texts):
    data, lengths = ngram_quality.code_points(texts)
    keys = np.concatenate([ngram_quality.ngrams(data, lengths),
                           ngram_quality.FIRST_WORD + ngram_quality.words(data, lengths)[0]])
    return ngram_quality.WordModel(*np.unique(keys, return_counts=True))


def test_words_are_those_of_each_text():
    data, lengths = ngram_quality.code_points(TEXTS)
    hashes, starts, ends = ngram_quality.words(data, lengths)
    found = ["".join(map(chr, data[a:b])) for a, b in zip(starts, ends)]
    assert found == [word for text in TEXTS for word in text.lower().split()]
    assert len(set(zip(found, hashes))) == len(set(found)) == len(set(hashes))
    alone = [ngram_quality.words(*ngram_quality.code_points([word]))[0][0] for word in found]
    assert alone == hashes.tolist()


def test_losses_do_not_depend_on_the_block():
    model = fitted(TEXTS)
    together = model.losses(TEXTS)
    assert np.allclose(together, [model.losses([text])[0] for text in TEXTS])
    assert together[1] == together[2] == 0 and np.isfinite(together).all()


def test_long_new_words_cost_by_their_length():
    model = fitted(TEXTS)
    short, long = model.losses(["qz" * 2000, "qz" * 4000])
    assert 1.9 < long / short < 2.1


def test_odd_words_in_ordinary_letters_are_rejected(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("aeinorst", k=draw.randint(3, 9))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=150)) for _ in range(80)]
    odd = [" ".join("".join(draw.choices("aeinorst", k=draw.randint(3, 9))) for _ in range(150)) for _ in range(4)]
    rows = [(i, text, "en") for i, text in enumerate(texts + odd)]
    judged = ngram_quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    kept = {row.doc_id for row in judged if row.kept}
    assert len(kept & set(range(80))) >= 78 and not kept & set(range(80, 84))


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_each_text_counts_once(spark, broadcast_bytes):
    texts = ["a b", "", "c", "A b"] + ["copied text"] * 50 + ["", "c"]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("text_key", F.xxhash64("text"))
        found = [row.text for row in ngram_quality.distinct_texts(rows).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(found) == sorted(set(texts))
