"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from steerage.llm.spelling import choose_pivots, letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def every_pair(occurrences, min_length, min_count=2, ratio=10):
    n = {w: c for w, c in Counter(occurrences).items() if w is not None and len(w) >= min_length and c >= min_count}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if abs(len(a) - len(b)) < 2 and one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        first = min(others, key=lambda w: (-n[w], w), default=None)
        form[word] = first if first and n[first] >= ratio * n[word] else None
    rows = []
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return sorted(rows)


def compare(spark, occurrences, **settings):
    table = spark.createDataFrame([(w, 1, 2) for w in occurrences], "word string, n long, key int")
    assert sorted(map(tuple, spelling_variants(table, **settings).collect())) == every_pair(occurrences, **settings)


@pytest.mark.parametrize("min_length", [4, 7])
def test_equals_the_comparison_of_all_pairs(spark, min_length):
    rng = random.Random(min_length)
    occurrences = []
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randrange(3, 13)))
        occurrences += [word] * rng.choice([2, 30, 400])
        for _ in range(12):  # variants with one or two edits
            variant = word
            for _ in range(rng.choice([1, 1, 2])):
                at, how = rng.randrange(len(variant) + 1), rng.randrange(3)
                variant = variant[:at] + ("" if how == 0 else rng.choice("abcé")) + variant[at + (how != 1):]
            occurrences += [variant] * rng.choice([1, 2, 3, 40])
    compare(spark, occurrences, min_length=min_length)


def test_chains_ties_and_odd_words(spark):
    chain = ["letters"] * 2 + ["letterz"] * 20 + ["lettxrz"] * 200 + ["lexxxrz"] * 3
    same = ["aaaaaaa"] * 50 + ["aaaaaaaa"] * 5 + ["aaaaaaaaa"] * 500 + ["baaaaaa"] * 50 + ["caaaaaa"] * 5
    odd = [None, None, "", "short", "once-only-word", "x" * 5000, "x" * 5000, "x" * 4999, "x" * 4999]
    compare(spark, chain + same + odd, min_length=7)


def test_pivots_are_the_cheapest_disjoint_pair():
    rng = random.Random(5)
    for _ in range(300):
        places = sorted(rng.sample(range(9), rng.randrange(3, 7)))
        cost = [rng.randrange(20) for _ in range(9)]
        a, b = choose_pivots(places, cost)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x, y in combinations(places, 2) if y - x >= 2)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été d'ÉTÉ, Straßen2x\nÿÿ"), (2, None), (3, ""), (4, "日本 word")],
                                 "doc_id long, text string")
    found = [(r.doc_id, r.word) for r in letter_runs(docs).collect()]
    assert found == [(1, "Été"), (1, "d"), (1, "ÉtÉ"), (1, "straßen"), (1, "x"), (1, "ÿÿ"), (4, "word")]
    assert [r.word for r in letter_runs(docs, 4).collect()] == ["straßen", "word"]


def test_empty_table(spark):
    assert not spelling_variants(spark.createDataFrame([], "word string")).collect()
