"""Spelling variants: words one edit apart, grouped under their commonest form.

Words are compared by pivotal grams.  All bigrams have one order, rarest
first.  The prefix of a word is its three rarest bigrams (with ties), and its
pivots are the two of them that don't overlap and occur in the fewest words
together.  One edit spoils at most one pivot, and the other is then in the
prefix of the word it is compared with, or the same holds with the two words
swapped.  So pivots are joined to prefixes, not words to words.

A bigram alone would still bring thousands of words together.  But the edit
lies on one side of the surviving pivot, so the other side is equal, the pivot
stands at the same distance from that end of both words, and the join compares
the whole side.  Where that side is short, the edit lies either beyond the
sixth letter or before it, and what remains is compared too.  Each pair found
is then verified.

Words are counted before anything is compared, so a frequent word costs as
much as a rare one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerage.llm.tables import stored

#: Bigrams are counted in this many classes by their hash, whatever the alphabet.
CLASSES = 1 << 16
#: Letters that a compared side has at least, where the word has them.
SIDE = 6
LETTERS = r"[A-Za-z\x{C0}-\x{FF}]"


def letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Every run of Latin letters in the texts, A-Z in lower case: doc_id, word."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    # The outer form keeps Spark from searching each text twice.
    words = docs.select("doc_id", F.explode_outer(runs).alias("run")).where("run IS NOT NULL")
    return words.select("doc_id", F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                              "abcdefghijklmnopqrstuvwxyz").alias("word"))


def _gram_class(gram: Column) -> Column:
    return F.crc32(gram.cast("binary")) % CLASSES


def _gram_counts(words: DataFrame) -> np.ndarray:
    """How many bigrams of the distinct words fall in each class."""
    grams = words.select(F.explode_outer(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))).alias("gram"))
    counts = np.zeros(CLASSES, np.int64)
    for row in grams.groupBy(_gram_class(F.col("gram")).alias("class")).count().collect():  # at most CLASSES rows
        counts[row["class"]] = row["count"]
    return counts


def choose_pivots(places: Iterable[int], cost: list[int]) -> tuple[int, int]:
    """The two bigrams, of those at ascending ``places``, that don't overlap and cost least together.

    One pass: for each bigram the cheapest one that ends before it is known.
    """
    best, cheapest, waiting = None, None, []
    for place in places:
        waiting.append(place)
        while waiting[0] <= place - 2:
            ended = waiting.pop(0)
            if cheapest is None or cost[ended] < cost[cheapest]:
                cheapest = ended
        if cheapest is not None and (best is None or cost[cheapest] + cost[place] < cost[best[0]] + cost[best[1]]):
            best = (cheapest, place)
    return best


def _side_keys(word: str, place: int) -> Iterator[str]:
    """What words share that are equal up to the bigram at ``place`` and differ by one edit after it."""
    end = place + 2
    if end >= SIDE:
        yield word[:end]
    else:
        yield word[:SIDE]
        yield f"{word[:end]} {word[SIDE:]}"
        yield f"{word[:end]} {word[SIDE + 1:]}"


def pivot_keys(word: str, order: list[int], counts: list[int]) -> tuple[int, set[str], set[str]]:
    """The last place of the word's prefix in the order of bigrams, the keys of its pivots, and those of its prefix."""
    classes = [zlib.crc32(word[i:i + 2].encode()) % CLASSES for i in range(len(word) - 1)]
    ranks = [order[c] for c in classes]
    last = sorted(ranks)[2]
    prefix = [i for i, rank in enumerate(ranks) if rank <= last]
    pivots = choose_pivots(prefix, [counts[c] for c in classes])
    backwards, length = word[::-1], len(word)
    keys = {i: {*(f">{key}" for key in _side_keys(word, i)),
                *(f"<{key}" for key in _side_keys(backwards, length - i - 2))} for i in prefix}
    return last, keys[pivots[0]] | keys[pivots[1]], set().union(*keys.values())


def _keys(words: DataFrame) -> DataFrame:
    """One row per word and key: word, n, last, key, pivot."""
    counts = _gram_counts(words)
    order = np.empty(CLASSES, np.int64)
    order[np.argsort(counts, kind="stable")] = np.arange(CLASSES)
    orders, costs = order.tolist(), counts.tolist()

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                last, pivots, prefix = pivot_keys(word, orders, costs)
                rows += [(word, n, last, key, key in pivots) for key in prefix]
            yield pd.DataFrame(rows, columns=["word", "n", "last", "key", "pivot"])

    keys = words.mapInPandas(emit, "word string, n long, last int, key string, pivot boolean")
    return keys.withColumn("key", F.xxhash64("key"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n; all distinct) that one insertion, deletion or replacement turns into each other.

    Each pair comes in both directions: word, near, near_n.  Words need at
    least four letters; shorter ones have no three bigrams to choose from.
    """
    keys = stored(_keys(words), "pivot-keys")
    pivots, prefixes = keys.where("pivot").alias("a"), keys.alias("b")
    pairs = pivots.join(prefixes, "key").where(
        "a.last <= b.last AND a.word <> b.word AND abs(length(a.word) - length(b.word)) <= 1"
    ).where(F.levenshtein("a.word", "b.word", 1) == 1)
    both = F.array(*[F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"),
                              F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")])
    return pairs.select(F.inline(both)).distinct()


def _follow(forms: DataFrame, steps: int) -> DataFrame:
    """The last form that each word leads to (word, root), for chains of up to ``steps`` forms.

    Each round doubles the way that is known.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(steps - 1, 0).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                       "roots")
    return roots


def spelling_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per distinct word: word, form, root, n, n_near, form_n.

    ``occurrences`` has a row for each time a ``word`` occurs; n counts them.
    Words of fewer than ``min_length`` letters (at least 4) or ``min_count``
    occurrences, and nulls, are left out.  n_near counts the words one edit
    away.  The most frequent of them, the first in code-point order among
    equals, is the word's form if it is at least ``ratio`` times as frequent.
    root is the word that forms lead to in the end, or the word itself.
    Further columns are ignored; an empty table gives no rows.
    """
    if min_length < 4 or ratio < 2:
        raise ValueError("min_length must be at least 4 and ratio at least 2")
    words = stored(occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_count), "words")
    near = (near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("first")))
    commonest = -F.col("first.minus_n")
    is_form = commonest >= ratio * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("first.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, commonest).alias("form_n")),
        "word-forms")

    # Every form is `ratio` times as frequent as the one before, so chains are short.
    most = judged.agg(F.max("n")).first()[0] or 1
    steps = int(np.log(most) / np.log(ratio)) + 1
    roots = _follow(judged.where("form IS NOT NULL"), steps)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
