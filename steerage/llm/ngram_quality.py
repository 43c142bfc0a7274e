"""Quality rules: word counts, repetition, and perplexity under a Kneser-Ney model.

Spark counts words and the 4-grams of 64 character classes over the whole
corpus.  A word's probability comes from its own count, discounted as in
modified Kneser-Ney; what the discounts leave goes to words by their spelling,
under the n-grams.  The model is sorted arrays of hashes and log
probabilities.  With 2^20 word hashes and 64 classes its size is bounded,
whatever the corpus, so it is broadcast.  Words that share a hash share their
count: that blurs words rarer than one in a million.

A document's perplexity per word is judged among the texts of its language,
each counted once however many copies it has: outside the band around their
quartiles it is too odd (junk, tables of symbols) or too plain (one phrase over
and over) and rejected.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.tables import read_table, stored

ORDER = 4
CLASS_BITS = 6
WORD_BITS = 20
FIRST_WORD = 1 << ORDER * CLASS_BITS  # in the table of counts, words follow the n-grams
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
LEAST_WORDS = 50
REPEATED_PERCENT = 50
BAND = 3.0  # interquartile ranges beyond the quartiles
BLOCK_CHARS = 2 << 20


def character_classes() -> np.ndarray:
    """Class of each code point below 128: 1 white space, 2-27 letters, 28 digits, 29-39 other marks."""
    classes = 29 + np.arange(128) % 11
    classes[[ord(c) for c in WHITE_SPACE]] = 1
    classes[ord("0"):ord("9") + 1] = 28
    classes[ord("a"):ord("z") + 1] = np.arange(2, 28)
    classes[ord("A"):ord("Z") + 1] = np.arange(2, 28)
    return classes.astype(np.int32)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased characters of all texts in a row, and the texts' lengths."""
    data = np.frombuffer("".join(texts).lower().encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.array([len(t) for t in texts], np.int64)
    if len(data) != lengths.sum():  # lower case may be longer
        lengths = np.array([len(t.lower()) for t in texts], np.int64)
    return data, lengths


def ngrams(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each character of the texts, as one number.

    Each text begins after ``ORDER - 1`` blanks of class 0.  Other characters
    than ASCII share classes 40 to 63.
    """
    classes = np.where(data < 128, character_classes()[np.minimum(data, 127)], 40 + data % 24).astype(np.int32)
    grams = classes.copy()
    place = np.arange(len(classes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    for back in range(1, ORDER):
        earlier = np.concatenate([np.zeros(back, np.int32), classes[:-back]])[:len(classes)]
        grams |= np.where(place >= back, earlier, 0) << (CLASS_BITS * back)
    return grams


def words(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of the texts."""
    inside = ~np.isin(data, [ord(c) for c in WHITE_SPACE])
    border = np.zeros(len(data) + 1, bool)
    border[np.cumsum(lengths)] = border[0] = True
    starts = np.flatnonzero(inside & (border[:-1] | ~np.concatenate([[False], inside])[:-1]))
    ends = np.flatnonzero(inside & (border[1:] | ~np.concatenate([inside, [False]])[1:])) + 1
    if not len(starts):
        return starts, starts, ends
    sizes = ends - starts
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    sums = np.add.reduceat((data[inside].astype(np.uint64) + np.uint64(1)) * powers[place], np.cumsum(sizes) - sizes)
    mixed = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - WORD_BITS)).astype(np.int64), starts, ends


def blocks(batches, size: int = BLOCK_CHARS):
    """Rows of Arrow batches (as lists by column) with about ``size`` characters of text each."""
    for batch in batches:
        columns = [column.to_pylist() for column in batch.columns]
        ends = np.cumsum([len(t) for t in columns[batch.schema.get_field_index("text")]])
        cuts = np.flatnonzero(np.diff(ends // size, prepend=0)).tolist()
        for start, end in itertools.pairwise(sorted({0, *cuts, len(batch)})):
            yield dict(zip(batch.schema.names, (column[start:end] for column in columns)))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(gram, n) over the whole of ``texts`` (text): n-grams, and words from ``FIRST_WORD`` on."""
    def count(batches):
        for rows in blocks(batches):
            points = code_points(rows["text"])
            for keys in (ngrams(*points), FIRST_WORD + words(*points)[0]):
                values, counts = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_pydict({"gram": values.astype(np.int32), "n": counts})

    return texts.select("text").mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def distinct_texts(texts: DataFrame) -> DataFrame:
    """Each text of ``texts`` (text, text_key) once.

    Only texts with copies are shuffled, as long as their keys are few enough
    for Spark to broadcast; beyond that both joins are merge joins.
    """
    repeated = stored(texts.groupBy("text_key").count().where("count > 1")
                      .select(F.col("text_key").alias("repeated_key")), "repeated-texts")
    has_copies = texts.text_key == repeated.repeated_key
    return (texts.join(repeated, has_copies, "left_anti").select("text")
            .union(texts.join(repeated, has_copies, "left_semi").dropDuplicates(["text_key"]).select("text")))


def discounts(n: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from each count."""
    often = [max(1, int((n == k).sum())) for k in range(1, 5)]
    y = often[0] / (often[0] + 2 * often[1])
    return np.array([0] + [min(max(k - (k + 1) * y * often[k] / often[k - 1], 0.1), k - 0.1)
                           for k in (1, 2, 3)])[np.minimum(n, 3).astype(int)]


class KneserNey:
    """Modified Kneser-Ney log probabilities, from the counts of the longest n-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        tables = [(grams[order], counts[order])]
        for length in range(ORDER - 1, 0, -1):  # shorter ones count in how many contexts they occur
            tables.append(np.unique(tables[-1][0] & ((1 << CLASS_BITS * length) - 1), return_counts=True))
        self.levels: list[tuple[np.ndarray, ...]] = []
        for keys, n in reversed(tables):
            self.levels.append(self._level(keys.astype(np.int64), n.astype(float)))

    def _level(self, keys, n):
        taken = discounts(n)
        contexts, which = np.unique(keys >> CLASS_BITS, return_inverse=True)
        total = np.bincount(which, n)
        left = np.bincount(which, taken) / total
        shorter = 10.0 ** self.score(keys & ((1 << CLASS_BITS * len(self.levels)) - 1))
        return keys, np.log10((n - taken) / total[which] + left[which] * shorter), contexts, np.log10(left)

    def score(self, grams: np.ndarray, level: int | None = None) -> np.ndarray:
        """Log10 probability of each n-gram's last character after the others."""
        level = len(self.levels) if level is None else level
        if not level:
            return np.full(len(grams), -CLASS_BITS * np.log10(2))
        keys, logs, contexts, left = self.levels[level - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out, new = logs[at], np.flatnonzero(keys[at] != grams)
        if len(new):
            context = grams[new] >> CLASS_BITS
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            out[new] = (np.where(contexts[at] == context, left[at], 0)
                        + self.score(grams[new] & ((1 << CLASS_BITS * (level - 1)) - 1), level - 1))
        return out


class WordModel:
    """Log probabilities of words: from their counts, and from their spelling."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        keys, counts = keys[order].astype(np.int64), counts[order]
        first = np.searchsorted(keys, FIRST_WORD)
        self.spelling = KneserNey(keys[:first], counts[:first])
        self.words, n = keys[first:] - FIRST_WORD, counts[first:]
        taken, total = discounts(n), max(n.sum(), 1)
        self.logs = np.log((n - taken) / total)
        self.left = np.log(max(taken.sum(), 0.1) / total)

    def losses(self, texts: list[str]) -> np.ndarray:
        """Mean negative log10 probability of the words of each text; 0 without words."""
        data, lengths = code_points(texts)
        hashes, starts, ends = words(data, lengths)
        if not len(hashes):
            return np.zeros(len(texts))
        letters = np.concatenate([[0], np.cumsum(self.spelling.score(ngrams(data, lengths).astype(np.int64)))])
        text_ends = np.cumsum(lengths)
        of = np.searchsorted(text_ends, starts, side="right")
        spelt = letters[np.minimum(ends + 1, text_ends[of])] - letters[starts]  # with the space that ends the word
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        counted = np.where(self.words[at] == hashes, self.logs[at], -np.inf)
        logs = np.logaddexp(counted, self.left + spelt * np.log(10)) / np.log(10)
        return -np.bincount(of, logs, len(texts)) / np.maximum(np.bincount(of, minlength=len(texts)), 1)


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a text."""
    words = np.fromiter(map(hash, text.encode("utf-8", "surrogatepass").split()), np.int64)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    repeated = 0
    if len(words) > 3:
        parts = words.view(np.uint64)
        windows = (parts[:-2] * np.uint64(0x9E3779B97F4A7C15) + parts[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + parts[2:]
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        again = np.zeros(len(words) + 2, bool)
        again[2:-2] = (counts > 1)[which]
        repeated = int((again[2:] | again[1:-1] | again[:-2]).sum())
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


MEASURES = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, log_perplexity double, text_key long")


def judge_quality(docs: DataFrame, band: float = BAND) -> DataFrame:
    """One row per document with its counts and two verdicts.

    base_failed: fewer than 50 words, or more than half of them in repeated
    three-word windows.  kept: not so failed, and a perplexity within the band
    of the language; log_perplexity, low and high are its logarithm to base 10
    and that of the band's ends.  Null texts have no words and fail.  Null languages form
    one language.  Rows that repeat are judged one by one; in the model and in
    the band of its language a text counts once.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    table = count_ngrams(distinct_texts(texts.select("text", "text_key"))).toArrow()  # at most 64^4 + 2^20 rows
    model = docs.sparkSession.sparkContext.broadcast(
        WordModel(table.column("gram").to_numpy(), table.column("n").to_numpy()) if len(table) else None)

    def measure(batches):
        for rows in blocks(batches):
            loss = model.value.losses(rows["text"]) if model.value else np.zeros(len(rows["text"]))
            counts = zip(*map(text_counts, rows["text"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["doc_id"], pa.int64()), pa.array(rows["lang"], pa.string()),
                 *(pa.array(x, pa.int64()) for x in counts), pa.array(loss), pa.array(rows["text_key"], pa.int64())],
                ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "log_perplexity", "text_key"])

    measured = stored(texts.mapInArrow(measure, MEASURES).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))), "quality-measures")
    quartiles = (measured.where("not base_failed").groupBy("lang", "text_key")
                 .agg(F.min("log_perplexity").alias("log_perplexity")).groupBy("lang")
                 .agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10000).alias("q")))
    reach = band * (F.col("q")[1] - F.col("q")[0])
    bands = stored(quartiles.select(F.col("lang").alias("of"), (F.col("q")[0] - reach).alias("low"),
                                    (F.col("q")[1] + reach).alias("high")), "perplexity-bands")
    within = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & within).alias("kept"),
                    "log_perplexity", "low", "high"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are long, varied and ordinary enough to learn from."""
    return judge_quality(read_table(spark, base_dir, "documents"))
