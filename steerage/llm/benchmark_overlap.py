"""Benchmark passages inside training documents, found by winnowing, in DataFrame operations only.

Two texts that share ``span`` words in a row share every run of k words in
them.  Of each window of such runs only the one with the smallest hash is
kept, as the window's fingerprint.  The choice depends on the window alone, so
both texts keep the same run of a shared window: joining fingerprints misses
no shared span, though only about two in seven runs are kept.  Each hit is
then extended to the spans around it, and a span counts where the benchmark
has it whole.

The benchmark's fingerprints are joined by Spark's choice: broadcast while
they are small, shuffled otherwise.  Only hits travel further, so a passage
that a third of the corpus repeats costs a few small rows a document.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerage.llm.tables import read_table, stored

#: Words in a row that make an overlap.
SPAN = 10
#: Everything but ASCII marks, white space and capitals. Java scans the same class about 20 times slower when negated.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
LOW_HALF = 0xFFFFFFFF
FINGERPRINTS = "array<struct<gram long, first int, spans array<long>>>"


def overlap_words(text) -> Column:
    """The words of a text with A-Z in lower case; ASCII marks and white space part them."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def winnow(words: Column, span: int) -> Column:
    """The fingerprints of a list of words: gram (hash of a run of words) and the spans around it.

    ``first`` is the word at which the first of the ``spans`` begins; each
    further one begins a word later.  Fewer than ``span`` words have none.
    """
    run = (span + 1) // 2
    reach = span - run

    def from_grams(grams: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(grams) - 1 - reach)
        spans = F.transform(starts, lambda i: F.xxhash64(F.get(grams, i), F.get(grams, i + reach)))
        # Half of the hash orders the runs of a window; the place in the other half settles ties.
        ranked = F.transform(grams, lambda gram, i: F.shiftleft(gram, 32).bitwiseOR(i.cast("long")))

        def lowest(ranks: Column) -> Column:
            if not reach:
                return ranks
            return F.array_distinct(F.transform(
                starts, lambda i: F.least(*[F.get(ranks, i + j) for j in range(reach + 1)])))

        def fingerprint(rank: Column, all_spans: Column) -> Column:
            place = rank.bitwiseAND(F.lit(LOW_HALF)).cast("int")
            first = F.greatest(place - reach, F.lit(0))
            return F.struct(F.get(grams, place).alias("gram"), first.alias("first"),
                            F.slice(all_spans, first + 1, place - first + 1).alias("spans"))

        return _with(spans, lambda all_spans: F.transform(
            _with(ranked, lowest), lambda rank: fingerprint(rank, all_spans)))

    def from_hashes(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - run),
                           lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(run)]))

    grams = _with(F.transform(words, lambda word: F.xxhash64(word)), from_hashes)
    return F.when(F.size(words) >= span, _with(grams, from_grams)).otherwise(F.array().cast(FINGERPRINTS))


def _fingerprints(texts: DataFrame, keys: list[str], span: int) -> DataFrame:
    """One row per fingerprint of ``texts`` (keys and words): keys, span, gram, first, spans.

    The outer form keeps Spark from winnowing twice, once only to drop texts
    without fingerprints; their rows without a gram join nothing.
    """
    return texts.select(*keys, F.lit(span).alias("span"), F.inline_outer(winnow(F.col("words"), span)))


def _each_span(fingerprints: DataFrame, keys: list[str]) -> DataFrame:
    """One row per span around a fingerprint: keys, span, start, span_hash."""
    return (fingerprints.select(*keys, "span", "first", F.posexplode("spans").alias("step", "span_hash"))
            .select(*keys, "span", (F.col("first") + F.col("step")).alias("start"), "span_hash"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    A document word is hit when it lies in a run of ``span`` words that some
    item has too; an item of fewer words, but not none, counts where it occurs
    whole.  n_items are the items with such a run, items_sha256 the digest of
    their item_ids, sorted as text and joined by commas.

    Null texts have no words.  Rows that repeat a doc_id are judged each by
    its own text; rows that repeat an item_id are one item with the runs of
    all of them; an item without an id hits words but is not listed.  Further
    columns are ignored.  Without items nothing is hit.
    """
    doc_words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), overlap_words(F.col("text")).alias("words"))
    item_words = (items.select(F.col("item_id").cast("string").alias("item_id"),
                               overlap_words(F.col("text")).alias("words")).where(F.size("words") > 0))
    item_words = stored(item_words.withColumn("item_span", F.least(F.size("words"), F.lit(span))), "benchmark-words")
    # At most `span` lengths, however many items there are.
    lengths = sorted(row.item_span for row in item_words.select("item_span").distinct().collect()) or [span]

    item_prints = stored(reduce(DataFrame.union, [
        _fingerprints(item_words.where(F.col("item_span") == n), ["item_id"], n) for n in lengths]), "benchmark-prints")
    grams = stored(item_prints.select("span", "gram").distinct(), "benchmark-grams")
    item_spans = stored(_each_span(item_prints, ["item_id"]).select("span", "span_hash", "item_id").distinct(),
                        "benchmark-spans")

    doc = ["doc_id", "text_key"]
    doc_prints = reduce(DataFrame.union, [_fingerprints(doc_words, doc, n) for n in lengths])
    near_hits = _each_span(doc_prints.join(grams, ["span", "gram"], "left_semi"), doc)
    hits = near_hits.join(item_spans.select("span", "span_hash").distinct(), ["span", "span_hash"], "left_semi")
    hits = stored(hits.distinct(), "overlap-spans")

    # A span adds the words beyond the furthest end of the spans that begin before it.
    before = Window.partitionBy(*doc).orderBy("start", "span").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("span")
    begun = F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    counts = (hits.select(*doc, F.greatest(end - begun, F.lit(0)).alias("added"))
              .groupBy(*doc).agg(F.sum("added").alias("n_hit")))
    listed = (hits.select(*doc, "span", "span_hash").distinct().join(item_spans, ["span", "span_hash"])
              .where("item_id IS NOT NULL").select(*doc, "item_id").distinct()
              .groupBy(*doc).agg(F.array_sort(F.collect_list("item_id")).alias("items")))
    found = counts.join(listed, [counts[c].eqNullSafe(listed[c]) for c in doc], "left").select(
        *[counts[c].alias(f"found_{c}") for c in doc], "n_hit", "items")
    found = stored(found, "overlaps")

    sizes = doc_words.select(*doc, F.size("words").cast("long").alias("n_words"))
    judged = sizes.join(found, [sizes[c].eqNullSafe(found[f"found_{c}"]) for c in doc], "left")
    item_ids = F.coalesce("items", F.array().cast("array<string>"))
    return judged.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                         F.size(item_ids).cast("long").alias("n_items"),
                         F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
                         F.col("n_hit").isNotNull().alias("contaminated"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how much of them, and of which items."""
    return benchmark_overlap(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
