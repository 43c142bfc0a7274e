"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A target of 1.3 times the
source's size means one whole copy of each of its documents and a sample of
0.3 copies on top.  For the sample each document draws a fixed random number u
from its id and ranks by its odds over its odds of inclusion,
``(u / (1 - u)) / (p / (1 - p))``.  The odds of inclusion are those of the
sample's share, divided by how much longer the document is than the source's
average: a very long document would take the place of many others.

The first documents whose words fit are taken.  Where one is too long for what
is still missing, it is passed over, and the sample goes on down the order.
Ranks and running sums are computed over range partitions, so a source holding
a third of the corpus is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerage.llm.tables import read_table, stored
from steerage.operators.ranking import cumulative_sum

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
#: A source is full when less than this part of its target is missing.
NEAR = 0.001


def source_targets(sizes: DataFrame, weights, share: float, most: float) -> DataFrame:
    """One row per source: its size and its target, both in words.

    ``weights`` are given to the sources in order of name, null last, again
    from the first when they run out.  Where a target would pass ``most``
    times the source's size it stops there, and the excess goes to the other
    sources by weight.  The windows see one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", "source_no")
    before, everything = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
              .withColumn("source_no", F.row_number().over(ordered) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 (F.col("source_no") % len(weights) + 1).cast("int")))
              .withColumn("most", most * F.col("source_size")).withColumn("fill", F.col("most") / F.col("weight")))
    # The level at which the sources not yet full would all stand; it holds from the first that stays below its limit.
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    leveled = totals.withColumn("level", level)
    holds = F.min_by("level", F.when(F.col("level") <= F.col("fill"), F.struct("fill", "source_no"))).over(everything)
    return leveled.withColumn("level", holds).select(
        "source", "source_no", "source_size", "mean_size",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, weights=SOURCE_WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
                seed: int = 7) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, copies.

    ``copies`` is how often the mix repeats the document and ``taken`` the
    words this gives.  A source's words miss its target by less than
    ``NEAR`` of it, or by less than the shortest document left out.  Documents
    without words, and null texts, get the whole copies of their source and
    never a sampled one.  Rows that repeat a doc_id share their random number
    and are taken one by one.  Null sources form one source.  The same rows and seed
    give the same mix in any layout.
    """
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size"), F.monotonically_increasing_id().alias("row")), "document-sizes")
    targets = stored(source_targets(sizes, weights, share, most), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    odds = lambda p: p / (1 - p)
    planned = (sizes.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source")))
               .withColumn("whole", F.floor(rate)).withColumn("chance", rate - F.col("whole"))
               .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
               .withColumn("rank", F.when((F.col("chance") > 0) & (F.col("size") > 0),
                                          odds(draw) / (odds(F.col("chance")) * F.col("mean_size") / F.col("size")))))
    sampled = stored(_sample(planned), "sampled-documents")
    copies = F.col("whole") + F.coalesce("sampled", F.lit(0))
    return (planned.join(sampled, "row", "left")
            .select("doc_id", "size", "source_size", "target",
                    (copies * F.col("size")).cast("long").alias("taken"), copies.cast("int").alias("copies")))


def _sample(planned: DataFrame) -> DataFrame:
    """The rows whose documents get one more copy: row, sampled.

    Each round takes documents in order up to the first that is too long for
    what is missing, which is then less than that document.
    """
    waiting = planned.where("rank IS NOT NULL").select(
        "source_no", "row", "doc_id", "size", "rank", "missing", (NEAR * F.col("target")).alias("near"))
    chosen = []
    while True:
        fitting = waiting.where("size <= missing AND missing > near")
        if chosen and fitting.isEmpty():
            return reduce(DataFrame.union, chosen).withColumn("sampled", F.lit(1))
        running = stored(cumulative_sum(fitting, ["source_no"], ["rank", "doc_id", "size", "row"], "size", "words"),
                         "sample-order")
        taken = running.where("words <= missing")
        chosen.append(taken.select("row"))
        words = stored(taken.groupBy("source_no").agg(F.sum("size").alias("taken")), "sampled-words")
        waiting = (running.where("words > missing").join(words, "source_no")
                   .withColumn("missing", F.col("missing") - F.col("taken")).drop("words", "taken"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document enters the training mix."""
    return mix_sources(read_table(spark, base_dir, "documents"))
