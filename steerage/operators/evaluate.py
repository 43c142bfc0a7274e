"""Evaluation operators: accuracy, exact ROC AUC, seeded splits and folds.

ROC AUC is computed exactly from a rank sum: per distinct score the counts
of positives and negatives (a partial aggregate), then the running count of
negatives below each score (the distributed ``cumulative_sum``).  Splits and
folds are functions of a seed and the row ids only, so they do not depend
on partitioning or row order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.operators.ranking import cumulative_sum, row_number_within


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows scored and the share predicted correctly."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def roc_auc(df: DataFrame, score: str, label: str, group_cols=(), positive=1) -> DataFrame:
    """Exact ROC AUC of ``score`` per group; a tie between classes counts one half.

    Rows with a missing score (NULL or NaN) or label are dropped.  Returns
    ``group_cols..., passengers, positives, auc`` (auc NULL when a class is
    empty).
    """
    g = list(group_cols)
    s = F.col(score).cast("double")
    rows = df.select(*g, s.alias("_s"), (F.col(label) == positive).alias("_pos")).where(
        F.col("_s").isNotNull() & ~F.isnan("_s") & F.col("_pos").isNotNull())
    per_score = rows.groupBy(*g, "_s").agg(F.count(F.when(F.col("_pos"), 1)).alias("_p"),
                                          F.count(F.when(~F.col("_pos"), 1)).alias("_n"))
    running = cumulative_sum(per_score, g, ["_s"], "_n", "_neg_upto")
    wins = (F.col("_p") * (F.col("_neg_upto") - F.col("_n")) + F.col("_p") * F.col("_n") * 0.5)
    totals = running.groupBy(*g).agg(F.sum(F.col("_p") + F.col("_n")).alias("passengers"),
                                     F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"),
                                     F.sum(wins).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return totals.select(*g, F.col("passengers").cast("long"), F.col("positives").cast("long"), auc.alias("auc"))


def seeded_hash(seed: int, id_col: str = "passenger_id"):
    """A hash of ``seed:id`` that every engine computes the same way (md5)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def holdout_split(df: DataFrame, fraction: float = 0.2, seed: int = 41, id_col: str = "passenger_id",
                  out_col: str = "in_holdout") -> DataFrame:
    """Mark exactly ``ceil(fraction * n)`` rows, chosen by the seeded hash order.

    The rows are ranked by ``(md5(seed:id), id)`` with the distributed row
    number, so no single task sees all rows.
    """
    n = df.count()
    take = math.ceil(fraction * n - 1e-9)
    ranked = row_number_within(df.withColumn("_h", seeded_hash(seed, id_col)), [], ["_h", id_col], "_r")
    return ranked.withColumn(out_col, F.col("_r") <= F.lit(take)).drop("_h", "_r")


def stratified_folds(df: DataFrame, k: int, label: str = "survived", id_col: str = "passenger_id",
                     out_col: str = "fold") -> DataFrame:
    """Unshuffled stratified folds: per class, ids in order cut into k consecutive blocks.

    Block sizes within a class differ by at most one (the first ``n mod k``
    blocks get the extra row).  The rank within a class is the distributed
    row number, so the larger class is not funnelled into one task.
    """
    ranked = row_number_within(df, [label], [id_col], "_r")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    q = F.floor(F.col("_n") / k)
    rem = F.col("_n") - q * k
    r0 = F.col("_r") - 1
    big = rem * (q + 1)
    fold = F.when(r0 < big, F.floor(r0 / (q + 1))).otherwise(rem + F.floor((r0 - big) / q))
    # One row per class: a bounded table, broadcast on purpose.
    return (ranked.join(F.broadcast(sizes), label, "inner")
            .withColumn(out_col, fold.cast("int")).drop("_r", "_n"))
