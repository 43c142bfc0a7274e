"""Exact and approximate quantiles.

``exact_quantiles`` returns linearly interpolated percentiles (the value at
position ``p * (n - 1)`` of the sorted present values), the definition used
for medians and descriptive percentiles.  It never holds a group's values in
one buffer: values are first counted per distinct value (a partial
aggregate), the running count is computed with the distributed
``cumulative_sum``, and each wanted position is found by a range match
against the few target rows.  Memory per task is bounded by the partition
size, not by the size of the largest group.

``approx_quantiles`` wraps Spark's Greenwald-Khanna sketch for inputs where
a stated rank error is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.operators.ranking import cumulative_sum


def exact_quantiles(df: DataFrame, value_col: str, probs, group_cols=()) -> DataFrame:
    """Exact interpolated quantiles of ``value_col`` for each group.

    NULL and NaN are skipped; repeated values count each time.  Returns
    ``group_cols..., p, n, value`` with one row per group and probability
    (``value`` NULL when the group has no present value is not possible:
    groups without values do not appear).
    """
    g = list(group_cols)
    v = F.col(value_col)
    present = df.select(*g, v.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = present.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    running = cumulative_sum(counts, g, ["_v"], "_cnt", "_cum")
    # From the running counts, which are stored: the input is read once.
    sizes = running.groupBy(*g).agg(F.sum("_cnt").alias("n"))
    targets = (sizes.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
               .withColumn("_pos", F.col("p") * (F.col("n") - 1))
               .withColumn("_lo", F.floor("_pos"))
               .withColumn("_hi", F.ceil("_pos"))
               .withColumn("_frac", F.col("_pos") - F.col("_lo"))
               .withColumn("_at", F.explode(F.array(F.col("_lo"), F.col("_hi"))))
               .dropDuplicates([*g, "p", "_at"]))
    # The value at 0-based position k is the one whose count range holds k.
    right = running.select(*[F.col(c).alias(f"_r_{c}") for c in g], "_v", "_cnt", "_cum")
    cond = (F.col("_at") >= F.col("_cum") - F.col("_cnt")) & (F.col("_at") < F.col("_cum"))
    for c in g:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    if not g:
        # No group: at most two target positions per probability, so the
        # range join broadcasts them and streams the distinct values.
        targets = F.broadcast(targets)
    matched = targets.join(right, on=cond, how="inner")
    picked = matched.groupBy(*g, "p", "n", "_lo", "_hi", "_frac").agg(
        F.first(F.when(F.col("_at") == F.col("_lo"), F.col("_v")), ignorenulls=True).alias("_vlo"),
        F.first(F.when(F.col("_at") == F.col("_hi"), F.col("_v")), ignorenulls=True).alias("_vhi"))
    return picked.select(*g, "p", "n",
                         (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("value"))


def exact_median(df: DataFrame, value_col: str, group_cols=()) -> DataFrame:
    """Exact median per group: the mean of the two middle values for even counts."""
    return exact_quantiles(df, value_col, [0.5], group_cols).select(*group_cols, "n",
                                                                   F.col("value").alias("median"))


def leave_one_out_median(df: DataFrame, value_col: str, group_cols) -> DataFrame:
    """For each distinct value of a group, the median of the group's other values.

    Returns ``group_cols..., value, n, median``: n rows have the value, and
    the median leaves one of them out (NULL if no other value exists).  NULL
    and NaN are skipped.

    Taking one value out moves the ones after it down a place, so only the
    values at three places around the middle can take part in the median.
    """
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    counts = df.select(*g, v.alias("value")).where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = counts.groupBy(*g, "value").agg(F.count(F.lit(1)).alias("n"))
    running = cumulative_sum(counts, g, ["value"], "n", "_to").checkpoint()
    sizes = running.groupBy(*g).agg(F.sum("n").alias("_size"))

    def at(place):
        return F.max(F.when((place >= F.col("_to") - F.col("n")) & (place < F.col("_to")), F.col("value")))

    half = F.floor(F.col("_size") / 2)
    middle = running.join(sizes, g).groupBy(*g, "_size").agg(
        at(half - 1).alias("_below"), at(half).alias("_mid"), at(half + 1).alias("_above"))
    value, below, mid, above = (F.col(c) for c in ("value", "_below", "_mid", "_above"))
    lower, upper = F.when(value > below, below).otherwise(mid), F.when(value > mid, mid).otherwise(above)
    median = F.when(F.col("_size") % 2 == 0, lower).otherwise((lower + upper) / 2)
    return running.join(middle, g).select(*g, "value", "n", median.alias("median"))


def approx_quantiles(df: DataFrame, value_col: str, probs, group_cols=(), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with rank error at most ``1 / accuracy`` of the group size.

    Uses Spark's mergeable quantile sketch (partial aggregation, bounded
    memory).  Returns ``group_cols..., p, n, value``; each value is one that
    occurs in the group.
    """
    g = list(group_cols)
    present = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    agg = present.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [float(p) for p in probs], accuracy).alias("_qs"))
    return agg.select(*g, "n", F.posexplode("_qs").alias("_i", "value")).select(
        *g, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"), "n", "value")
