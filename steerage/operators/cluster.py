"""One-dimensional k-means banding.

A numeric column is clustered into ``k`` groups and each row gets the rank
of its group's centroid (0 for the smallest), an ordinal band.

Fitting works on the distinct values with their counts (a partial
aggregate, much smaller than the rows), cut into slices in the order of the
values.  Spark ML's seeded k-means|| gives starting centroids; Lloyd steps
then run to an exact fixed point: every centroid is the mean of its band and
every value lies in the band of its nearest centroid, a tie going to the
lower band.  A step needs the count and sum of the values below each border.
The driver has them for whole slices and looks into the slices that hold a
border, at most ``k - 1``, so most steps need no Spark job at all.
In one dimension the bands are intervals, so the fitted state is just the
``k - 1`` midpoints between sorted centroids, and scoring is a ``CASE``
expression evaluated in whole-stage code generation.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct values in a slice, of which the driver holds at most one for each border of each step.
SLICE_VALUES = 50_000


def band_of(value: Column, thresholds) -> Column:
    """Band index: the first threshold a value does not exceed, else the last band."""
    expr = None
    for i, t in enumerate(thresholds):
        cond = value <= F.lit(float(t))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = F.lit(len(thresholds))
    band = last if expr is None else expr.otherwise(last)
    return F.when(value.isNotNull() & ~F.isnan(value), band)


def _thresholds(centroids) -> list[float]:
    c = sorted(centroids)
    return [(a + b) / 2.0 for a, b in zip(c, c[1:])]


class _Slices:
    """Counts and sums of ordered values: of whole slices, and of single values where a border was looked up."""

    def __init__(self, counts: DataFrame):
        """``counts``: slice, v, w; slices follow the order of v."""
        self.counts = counts
        self.totals = sorted(tuple(row) for row in counts.groupBy("slice").agg(
            F.min("v").alias("lo"), F.max("v"), F.sum("w"), F.sum(F.col("v") * F.col("w"))).select(
            "lo", "max(v)", "sum(w)", "sum((v * w))", "slice").collect())
        self.inside: dict[int, tuple] = {}

    def below(self, borders: list[float]) -> list[tuple[float, float]]:
        """Count and sum of the values up to each border."""
        cut = {slice_ for lo, hi, _, _, slice_ in self.totals for t in borders if lo <= t < hi} - self.inside.keys()
        if cut:
            rows = self.counts.where(F.col("slice").isin(*cut)).select("slice", "v", "w").toPandas()
            for slice_, part in rows.sort_values("v").groupby("slice"):
                v, w = part["v"].to_numpy(), part["w"].to_numpy()
                self.inside[slice_] = v, np.cumsum(w), np.cumsum(v * w)
        found = []
        for t in borders:
            whole = [(w, s) for _, hi, w, s, _ in self.totals if hi <= t]
            for lo, hi, _, _, slice_ in self.totals:
                if lo <= t < hi:
                    v, w, s = self.inside[slice_]
                    last = np.searchsorted(v, t, "right") - 1
                    whole.append((w[last], s[last]))
            found.append((math.fsum(w for w, _ in whole), math.fsum(s for _, s in whole)))
        return found


def fit_bands(df: DataFrame, value_col: str, k: int, seed: int, slice_values: int = SLICE_VALUES) -> dict:
    """Fit k ordered bands of ``value_col``; returns centroids and thresholds."""
    # The k-means|| start depends on how the values are laid out, so the
    # distinct values get a fixed layout (hash of the value into a set
    # number of partitions, sorted within each): the same data and seed then
    # give the same bands whatever plan produced the column.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.select(F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
              .groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("w"))
              .repartition(parts, "v").sortWithinPartitions("v")).checkpoint()
    distinct = counts.count()
    if distinct <= k:  # a band for each value
        centroids = sorted(row["v"] for row in counts.collect())
        return {"centroids": centroids, "thresholds": _thresholds(centroids)}
    vec = VectorAssembler(inputCols=["v"], outputCol="features").transform(counts)
    start = KMeans(k=k, seed=seed, maxIter=0, weightCol="w", featuresCol="features").fit(vec)
    centroids = sorted(float(c[0]) for c in start.clusterCenters())
    slices = _Slices(counts.repartitionByRange(math.ceil(distinct / slice_values), "v")
                     .withColumn("slice", F.spark_partition_id()).checkpoint())
    total = slices.below([math.inf])[0]
    previous = None
    while True:
        ends = [(0.0, 0.0), *slices.below(_thresholds(centroids)), total]
        sizes = [w - v for (v, _), (w, _) in zip(ends, ends[1:])]
        means = {b: (t - s) / n for b, ((_, s), (_, t), n) in enumerate(zip(ends, ends[1:], sizes)) if n}
        if len(means) < k:
            # An empty band: move its centroid to the value farthest from its
            # own band's centroid, then continue.
            centroids = _reseed_empty(counts, centroids, means, k)
            previous = None
            continue
        centroids = [means[b] for b in sorted(means)]
        if sizes == previous:  # bands are intervals, so equal sizes are equal bands
            break
        previous = sizes
    return {"centroids": centroids, "thresholds": _thresholds(centroids)}


def _reseed_empty(counts: DataFrame, centroids, means: dict, k: int) -> list[float]:
    th = _thresholds(centroids)
    kept = [means[b] for b in sorted(means)]
    cent = F.element_at(F.array(*[F.lit(float(c)) for c in centroids]), band_of(F.col("v"), th) + 1)
    far = [r["v"] for r in counts.where(~F.col("v").isin(kept))
           .orderBy(F.desc(F.abs(F.col("v") - cent)), F.asc("v")).select("v").limit(k - len(kept)).collect()]
    return sorted(kept + far)


def kmeans_bands(df: DataFrame, value_col: str, k: int, seed: int, out_col: str,
                 group_col: str | None = None) -> DataFrame:
    """Add ordered k-means bands of ``value_col``, fitted per ``group_col`` value if given."""
    if group_col is None:
        fit = fit_bands(df, value_col, k, seed)
        return df.withColumn(out_col, band_of(F.col(value_col), fit["thresholds"]))
    groups = [r[0] for r in df.select(group_col).distinct().orderBy(group_col).collect()]
    expr = None
    for g in groups:
        fit = fit_bands(df.where(F.col(group_col) == g), value_col, k, seed)
        band = band_of(F.col(value_col), fit["thresholds"])
        expr = F.when(F.col(group_col) == g, band) if expr is None else expr.when(F.col(group_col) == g, band)
    return df.withColumn(out_col, expr)
