"""Stability laws of the ordered k-means bands."""

from __future__ import annotations

import numpy as np
import pandas as pd

from steerage.operators.cluster import fit_bands, kmeans_bands
from steerage.plans import features


def assert_stable(values: np.ndarray, bands: np.ndarray, k: int):
    order = np.argsort(values, kind="stable")
    assert (np.diff(bands[order]) >= 0).all(), "bands must not decrease as the value rises"
    present = sorted(set(bands))
    if len(set(values)) >= k:
        assert present == list(range(k))
    cents = np.array([values[bands == b].mean() for b in present])
    dist = np.abs(values[:, None] - cents[None, :])
    nearest = np.argmin(dist + 1e-12 * np.arange(len(cents))[None, :], axis=1)
    assert (np.array(present)[nearest] == bands).all(), "every value must sit in its nearest centroid's band"


def test_separated_clusters_are_recovered(spark):
    pdf = pd.DataFrame({"v": [1.0, 1.2, 0.8, 50.0, 51.0, 49.0, 100.0, 101.0, 99.5]})
    fit = fit_bands(spark.createDataFrame(pdf), "v", 3, 42)
    assert np.allclose(sorted(fit["centroids"]), [1.0, 50.0, 100.1666666667])
    out = kmeans_bands(spark.createDataFrame(pdf), "v", 3, 42, "b").toPandas()
    assert list(out.b) == [0, 0, 0, 1, 1, 1, 2, 2, 2]


def test_fare_clusters_are_stable_per_source(spark, sf001):
    out = features.fare_cluster_kmeans(spark, sf001).toPandas()
    for _, part in out.groupby("source"):
        assert_stable(part.fare.to_numpy(), part.fare_cluster.to_numpy(), 3)


def test_slices_change_nothing(spark):
    values = np.round(np.random.default_rng(8).gamma(2, 30, 3000), 1)
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    whole, cut = fit_bands(df, "v", 5, 1), fit_bands(df, "v", 5, 1, slice_values=40)
    assert np.allclose(whole["centroids"], cut["centroids"])
    assert_stable(values, np.searchsorted(cut["thresholds"], values, "left"), 5)


def test_few_values(spark):
    def fit(*values):
        return fit_bands(spark.createDataFrame([(v,) for v in values], "v double"), "v", 3, 42)["centroids"]

    assert fit(2.0, 2.0) == [2.0] and fit(1.0, 5.0, None, float("nan")) == [1.0, 5.0] and fit(None) == []
    assert fit(*[1.0] * 500, 2.0, 3.0) == [1.0, 2.0, 3.0]
