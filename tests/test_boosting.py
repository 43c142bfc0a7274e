"""Boosted trees from counted cells, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from steerage.operators import evaluate, models


@pytest.fixture(scope="module")
def rows(spark):
    """4,000 rows whose label follows two of three features, with some noise."""
    x, y, noise = F.pmod(F.xxhash64("id"), F.lit(997)), F.col("id") % 3, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10))
    made = spark.range(4000).select(F.col("id").alias("passenger_id"), x.alias("x"), y.alias("y"), (noise % 2).alias("z"),
                                    ((x > 400).cast("int") + (y == 1).cast("int") + (noise == 0).cast("int") == 1)
                                    .cast("double").alias("label"), (F.col("id") % 4).alias("fold"))
    return models.assemble_columns(["x", "y", "z"]).transform(made).checkpoint()


def test_trees_equal_those_of_spark(spark, rows):
    settings = {"n_estimators": 10, "max_depth": 3, "learning_rate": 0.3}
    theirs = GBTClassifier(seed=41, **models.boosted_params(settings)).fit(rows).transform(rows)
    ours = models.boosted_classifier(settings)[0].fit(rows).transform(rows)
    pairs = theirs.select("passenger_id", F.col("prediction").alias("p")).join(ours, "passenger_id")
    assert pairs.where("p = prediction").count() >= 0.99 * 4000
    assert evaluate.accuracy(ours).first()["accuracy"] > 0.85


def test_more_trees_take_no_more_jobs(spark, rows):
    def jobs(trees):
        spark.sparkContext.setJobGroup(f"{trees} trees", "")
        models.boosted_classifier({"n_estimators": trees})[0].fit(rows)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{trees} trees"))
    assert 0 < jobs(40) == jobs(2)
