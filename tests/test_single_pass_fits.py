"""Fits work out the features of their rows once, on rows made up for the tests."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from steerage.operators import models
from steerage.operators.soft_margin import drawn_rows, _packed

ROWS = 3000


@pytest.mark.parametrize("classifier", [models.svm_classifier({"C": 1.0}), models.boosted_classifier({"n_estimators": 2})])
def test_features_are_worked_out_once(spark, classifier):
    made = spark.sparkContext.accumulator(0)

    @F.pandas_udf("double")
    def feature(ids: pd.Series) -> pd.Series:
        made.add(len(ids))
        return ids % 97 / 10.0

    rows = spark.range(0, ROWS, 1, 3).select("id", (F.col("id") % 97 > 40).cast("double").alias("label"),
                                             feature("id").alias("x"))
    model = classifier[0].fit(rows.withColumn("features", array_to_vector(F.array("x", F.col("id") % 5 + 0.0))))
    assert made.value == ROWS and model is not None


def test_drawn_rows_are_those_with_low_draws(spark):
    rows = spark.range(0, 100, 1, 2).select(F.array(F.col("id") + 0.5, F.lit(2.0)).alias("x"),
                                            (F.col("id") % 2).cast("double").alias("label"), F.col("id").alias("draw"))
    found = drawn_rows(_packed(rows, 9)).orderBy("draw").collect()
    assert [(r.draw, r.label, r.x) for r in found] == [(i, i % 2 * 2 - 1, [i + 0.5, 2.0]) for i in range(10)]
    assert drawn_rows(_packed(rows)).count() == 0
