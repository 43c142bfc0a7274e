"""What cross-validation and fits store and move, on rows made up for the tests."""

from __future__ import annotations

import os
from pyspark.sql import functions as F

from steerage.operators import soft_margin
from steerage.operators.evaluate import seeded_hash


def test_indicators_take_little_room_in_a_fit(spark):
    x = F.array(F.rand(1), *[(F.col("id") % n == 0).cast("double") for n in range(2, 17)])
    blocks = soft_margin._packed(spark.range(0, 20_000, 1, 2).select(x.alias("x"), F.lit(1.0).alias("label")))
    assert blocks.agg(F.sum(F.length("block"))).first()[0] < 20_000 * 17 * 8 / 3
