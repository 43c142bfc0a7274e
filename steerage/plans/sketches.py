"""Approximate summaries for very large passenger tables.

Both jobs use mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary for quantiles): memory per group is fixed, partial
aggregation happens on the map side, and the stated error holds at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.operators.quantiles import approx_quantiles
from steerage.sources.passengers import passenger_union_frame

# Relative standard deviation of the distinct-count sketch; a 5% error bound
# is about five standard deviations away.
DISTINCT_RSD = 0.01
FARE_PROBS = [0.25, 0.5, 0.75, 0.9]
# Rank error of the quantile sketch is at most n / accuracy (here 0.01% of n).
QUANTILE_ACCURACY = 10000


def approx_distinct_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact passengers and estimated distinct tickets per class and over all classes (class NULL)."""
    union = passenger_union_frame(spark, base_dir).select("pclass", "ticket")
    return (union.rollup("pclass")
            .agg(F.count(F.lit(1)).alias("passengers"),
                 F.approx_count_distinct("ticket", rsd=DISTINCT_RSD).alias("tickets"))
            .select(F.col("pclass").cast("int"), F.col("passengers").cast("long"), F.col("tickets").cast("long")))


def approx_fare_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fare quartiles and 90th percentile per class, within a rank error of 0.01% of the class."""
    union = passenger_union_frame(spark, base_dir).select("pclass", "fare")
    q = approx_quantiles(union, "fare", FARE_PROBS, ["pclass"], accuracy=QUANTILE_ACCURACY)
    return q.select(F.col("pclass").cast("int"), "p", F.col("n").cast("long").alias("passengers"),
                    F.col("value").alias("fare"))
