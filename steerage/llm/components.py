"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """For each node u of ``links`` (u, v) the smallest of u and its neighbours."""
    return links.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v); component is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it sees, then its smaller ones.  The
    number of rounds grows with the logarithm of the longest path.  No step
    gathers the links of a node in one place: minima are aggregates and the
    links are joined to them, from tables whose skewed parts Spark splits.
    """
    links = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        state = now
        both = links.union(links.select("v", "u"))
        handed = (both.join(stored(_to_smallest(both), "smallest"), "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        handed = stored(handed.where("u <> v"), "links")
        lows = stored(_to_smallest(handed), "smallest")
        links = stored(handed.join(lows, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .union(lows.select("u", "low")).where("u <> v").distinct(), "links")
