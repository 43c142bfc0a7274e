"""What became of the others on a passenger's ticket, as a feature that doesn't betray the passenger's own outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.plans.common_sql import UNION_SQL
from steerage.sources.passengers import LABELLED, passenger_union_frame
from steerage.session import checkpoint_dir

FOLDS = 5


def companion_rates(passengers: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Survivors among the labelled companions of every passenger: passenger_id, source, companions, survivors, rate.

    A labelled passenger's companions are those outside its own fold of ids.
    A rate that left out one label only would give it away: whoever survived
    would have a slightly lower one than a companion who did not.

    Labels are counted per ticket and fold before they are joined, so a ticket
    that a tenth of all passengers share adds a few rows.
    """
    fold = F.col("passenger_id") % folds
    labelled = F.col("source") == LABELLED
    counts = passengers.where(labelled).groupBy("ticket", fold.alias("fold")).agg(
        F.count("*").alias("n"), F.sum("survived").alias("s"))
    tickets = counts.groupBy("ticket").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"),
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct("n", "s")))).alias("by_fold")).checkpoint()
    own = F.when(labelled, F.col("by_fold")[fold])
    companions = F.coalesce(F.col("n") - F.coalesce(own["n"], F.lit(0)), F.lit(0))
    survivors = F.coalesce(F.col("s") - F.coalesce(own["s"], F.lit(0)), F.lit(0))
    return passengers.select("passenger_id", "source", "ticket").join(tickets, "ticket", "left").select(
        "passenger_id", "source", companions.cast("long").alias("companions"),
        survivors.cast("long").alias("survivors"), F.try_divide(survivors, companions).alias("rate"))


def companion_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival rate of the others on each passenger's ticket."""
    checkpoint_dir(spark)
    return companion_rates(passenger_union_frame(spark, base_dir))


COMPANION_SURVIVAL_SQL = f"""
WITH u AS ({UNION_SQL})
SELECT p.passenger_id, p.source, count(c.passenger_id) AS companions,
       CAST(coalesce(sum(c.survived), 0) AS BIGINT) AS survivors, avg(c.survived) AS rate
FROM u p LEFT JOIN u c ON c.ticket = p.ticket AND c.source = 'labelled'
     AND (p.source = 'unlabelled' OR c.passenger_id % 5 <> p.passenger_id % 5)
GROUP BY p.passenger_id, p.source
"""
