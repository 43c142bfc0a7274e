"""Survival-rate and ranking-power jobs over labelled passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerage.operators import evaluate
from steerage.operators.profile import rank_within, target_rate, unpivot_columns
from steerage.plans.common_sql import LABELLED_CLEAN_SQL
from steerage.plans.features import FAMILY_FEATURES_SQL, family_frame
from steerage.sources.passengers import LABELLED, labelled_passengers, passenger_union_frame

RATE_COLUMNS = ["pclass", "sex", "sibsp", "parch", "embarked"]
INTEGER_RATE_COLUMNS = ["pclass", "sibsp", "parch"]


def survival_rate_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival rate per level of class, sex, siblings, parents and port, ranked within each column."""
    rates = target_rate(labelled_passengers(spark, base_dir), RATE_COLUMNS, "survived")
    numeric_level = F.when(F.col("column_name").isin(INTEGER_RATE_COLUMNS), F.col("level").cast("long"))
    ranked = rank_within(rates, ["column_name"], [F.desc("rate"), numeric_level.asc(), F.asc("level")])
    return ranked.select("column_name", "level", F.col("passengers").cast("long"),
                         F.col("survivors").cast("long"), "rate", "rank")


def _rate_by_column_sql() -> str:
    parts = []
    for c in RATE_COLUMNS:
        parts.append(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, "
                     f"{'CAST(' + c + ' AS BIGINT)' if c in INTEGER_RATE_COLUMNS else 'NULL::BIGINT'} AS nkey, "
                     f"count(*) AS passengers, count(*) FILTER (WHERE survived = 1) AS survivors "
                     f"FROM l WHERE {c} IS NOT NULL GROUP BY {c}")
    return f"""
WITH l AS ({LABELLED_CLEAN_SQL}), r AS ({' UNION ALL '.join(parts)})
SELECT column_name, level, CAST(passengers AS BIGINT) AS passengers, CAST(survivors AS BIGINT) AS survivors,
       survivors / passengers AS rate,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY survivors / passengers DESC, nkey, level)
            AS INTEGER) AS rank
FROM r
"""


SURVIVAL_RATE_BY_COLUMN_SQL = _rate_by_column_sql()


def survival_rate_by_class_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers, survivors, survival rate and share of passengers per (class, sex)."""
    cells = labelled_passengers(spark, base_dir).groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("passengers"), F.count(F.when(F.col("survived") == 1, 1)).alias("survivors"))
    # One row per (class, sex) cell: the total is a window over a bounded table.
    total = F.sum("passengers").over(Window.partitionBy())
    return cells.select(F.col("pclass").cast("int"), "sex", F.col("passengers").cast("long"),
                        F.col("survivors").cast("long"), (F.col("survivors") / F.col("passengers")).alias("rate"),
                        (F.col("passengers") / total).alias("share"))


SURVIVAL_RATE_BY_CLASS_SEX_SQL = f"""
SELECT CAST(pclass AS INTEGER) AS pclass, sex, CAST(count(*) AS BIGINT) AS passengers,
       CAST(count(*) FILTER (WHERE survived = 1) AS BIGINT) AS survivors,
       count(*) FILTER (WHERE survived = 1) / count(*) AS rate,
       count(*) / sum(count(*)) OVER () AS share
FROM ({LABELLED_CLEAN_SQL}) GROUP BY pclass, sex
"""


def survival_rate_by_group_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival rate of labelled passengers by family size and by travelling-group size."""
    fam = family_frame(passenger_union_frame(spark, base_dir)).where(F.col("source") == LABELLED)
    long = unpivot_columns(fam, ["family_size", "group_size"], "long", keep=["survived"]).where(
        F.col("value").isNotNull())
    return (long.groupBy(F.col("column_name").alias("feature"), F.col("value").alias("size"))
            .agg(F.count(F.lit(1)).alias("passengers"), F.count(F.when(F.col("survived") == 1, 1)).alias("survivors"))
            .select("feature", "size", F.col("passengers").cast("long"), F.col("survivors").cast("long"),
                    (F.col("survivors") / F.col("passengers")).alias("rate")))


SURVIVAL_RATE_BY_GROUP_SIZE_SQL = f"""
WITH f AS ({FAMILY_FEATURES_SQL}), l AS (SELECT passenger_id, survived FROM ({LABELLED_CLEAN_SQL})),
j AS (SELECT l.survived, f.family_size, f.group_size FROM l JOIN f USING (passenger_id)),
long AS (SELECT 'family_size' AS feature, CAST(family_size AS BIGINT) AS size, survived FROM j
         UNION ALL SELECT 'group_size', CAST(group_size AS BIGINT), survived FROM j)
SELECT feature, size, CAST(count(*) AS BIGINT) AS passengers,
       CAST(count(*) FILTER (WHERE survived = 1) AS BIGINT) AS survivors,
       count(*) FILTER (WHERE survived = 1) / count(*) AS rate
FROM long WHERE size IS NOT NULL GROUP BY feature, size
"""

AUC_COLUMNS = ["pclass", "age", "sibsp", "parch", "fare"]


def score_auc_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of each numeric column alone as a survival score (ties count one half)."""
    long = unpivot_columns(labelled_passengers(spark, base_dir), AUC_COLUMNS, "double", keep=["survived"])
    return evaluate.roc_auc(long, "value", "survived", ["column_name"])


def _auc_sql() -> str:
    parts = " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v, survived FROM l "
                               f"WHERE {c} IS NOT NULL" for c in AUC_COLUMNS)
    return f"""
WITH l AS ({LABELLED_CLEAN_SQL}), x AS ({parts}),
r AS (SELECT column_name, survived, rank() OVER (PARTITION BY column_name ORDER BY v) AS rk,
             count(*) OVER (PARTITION BY column_name, v) AS ties FROM x),
s AS (SELECT column_name, count(*) AS n, count(*) FILTER (WHERE survived = 1) AS p,
             sum(CASE WHEN survived = 1 THEN rk + (ties - 1) / 2.0 END) AS rs FROM r GROUP BY column_name)
SELECT column_name, CAST(n AS BIGINT) AS passengers, CAST(p AS BIGINT) AS positives,
       CASE WHEN p > 0 AND n - p > 0 THEN (rs - p * (p + 1) / 2.0) / (p * (n - p)) END AS auc
FROM s
"""


SCORE_AUC_BY_COLUMN_SQL = _auc_sql()


def ticket_group_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival rate of labelled passengers by how many passengers share their ticket.

    Ticket counts cover labelled and current unlabelled passengers together,
    as in the family features.  Passengers without a ticket form the row
    with a NULL count.  ``tickets`` is the number of distinct labelled
    tickets in the row, so a hot ticket shows as one ticket holding many
    passengers.
    """
    fam = family_frame(passenger_union_frame(spark, base_dir)).where(F.col("source") == LABELLED)
    return (fam.groupBy("ticket_group_count")
            .agg(F.count_distinct("ticket").alias("tickets"), F.count(F.lit(1)).alias("passengers"),
                 F.count(F.when(F.col("survived") == 1, 1)).alias("survivors"))
            .select(F.col("ticket_group_count").cast("long"), F.col("tickets").cast("long"),
                    F.col("passengers").cast("long"), F.col("survivors").cast("long"),
                    (F.col("survivors") / F.col("passengers")).alias("rate")))


# Survival by ticket group count over labelled passengers.
TICKET_GROUP_SURVIVAL_SQL = f"""
WITH f AS ({FAMILY_FEATURES_SQL}), l AS (SELECT passenger_id, survived, ticket FROM ({LABELLED_CLEAN_SQL}))
SELECT CAST(f.ticket_group_count AS BIGINT) AS ticket_group_count, CAST(count(DISTINCT l.ticket) AS BIGINT) AS tickets,
       CAST(count(*) AS BIGINT) AS passengers, CAST(count(*) FILTER (WHERE survived = 1) AS BIGINT) AS survivors,
       count(*) FILTER (WHERE survived = 1) / count(*) AS rate
FROM l JOIN f USING (passenger_id) GROUP BY f.ticket_group_count
"""
