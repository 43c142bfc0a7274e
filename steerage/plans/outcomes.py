"""Jobs on outcomes that became known after passengers were scored.

An outcome table holds ``passenger_id, survived, recorded_at``; the row with
the latest ``recorded_at`` holds.  Outcomes judge earlier prediction runs and
extend the rows a model learns from.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.operators.models import as_label
from steerage.plans.common_sql import LABELLED_CLEAN_SQL
from steerage.plans.models import fit_svm_pipeline, save_model
from steerage.plans.submissions import RUN_PREDICTIONS_SQL
from steerage.session import checkpoint_dir, new_work_dir
from steerage.sources.passengers import (LABELLED, PASSENGER_COLUMNS, clean_floats, labelled_passengers, latest_versions,
                                         read_table)
from steerage.sources.store import write_table

log = logging.getLogger(__name__)

OUTCOME = "outcome"
RETRAIN_CUTOFF = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)
RETRAIN_PARAMS = {"C": 1.0, "kernel": "linear"}


def run_outcome_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each prediction run's passengers whose recorded outcome it had right.

    A passenger given two values within a run is not predicted by it.
    """
    outcomes = latest_versions(read_table(spark, base_dir, "outcomes"), order="recorded_at").select(
        "passenger_id", F.col("survived").alias("outcome"))
    known = outcomes.count()
    guesses = read_table(spark, base_dir, "submissions").groupBy("run_name", "passenger_id").agg(
        F.min("survived").alias("guess"), F.max("survived").alias("other"))
    one = F.col("guess") == F.col("other")
    runs = guesses.join(outcomes, "passenger_id", "left").groupBy("run_name").agg(
        F.count(F.when(one, 1)).alias("predicted"),
        F.count(F.when(one & F.col("outcome").isNotNull(), 1)).alias("scored"),
        F.count(F.when(one & (F.col("guess") == F.col("outcome")), 1)).alias("correct"))
    return runs.select("run_name", "predicted", "scored", "correct",
                       F.try_divide("correct", "scored").alias("accuracy"),
                       (F.lit(known) - F.col("scored")).cast("long").alias("unpredicted"))


RUN_OUTCOME_ACCURACY_SQL = f"""
WITH known AS (SELECT passenger_id, arg_max(survived, recorded_at) AS outcome FROM outcomes GROUP BY passenger_id),
runs AS (
    SELECT run_name, count(p.passenger_id) AS predicted, count(outcome) AS scored,
           count(*) FILTER (p.survived = outcome) AS correct
    FROM (SELECT DISTINCT run_name FROM submissions) LEFT JOIN ({RUN_PREDICTIONS_SQL}) p USING (run_name)
    LEFT JOIN known ON known.passenger_id = p.passenger_id GROUP BY run_name)
SELECT run_name, predicted, scored, correct, CASE WHEN scored > 0 THEN correct / scored END AS accuracy,
       (SELECT count(*) FROM known) - scored AS unpredicted
FROM runs
"""


def run_accuracy_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each pair of prediction runs, which one had more outcomes right and whether that can be chance.

    Both runs are judged on the passengers that both predict.  Outcomes that
    only one of them had right carry the difference; ``low`` and ``high``
    bound it at 95%.  ``better`` names a run only where 0 lies outside.
    """
    submissions = read_table(spark, base_dir, "submissions")
    outcomes = latest_versions(read_table(spark, base_dir, "outcomes"), order="recorded_at").select(
        "passenger_id", F.col("survived").alias("outcome"))
    one_value = submissions.groupBy("passenger_id", "run_name").agg(
        F.min("survived").alias("guess"), F.max("survived").alias("other")).where("guess = other")
    judged = one_value.join(outcomes, "passenger_id").select(
        "passenger_id", "run_name", (F.col("guess") == F.col("outcome")).cast("int").alias("right"))
    a, b = (judged.select("passenger_id", F.col("run_name").alias(f"run_{x}"), F.col("right").alias(f"right_{x}"))
            for x in "ab")
    met = a.join(b, "passenger_id").where("run_a < run_b").groupBy("run_a", "run_b").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("right_a") > F.col("right_b"), 1)).alias("a"),
        F.count(F.when(F.col("right_a") < F.col("right_b"), 1)).alias("b"))
    # The names of the runs, a short list, in one row.
    names = submissions.agg(F.sort_array(F.collect_set("run_name")).alias("names"))
    pairs = (names.select("names", F.posexplode("names").alias("place", "run_a"))
             .select("run_a", F.explode(F.slice("names", F.col("place") + 2, F.size("names"))).alias("run_b")))
    n, gap = F.col("n"), F.col("a") - F.col("b")
    difference = gap / n
    spread = 1.96 * F.sqrt(F.col("a") + F.col("b") - gap * gap / n) / n
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(name)
               for c, name in (("n", "scored"), ("a", "only_a_right"), ("b", "only_b_right"))]
    found = pairs.join(met, ["run_a", "run_b"], "left").select(
        "run_a", "run_b", *counted, difference.alias("difference"), (difference - spread).alias("low"),
        (difference + spread).alias("high"))
    return found.withColumn("better", F.when(F.col("low") > 0, F.col("run_a")).when(F.col("high") < 0, F.col("run_b")))


RUN_ACCURACY_DIFFERENCE_SQL = """
WITH known AS (SELECT passenger_id, arg_max(survived, recorded_at) AS outcome FROM outcomes GROUP BY passenger_id),
judged AS (
  SELECT run_name, s.passenger_id, min(s.survived) = any_value(outcome) AS ok
  FROM submissions s JOIN known USING (passenger_id) GROUP BY ALL HAVING min(s.survived) = max(s.survived)),
runs AS (SELECT DISTINCT run_name FROM submissions),
c AS (
  SELECT r.run_name AS run_a, q.run_name AS run_b, count(y.ok) AS scored,
         count(*) FILTER (x.ok AND NOT y.ok) AS only_a_right, count(*) FILTER (y.ok AND NOT x.ok) AS only_b_right
  FROM runs r JOIN runs q ON r.run_name < q.run_name LEFT JOIN judged x ON x.run_name = r.run_name
  LEFT JOIN judged y ON y.run_name = q.run_name AND y.passenger_id = x.passenger_id GROUP BY ALL),
d AS (SELECT *, (only_a_right - only_b_right) / nullif(scored, 0) AS difference,
             1.96 * sqrt(only_a_right + only_b_right - (only_a_right - only_b_right) ** 2 / nullif(scored, 0))
             / nullif(scored, 0) AS spread FROM c)
SELECT run_a, run_b, scored, only_a_right, only_b_right, difference, difference - spread AS low,
       difference + spread AS high,
       CASE WHEN difference - spread > 0 THEN run_a WHEN difference + spread < 0 THEN run_b END AS better
FROM d
"""


def training_rows(labelled: DataFrame, versions: DataFrame, outcomes: DataFrame,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Labelled passengers, and those with an outcome as they were known when it was first recorded.

    Later versions of a passenger may betray the outcome and are ignored, as
    are outcomes recorded at or after ``as_of``.  A passenger without a
    version from before its outcome is left out.
    """
    if as_of is not None:
        outcomes = outcomes.where(F.col("recorded_at") < F.lit(as_of))
    known = outcomes.groupBy("passenger_id").agg(F.max_by("survived", "recorded_at").alias("survived"),
                                                 F.min("recorded_at").alias("first_recorded_at"))
    known = known.join(labelled.select("passenger_id"), "passenger_id", "left_anti")
    before = versions.join(known, "passenger_id").where("received_at <= first_recorded_at")
    later = clean_floats(latest_versions(before)).withColumn("source", F.lit(OUTCOME))
    columns = [*PASSENGER_COLUMNS, "source", "first_recorded_at"]
    return (labelled.withColumn("source", F.lit(LABELLED))
            .withColumn("first_recorded_at", F.lit(None).cast(later.schema["first_recorded_at"].dataType))
            .select(*columns).unionByName(later.select(*columns)))


def outcome_training_set(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                         out_path: str | None = None) -> DataFrame:
    """Write the labelled passengers and those whose outcome was recorded later as one training table."""
    rows = training_rows(labelled_passengers(spark, base_dir), read_table(spark, base_dir, "passengers_unlabelled"),
                         read_table(spark, base_dir, "outcomes"), as_of)
    return write_table(rows, out_path or new_work_dir(spark, "outcome_training_set"))


OUTCOME_TRAINING_SET_SQL = f"""
WITH known AS (
    SELECT passenger_id, arg_max(survived, recorded_at) AS survived, min(recorded_at) AS first_recorded_at
    FROM outcomes WHERE passenger_id NOT IN (SELECT passenger_id FROM passengers_labelled) GROUP BY passenger_id)
SELECT *, 'labelled' AS source, CAST(NULL AS TIMESTAMPTZ) AS first_recorded_at FROM ({LABELLED_CLEAN_SQL})
UNION ALL
SELECT DISTINCT ON (passenger_id) passenger_id, k.survived, pclass, name, sex,
       CASE WHEN isnan(age) THEN NULL ELSE age END, sibsp, parch, ticket,
       CASE WHEN isnan(fare) THEN NULL ELSE fare END, cabin, embarked, 'outcome', first_recorded_at
FROM (SELECT * FROM passengers_unlabelled JOIN known k USING (passenger_id) WHERE received_at <= first_recorded_at
      ORDER BY passenger_id, received_at DESC) k
"""


def outcome_retrain_recipe(spark: SparkSession, base_dir: str, cutoff: dt.datetime = RETRAIN_CUTOFF) -> DataFrame:
    """Learn again with the outcomes recorded before ``cutoff`` and promote the better model.

    The current model knows labelled passengers only.  Both models predict
    the passengers whose outcome was first recorded from ``cutoff`` on; a tie
    keeps the current one.  The promoted pipeline is saved with all stages.
    """
    checkpoint_dir(spark)
    run = new_work_dir(spark, "outcome_retrain")
    known = as_label(outcome_training_set(spark, base_dir, cutoff, f"{run}/training"))
    later = outcome_training_set(spark, base_dir, out_path=f"{run}/outcomes").where(
        F.col("first_recorded_at") >= F.lit(cutoff))
    rows, fitted = [], {}
    for name, train in (("current", known.where(F.col("source") == LABELLED)), ("retrained", known)):
        fitted[name] = fit_svm_pipeline(train, RETRAIN_PARAMS)
        judged = fitted[name].transform(later).agg(
            F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("survived")).cast("double")).alias("share"))
        rows.append((name, train.count(), *judged.first()))
    current, retrained = (row[3] for row in rows)
    better = "retrained" if current is not None and retrained > current else "current"
    log.info("retraining: %s promoted, accuracy %s before and %s after", better, current, retrained)
    save_model(spark, fitted[better], run, RETRAIN_PARAMS)
    return spark.createDataFrame([(*row, row[0] == better) for row in rows],
                                 "model string, training_rows long, evaluated long, accuracy double, promoted boolean")
