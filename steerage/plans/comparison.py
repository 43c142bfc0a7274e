"""What the models rely on, and how they compare on passengers that neither has seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.operators import evaluate
from steerage.operators.models import margin_of
from steerage.operators.ranking import row_number_within
from steerage.plans.models import (_fit_boosted, _group_table, _labelled_rows, _svm_rows, _training_part,
                                   default_boosted_params, fit_svm_pipeline)
from steerage.session import checkpoint_dir
from steerage.sources.passengers import FEATURE_SOURCE_COLUMNS

SVM_SETTING = {"C": 1.0, "kernel": "linear"}
SHUFFLE_SEED = 17


def _shuffled_variants(rows: DataFrame, columns: list[str], seed: int) -> DataFrame:
    """``rows`` once as they are (``shuffled`` null), and once per column with that column rearranged.

    The n-th row by id gets the value of the n-th row by a seeded hash.
    """
    places = row_number_within(rows, [], ["passenger_id"], "place")
    givers = row_number_within(rows.select("passenger_id", F.struct(*columns).alias("given"))
                               .withColumn("draw", evaluate.seeded_hash(seed)), [], ["draw", "passenger_id"], "place")
    pairs = places.join(givers.select("place", "given"), "place").withColumn(
        "shuffled", F.explode(F.array(F.lit(None).cast("string"), *map(F.lit, columns))))
    return pairs.withColumns({c: F.when(F.col("shuffled") == c, F.col(f"given.{c}")).otherwise(F.col(c))
                              for c in columns}).drop("given", "place")


def permutation_importance(spark: SparkSession, base_dir: str, params: dict | None = None,
                           seed: int = SHUFFLE_SEED) -> DataFrame:
    """Accuracy that the SVM pipeline loses on the holdout when one raw column is shuffled among its passengers."""
    checkpoint_dir(spark)
    train, holdout = _training_part(_labelled_rows(spark, base_dir))
    model = fit_svm_pipeline(train, params or SVM_SETTING)
    variants = _shuffled_variants(holdout, FEATURE_SOURCE_COLUMNS, seed).checkpoint()
    scores = (model.transform(variants).groupBy("shuffled")
              .agg(F.count(F.lit(1)).alias("holdout"),
                   F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("share")).checkpoint())
    base = scores.where("shuffled is null").select("holdout", F.col("share").alias("accuracy"))
    return (scores.where("shuffled is not null")
            .select(F.col("shuffled").alias("column_name"), "holdout", F.col("share").alias("shuffled_accuracy"))
            .join(base, "holdout")  # one row: all variants have the same passengers
            .select("column_name", "holdout", "accuracy", "shuffled_accuracy",
                    (F.col("accuracy") - F.col("shuffled_accuracy")).alias("importance")))


def recipe_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SVM and the boosted trees, learned from one training part and judged on one holdout."""
    checkpoint_dir(spark)
    train, holdout = _training_part(_svm_rows(spark, base_dir))
    svm = fit_svm_pipeline(train, SVM_SETTING).transform(holdout)
    group_train, group_holdout = _training_part(_group_table(spark, base_dir))
    boosted = _fit_boosted(group_train, default_boosted_params(spark, base_dir)).transform(group_holdout)
    judged = [margin_of(scored).select(F.lit(name).alias("model"), "label", "prediction", "margin")
              for name, scored in (("svm", svm), ("boosted", boosted))]
    both = judged[0].unionByName(judged[1]).checkpoint()

    def cases(label, prediction):
        return F.count(F.when((F.col("label") == label) & (F.col("prediction") == prediction), 1))

    counts = both.groupBy("model").agg(
        F.count(F.lit(1)).alias("holdout"), cases(1, 1).alias("true_positives"), cases(0, 1).alias("false_positives"),
        cases(1, 0).alias("false_negatives"), cases(0, 0).alias("true_negatives"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    return counts.join(evaluate.roc_auc(both, "margin", "label", ["model"]).select("model", "auc"), "model")
