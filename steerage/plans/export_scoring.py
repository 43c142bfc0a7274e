"""From raw export files to a submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.operators.models import as_label
from steerage.plans.manifest import parse_and_store
from steerage.plans.models import fit_svm_pipeline, save_model, score_raw
from steerage.plans.submissions import export_predictions_csv
from steerage.session import checkpoint_dir, new_work_dir
from steerage.sources.manifest import FIELD_NAMES, INTEGER, file_headers, strip_cr
from steerage.sources.passengers import PASSENGER_COLUMNS, labelled_passengers, read_table
from steerage.sources.store import write_table

SETTING = {"C": 1.0, "kernel": "linear"}


def lost_passengers(lines: DataFrame, quarantine: DataFrame, parsed: DataFrame) -> DataFrame:
    """Passengers of unlabelled exports whose every line was rejected, as far as the lines still tell who they are.

    Their id is the text before the first comma, in files whose header begins with it.
    """
    headers = file_headers(lines).where((F.col("kind") == "unlabelled")
                                        & (F.get("header_fields", F.lit(0)) == FIELD_NAMES["passenger_id"]))
    first = F.substring_index(strip_cr(F.col("line")), ",", 1)
    ids = quarantine.join(headers.select("file_name"), "file_name", "left_semi").select(
        F.when(first.rlike(INTEGER), first).try_cast("long").alias("passenger_id"))
    return ids.where("passenger_id IS NOT NULL").distinct().join(parsed, "passenger_id", "left_anti")


def manifest_submission_recipe(spark: SparkSession, base_dir: str, params: dict | None = None) -> DataFrame:
    """Parse the exports, learn from every labelled passenger, and predict those of the unlabelled exports.

    A submission must name every passenger: those whose lines could not be
    read get the commonest label (``basis`` default instead of features).
    """
    checkpoint_dir(spark)
    run = new_work_dir(spark, "manifest_submission")
    parsed, quarantine, _ = parse_and_store(spark, base_dir, run)
    exported = parsed.where("survived IS NOT NULL").select(*PASSENGER_COLUMNS)
    known = labelled_passengers(spark, base_dir).select(*PASSENGER_COLUMNS)
    learned = as_label(exported.unionByName(known.join(exported, "passenger_id", "left_anti"))).checkpoint()
    model = fit_svm_pipeline(learned, params or SETTING)
    save_model(spark, model, run, params or SETTING)
    by_features = score_raw(model, parsed.where("survived IS NULL")).withColumn("basis", F.lit("features"))
    commonest = int((learned.agg(F.avg("label")).first()[0] or 0) > 0.5)
    lost = lost_passengers(read_table(spark, base_dir, "manifest_lines"), quarantine, parsed)
    by_default = lost.select("passenger_id", F.lit(commonest).alias("survived"), F.lit("default").alias("basis"))
    predicted = write_table(by_features.unionByName(by_default), f"{run}/predictions")
    export_predictions_csv(predicted, f"{run}/submission")
    return predicted
