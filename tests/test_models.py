"""Quality gates and laws of the model jobs (small, seeded runs)."""

from __future__ import annotations

import json
import math
import os
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from steerage.operators import evaluate, models, stages
from steerage.plans import models as jobs
from steerage.sources.passengers import unlabelled_current


def majority_share(train):
    row = train.agg(F.avg("label").alias("p")).first()
    return max(row["p"], 1 - row["p"])


def test_rbf_separates_rings_where_linear_cannot(spark):
    # Two made-up concentric rings: not linearly separable.
    rng = np.random.default_rng(0)
    n = 600
    radius = np.where(np.arange(n) % 2 == 0, 1.0, 3.0)
    angle = rng.uniform(0, 2 * np.pi, n)
    pdf = pd.DataFrame({"x": radius * np.cos(angle) + rng.normal(0, 0.1, n),
                        "y": radius * np.sin(angle) + rng.normal(0, 0.1, n),
                        "label": (radius > 2).astype(float)})
    df = spark.createDataFrame(pdf).withColumn("features", array_to_vector(F.array("x", "y")))
    linear = Pipeline(stages=[models.SoftMarginSVC(C=1.0)]).fit(df)
    rbf = Pipeline(stages=[stages.RandomFourier(inputCol="features", outputCol="kf", seed=7, gamma=1.0),
                           models.SoftMarginSVC(featuresCol="kf", C=10.0)]).fit(df)
    acc_lin = evaluate.accuracy(linear.transform(df), "label", "prediction").first()["accuracy"]
    acc_rbf = evaluate.accuracy(rbf.transform(df), "label", "prediction").first()["accuracy"]
    assert acc_rbf > 0.95 and acc_rbf > acc_lin + 0.2


def test_calibrated_probabilities(spark, sf001):
    out = jobs.calibrate_probability(spark, sf001).toPandas().sort_values("margin")
    assert out.probability.between(0, 1).all()
    assert (np.diff(out.probability.to_numpy()) >= -1e-12).all()


def test_boosted_beats_majority_on_holdout(spark, sf001):
    table = jobs._group_table(spark, sf001).checkpoint()
    train, holdout = jobs._training_part(table)
    model = jobs._fit_boosted(train, {"n_estimators": 20, "max_depth": 4, "learning_rate": 0.3})
    acc = evaluate.accuracy(model.transform(holdout), "label", "prediction").first()["accuracy"]
    assert acc >= majority_share(train)


def test_cross_validation_covers_every_row_once(spark, sf001):
    out = jobs.cross_validate(spark, sf001).toPandas()
    n = jobs._labelled_rows(spark, sf001).count()
    assert out.validated.sum() == n and out.score.between(0, 1).all() and len(out) == 5


def test_search_is_seeded_and_marks_the_best(spark, sf001):
    space_table = spark.read.parquet(f"{sf001}/search_space.parquet")
    rows = jobs._labelled_rows(spark, sf001).checkpoint()
    space, a = jobs.run_search(spark, space_table, "svm", rows, trials=3, seed=5, k=3)
    _, b = jobs.run_search(spark, space_table, "svm", rows, trials=3, seed=5, k=3)
    pa, pb = a.orderBy("trial").toPandas(), b.orderBy("trial").toPandas()
    assert [dict(x) for x in pa.params] == [dict(x) for x in pb.params]
    assert np.allclose(pa.score, pb.score)
    best = pa[pa.best]
    assert len(best) == 1 and best.score.iloc[0] == pa.score.max()
    for params in pa.params:
        p = dict(params)
        assert 0.1 <= float(p["C"]) <= 10 and 0.01 <= float(p["gamma"]) <= 1
        assert p["kernel"] in ("linear", "rbf") and p["degree"] in ("2", "3")
    decoded = jobs.best_params(space, a)
    assert isinstance(decoded["C"], float) and decoded["kernel"] in ("linear", "rbf")


def test_unknown_parameter_is_rejected():
    with pytest.raises(ValueError):
        models.svm_classifier({"C": 1.0, "shrinking": True})
    with pytest.raises(ValueError):
        models.boosted_params({"n_estimators": 100, "booster": "dart"})


def test_saved_pipeline_scores_identically(spark, sf001):
    out = jobs.model_save_reload(spark, sf001).toPandas()
    assert out.passenger_id.is_unique and (out.survived == out.survived_reloaded).all()
    assert set(out.survived) <= {0, 1}


def test_prediction_share_by_receipt_hour(spark, sf001, duck001):
    got = jobs.prediction_share_by_receipt_hour(spark, sf001).toPandas().sort_values("hour_start")
    want = duck001.sql("""SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS versions
                          FROM (SELECT DISTINCT passenger_id, received_at FROM passengers_unlabelled)
                          GROUP BY 1 ORDER BY 1""").df()
    assert list(got.columns) == ["hour_start", "versions", "predicted_survivors", "share"]
    assert len(got) == len(want) and (got.versions.to_numpy() == want.versions.to_numpy()).all()
    assert ((got.predicted_survivors >= 0) & (got.predicted_survivors <= got.versions)).all()
    assert np.allclose(got.share, got.predicted_survivors / got.versions)
    # Some hours predict survivors and the model does not call everyone a survivor.
    assert 0 < got.predicted_survivors.sum() < got.versions.sum()


SCORE_ELSEWHERE = """
import sys
from pyspark.ml import PipelineModel
from steerage.plans import models
from steerage.session import build_session
from steerage.sources.passengers import unlabelled_current

spark = build_session("local[2]", shuffle_partitions=2)
models.score_raw(PipelineModel.load(sys.argv[1]), unlabelled_current(spark, sys.argv[2])).write.parquet(sys.argv[3])
"""


def test_saved_pipeline_scores_the_same_in_another_process(spark, sf0001, tmp_path):
    scored = jobs.model_save_reload(spark, sf0001, {"C": 1.0, "kernel": "rbf"}, str(tmp_path / "model"))
    here = {r.passenger_id: r.survived for r in scored.collect()}
    root = os.path.dirname(os.path.dirname(jobs.__file__))
    subprocess.run([sys.executable, "-c", SCORE_ELSEWHERE, str(tmp_path / "model/pipeline"), sf0001,
                    str(tmp_path / "scored")], check=True, timeout=300,
                   env=os.environ | {"PYTHONPATH": os.path.dirname(root)})
    there = {r.passenger_id: r.survived for r in spark.read.parquet(str(tmp_path / "scored")).collect()}
    assert here == there and len(set(here.values())) == 2


def test_refit_takes_the_best_trial_and_repeats_itself(spark, sf0001, tmp_path):
    spark.conf.set("steerage.work.dir", str(tmp_path))
    try:
        first, again = (sorted(jobs.refit_best(spark, sf0001, trials=2).collect()) for _ in range(2))
    finally:
        spark.conf.unset("steerage.work.dir")
    assert first == again
    rows = jobs._labelled_rows(spark, sf0001).checkpoint()
    space, trials = jobs.run_search(spark, spark.read.parquet(f"{sf0001}/search_space.parquet"), "svm", rows, 2)
    saved = spark.read.json(str(tmp_path / "refit_best-*/params")).distinct().collect()
    assert [json.loads(r.params) for r in saved] == [jobs.best_params(space, trials)]


def test_svm_recipe_exports_what_its_saved_pipeline_predicts(spark, sf0001, tmp_path):
    spark.conf.set("steerage.work.dir", str(tmp_path))
    try:
        predicted = {r.passenger_id: r.survived for r in jobs.svm_recipe(spark, sf0001, trials=2).collect()}
    finally:
        spark.conf.unset("steerage.work.dir")
    run = next(tmp_path.glob("svm_recipe-*"))
    assert spark.read.parquet(str(run / "trials")).count() == 2
    metric = spark.read.json(str(run / "metrics")).first()
    assert metric["metric"] == "training_accuracy" and metric["value"] >= majority_share(jobs._labelled_rows(spark, sf0001))
    exported = spark.read.csv(str(run / "submission*"), header=True, inferSchema=True)
    assert exported.columns == ["PassengerId", "Survived"]
    assert {r.PassengerId: r.Survived for r in exported.collect()} == predicted
    # One passenger alone gets the prediction that it had among all.
    one = unlabelled_current(spark, sf0001).limit(1).checkpoint()
    alone = jobs.score_raw(PipelineModel.load(str(run / "pipeline")), one).first()
    assert alone.survived == predicted[alone.passenger_id]
