"""Model jobs: SVMs, calibration, boosted trees, cross-validation, search,
refit, saved pipelines and the two end-to-end recipes."""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.operators import evaluate, models, stages, tuning
from steerage.operators.boosting import FoldTrees
from steerage.operators.journal import SCHEMA, TrialJournal, data_digest, search_key
from steerage.operators.space import load_space
from steerage.operators.svm_search import FoldScorer
from steerage.plans.feature_tables import GROUP_FEATURES, build_group_features, build_svm_matrix
from steerage.plans.splits import HOLDOUT_FRACTION, HOLDOUT_SEED
from steerage.plans.submissions import export_predictions_csv
from steerage.session import checkpoint_dir, new_work_dir, shared_work_dir
from steerage.sources.passengers import (LABELLED, UNLABELLED, clean_floats, labelled_passengers,
                                         passenger_union_frame, read_table, unlabelled_current)
from steerage.sources.store import stored, write_table

log = logging.getLogger(__name__)

SVM_FOLDS = 5
BOOSTED_FOLDS = 10
SVM_TRIALS = 50
BOOSTED_TRIALS = 200
SEARCH_SEED = 42
MODEL_SEED = 41
# Boosted-tree settings used when no search result is given, moved into the bounds of the stored space.
BOOSTED_DEFAULTS = {"n_estimators": 100, "max_depth": 4, "learning_rate": 0.1, "gamma": 0.0, "subsample": 1.0,
                    "colsample_bytree": 1.0, "min_child_weight": 1.0}
SVM_DEFAULTS = {"C": 1.0, "kernel": "linear"}
SVM_ROW_COLUMNS = ["passenger_id", "survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked", "label"]


def _predictions(scored: DataFrame) -> DataFrame:
    return scored.select("passenger_id", (F.col("margin") > 0).cast("int").alias("survived"), "margin")


def _svm_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    matrix, _ = build_svm_matrix(passenger_union_frame(spark, base_dir))
    return stored(matrix.withColumn("fv", array_to_vector("features"))
                  .withColumn("label", F.col("label").cast("double")), "svm_vectors")


def svm_linear_train(spark: SparkSession, base_dir: str, C: float = 1.0) -> DataFrame:
    """Linear soft-margin SVM on the SVM feature vectors; margins and 0/1 predictions for unlabelled passengers."""
    checkpoint_dir(spark)
    vec = _svm_vectors(spark, base_dir)
    model = models.SoftMarginSVC(featuresCol="fv", labelCol="label", C=C).fit(vec.where(F.col("source") == LABELLED))
    return _predictions(models.margin_of(model.transform(vec.where(F.col("source") == UNLABELLED))))


def svm_rbf_train(spark: SparkSession, base_dir: str, C: float = 1.0, gamma: float = 0.0) -> DataFrame:
    """Gaussian-kernel SVM (seeded random Fourier features) on the SVM feature vectors."""
    checkpoint_dir(spark)
    vec = _svm_vectors(spark, base_dir)
    pipe = Pipeline(stages=[
        stages.RandomFourier(inputCol="fv", outputCol="kf", seed=models.FOURIER_SEED, gamma=gamma,
                             numFeatures=models.FOURIER_FEATURES),
        models.SoftMarginSVC(featuresCol="kf", labelCol="label", C=C)])
    fitted = pipe.fit(vec.where(F.col("source") == LABELLED))
    return _predictions(models.margin_of(fitted.transform(vec.where(F.col("source") == UNLABELLED))))


def fit_sigmoid(margins: DataFrame):
    """A sigmoid from margins to probabilities, fitted on ``margins`` (label, margin) of rows the model had not seen.

    Its slope is not negative, so the probability never falls as the margin rises.
    """
    vectors = margins.withColumn("mv", array_to_vector(F.array("margin"))).checkpoint()
    return LogisticRegression(featuresCol="mv", labelCol="label", standardization=False, regParam=0.0,
                              lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0])).fit(vectors)


def survival_probability(sigmoid, scored: DataFrame) -> DataFrame:
    """Add ``probability`` to rows with a ``margin``."""
    given = sigmoid.transform(scored.withColumn("mv", array_to_vector(F.array("margin"))))
    return given.select(*scored.columns, vector_to_array("probability")[1].alias("probability"))


def calibrate_probability(spark: SparkSession, base_dir: str, C: float = 1.0, folds: int = SVM_FOLDS) -> DataFrame:
    """Survival probability from SVM margins via a sigmoid fitted on out-of-fold margins."""
    checkpoint_dir(spark)
    vec = _svm_vectors(spark, base_dir)
    lab = stored(evaluate.stratified_folds(vec.where(F.col("source") == LABELLED).withColumnRenamed("label", "y"),
                                           folds, label="y").withColumnRenamed("y", "label"), "folds")
    svc = models.SoftMarginSVC(featuresCol="fv", labelCol="label", C=C)

    def judge(f: int) -> DataFrame:
        model = svc.fit(lab.where(F.col("fold") != f))
        return models.margin_of(model.transform(lab.where(F.col("fold") == f))).select("label", "margin")

    with ThreadPoolExecutor(max_workers=folds + 1) as pool:
        whole = pool.submit(svc.fit, lab)
        sigmoid = fit_sigmoid(reduce(DataFrame.unionByName, pool.map(judge, range(folds))))
        full = whole.result()
    scored = models.margin_of(full.transform(vec.where(F.col("source") == UNLABELLED))).select(
        "passenger_id", "margin")
    return survival_probability(sigmoid, scored)


def _group_table(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    table, _ = build_group_features(passenger_union_frame(spark, base_dir), out_root)
    return table.withColumn("label", F.col("survived").cast("double"))


def _training_part(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    lab = evaluate.holdout_split(table.where(F.col("survived").isNotNull()), HOLDOUT_FRACTION, HOLDOUT_SEED)
    lab = stored(lab, "labelled_parts")
    return lab.where(~F.col("in_holdout")), lab.where(F.col("in_holdout"))


def _fit_boosted(train: DataFrame, params: dict):
    pipe = Pipeline(stages=[models.assemble_columns(GROUP_FEATURES)] + models.boosted_classifier(params, MODEL_SEED))
    return pipe.fit(train)


def _defaults_in_space(spark: SparkSession, base_dir: str, space_name: str, defaults: dict) -> dict:
    return {p.name: p.nearest(defaults.get(p.name, p.low))
            for p in load_space(read_table(spark, base_dir, "search_space"), space_name)}


def default_boosted_params(spark: SparkSession, base_dir: str) -> dict:
    """The default setting of every parameter of the stored boosted space, within its bounds."""
    return _defaults_in_space(spark, base_dir, "boosted", BOOSTED_DEFAULTS)


def default_svm_params(spark: SparkSession, base_dir: str) -> dict:
    """The default setting of every parameter of the stored SVM space, within its bounds."""
    return _defaults_in_space(spark, base_dir, "svm", SVM_DEFAULTS)


def boosted_trees_train(spark: SparkSession, base_dir: str, params: dict | None = None) -> DataFrame:
    """Gradient-boosted trees on the 19 group features (training part of the holdout split)."""
    checkpoint_dir(spark)
    table = stored(_group_table(spark, base_dir), "group_table")
    train, _ = _training_part(table)
    model = _fit_boosted(train, params or default_boosted_params(spark, base_dir))
    scored = model.transform(table.where(F.col("survived").isNull()))
    return scored.select("passenger_id", F.col("prediction").cast("int").alias("survived"))


def _labelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.as_label(labelled_passengers(spark, base_dir))


def _svm_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows with the columns that the SVM pipeline reads, as jobs store them."""
    return _labelled_rows(spark, base_dir).select(*SVM_ROW_COLUMNS)


def _with_folds(rows: DataFrame, k: int) -> DataFrame:
    return stored(evaluate.stratified_folds(rows, k, label="survived"), "folds")


def cross_validate(spark: SparkSession, base_dir: str, params: dict | None = None, k: int = SVM_FOLDS,
                   metric: str = "accuracy") -> DataFrame:
    """k-fold scores of the SVM pipeline, every preprocessing statistic learned inside the fold."""
    checkpoint_dir(spark)
    folds = tuning.prepare_folds(_with_folds(_svm_rows(spark, base_dir), k), models.svm_preprocessing(), k)
    with ThreadPoolExecutor(max_workers=k) as pool:
        results = tuning.cross_validate(folds, models.svm_classifier(params or {"C": 1.0, "kernel": "linear"}), metric, pool)
    return tuning.cv_frame(spark, results)


def _svm_scorer(rows: DataFrame, k: int):
    """Scores of SVM configurations by their mean fold accuracy, a whole batch at once."""
    scorer = FoldScorer(tuning.prepare_folds(_with_folds(rows, k), models.svm_preprocessing(), k))
    return lambda batch: [scorer(batch)]


def _boosted_scorer(rows: DataFrame, k: int):
    """Scores of boosted-tree configurations by their mean fold AUC, a whole batch at once."""
    scorer = FoldTrees(models.assemble_columns(GROUP_FEATURES).transform(_with_folds(rows, k)), k, MODEL_SEED)
    return lambda batch: [scorer([models.boosted_params(params) for params in batch])]


def run_search(spark: SparkSession, space_table: DataFrame, space_name: str, rows: DataFrame, trials: int,
               seed: int = SEARCH_SEED, k: int | None = None, journal_path: str | None = None):
    """Validate the space, prepare the folds once and run the trials.  Returns (space, trials frame).

    With a journal, trials are stored there as they are scored, and those of
    an earlier run of the same search are taken from it.  The folds are
    prepared when the first trial needs them.
    """
    space = load_space(space_table, space_name)
    if space_name == "svm":
        k, make_scorer = k or SVM_FOLDS, _svm_scorer
        for p in space:
            if p.name not in models.SVM_PARAMS:
                raise ValueError(f"parameter {p.name} is unknown to the SVM")
    elif space_name == "boosted":
        k, make_scorer = k or BOOSTED_FOLDS, _boosted_scorer
        models.boosted_params({p.name: (p.low if p.low is not None else 0.0) for p in space})
    else:
        raise ValueError(f"no model for space {space_name}")
    journal = None
    if journal_path:
        key = search_key(space=[str(p) for p in space], name=space_name, seed=seed, folds=k, data=data_digest(rows))
        journal = TrialJournal(spark, journal_path, key)
    scorer = None

    def score_batch(batch):
        nonlocal scorer
        scorer = scorer or make_scorer(rows, k)
        return scorer(batch)

    return space, tuning.trials_frame(spark, tuning.search(space, score_batch, trials, seed, journal=journal))


def _search_rows(spark: SparkSession, base_dir: str, space_name: str) -> DataFrame:
    """The rows that a search of the space learns from and is scored on."""
    if space_name == "svm":
        return stored(_svm_rows(spark, base_dir), "svm_rows")
    return _training_part(stored(_group_table(spark, base_dir), "group_table"))[0]


def hyperparameter_search(spark: SparkSession, base_dir: str, space_name: str = "svm", trials: int = SVM_TRIALS,
                          seed: int = SEARCH_SEED, out_path: str | None = None,
                          journal_path: str | None = None) -> DataFrame:
    """Every trial of a guided search over a stored space, the best one marked; written as a table.

    Give long searches a ``journal_path``: a rerun with the same one goes on
    where the search was cut off.
    """
    checkpoint_dir(spark)
    _, frame = run_search(spark, read_table(spark, base_dir, "search_space"), space_name,
                          _search_rows(spark, base_dir, space_name), trials, seed, journal_path=journal_path)
    return write_table(frame, out_path or new_work_dir(spark, f"trials_{space_name}"))


SEARCH_STOP = 20


def search_resume(spark: SparkSession, base_dir: str, space_name: str = "svm", trials: int = SVM_TRIALS,
                  stop: int = SEARCH_STOP, seed: int = SEARCH_SEED, k: int | None = None,
                  journal_path: str | None = None) -> DataFrame:
    """A parameter search that ends after ``stop`` trials and is taken up again by a second run.

    Every trial with the run that scored it.  The second run knows the first
    one's trials from the journal only.
    """
    checkpoint_dir(spark)
    path = journal_path or new_work_dir(spark, f"journal_{space_name}")
    rows, space_table = _search_rows(spark, base_dir, space_name), read_table(spark, base_dir, "search_space")
    run_search(spark, space_table, space_name, rows, min(stop, trials), seed, k, path)
    _, frame = run_search(spark, space_table, space_name, rows, trials, seed, k, path)
    runs = spark.read.schema(SCHEMA).parquet(path).select("trial", "run")
    return frame.join(runs, "trial").select("trial", "run", "params", "score", "best")


def best_params(space, trials: DataFrame) -> dict:
    row = trials.where(F.col("best")).first()
    return tuning.decode(space, dict(row["params"]))


def fit_svm_pipeline(rows: DataFrame, params: dict) -> PipelineModel:
    return models.svm_pipeline(params).fit(rows)


def save_model(spark: SparkSession, model: PipelineModel, folder: str, params: dict | None = None) -> str:
    """Save a fitted pipeline, with the parameters it was fitted with beside it."""
    model.write().save(f"{folder}/pipeline")
    if params is not None:
        spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "params string").write.json(f"{folder}/params")
    return f"{folder}/pipeline"


def score_raw(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("passenger_id", F.col("prediction").cast("int").alias("survived"))


def refit_best(spark: SparkSession, base_dir: str, trials: int = SVM_TRIALS, seed: int = SEARCH_SEED) -> DataFrame:
    """Refit the SVM pipeline with the best trial's parameters and score current unlabelled passengers."""
    checkpoint_dir(spark)
    rows = stored(_svm_rows(spark, base_dir), "svm_rows")
    space, frame = run_search(spark, read_table(spark, base_dir, "search_space"), "svm", rows, trials, seed)
    params = best_params(space, frame)
    model = fit_svm_pipeline(rows, params)
    save_model(spark, model, new_work_dir(spark, "refit_best"), params)
    return score_raw(model, unlabelled_current(spark, base_dir))


def model_save_reload(spark: SparkSession, base_dir: str, params: dict | None = None,
                      folder: str | None = None) -> DataFrame:
    """Fit the SVM pipeline from raw columns, save it, reload it, and score with both copies."""
    checkpoint_dir(spark)
    params = params or {"C": 1.0, "kernel": "linear"}
    model = fit_svm_pipeline(stored(_svm_rows(spark, base_dir), "svm_rows"), params)
    path = save_model(spark, model, folder or new_work_dir(spark, "svm_pipeline"), params)
    reloaded = PipelineModel.load(path)
    current = unlabelled_current(spark, base_dir).checkpoint()
    first = model.transform(current).select(*current.columns, F.col("prediction").cast("int").alias("_survived"))
    return reloaded.transform(first).select("passenger_id", F.col("_survived").alias("survived"),
                                            F.col("prediction").cast("int").alias("survived_reloaded"))


def score_unlabelled_batch(spark: SparkSession, base_dir: str, model_path: str | None = None,
                           out_path: str | None = None) -> DataFrame:
    """Score current unlabelled passengers with a saved pipeline and write the predictions table."""
    checkpoint_dir(spark)
    if model_path is None:
        folder = new_work_dir(spark, "svm_pipeline")
        model_path = save_model(spark, fit_svm_pipeline(stored(_svm_rows(spark, base_dir), "svm_rows"),
                                                        {"C": 1.0, "kernel": "linear"}), folder)
    model = PipelineModel.load(model_path)
    preds = score_raw(model, unlabelled_current(spark, base_dir))
    return write_table(preds, out_path or new_work_dir(spark, "predictions"))


def svm_recipe(spark: SparkSession, base_dir: str, trials: int = SVM_TRIALS, seed: int = SEARCH_SEED) -> DataFrame:
    """The whole SVM job: search, refit on all labelled rows, training accuracy, CSV export and model save."""
    checkpoint_dir(spark)
    run = new_work_dir(spark, "svm_recipe")
    rows = stored(_svm_rows(spark, base_dir), "svm_rows")
    space, frame = run_search(spark, read_table(spark, base_dir, "search_space"), "svm", rows, trials, seed)
    write_table(frame, f"{run}/trials")
    params = best_params(space, frame)
    model = fit_svm_pipeline(rows, params)
    train_pred = model.transform(rows)
    training_accuracy = evaluate.accuracy(train_pred, "label", "prediction").first()["accuracy"]
    log.info("svm recipe: training accuracy %.4f with %s", training_accuracy, params)
    spark.createDataFrame([("training_accuracy", float(training_accuracy))], "metric string, value double") \
        .write.json(f"{run}/metrics")
    save_model(spark, model, run, params)
    preds = score_raw(model, unlabelled_current(spark, base_dir))
    preds = write_table(preds, f"{run}/predictions")
    export_predictions_csv(preds, f"{run}/submission")
    return preds


def boosted_recipe(spark: SparkSession, base_dir: str, trials: int = BOOSTED_TRIALS, seed: int = SEARCH_SEED,
                   k: int | None = None, journal_path: str | None = None) -> DataFrame:
    """The whole boosted-trees job: features, split, search, refit, holdout accuracy and CSV export.

    The search takes hours on one machine.  Its trials are kept in a journal
    beside the session's other work, so that a rerun goes on where it stopped.
    """
    checkpoint_dir(spark)
    run = new_work_dir(spark, "boosted_recipe")
    table = _group_table(spark, base_dir, f"{run}/features")
    train, holdout = _training_part(table)
    space, frame = run_search(spark, read_table(spark, base_dir, "search_space"), "boosted", train, trials, seed,
                              k, journal_path or shared_work_dir(spark, "search_journal"))
    write_table(frame, f"{run}/trials")
    params = best_params(space, frame)
    model = _fit_boosted(train, params)
    holdout_accuracy = evaluate.accuracy(model.transform(holdout), "label", "prediction").first()["accuracy"]
    log.info("boosted recipe: holdout accuracy %.4f with %s", holdout_accuracy, params)
    spark.createDataFrame([("holdout_accuracy", float(holdout_accuracy))], "metric string, value double") \
        .write.json(f"{run}/metrics")
    preds = model.transform(table.where(F.col("survived").isNull())).select(
        "passenger_id", F.col("prediction").cast("int").alias("survived"))
    preds = write_table(preds, f"{run}/predictions")
    export_predictions_csv(preds, f"{run}/submission")
    return preds


def prediction_share_by_receipt_hour(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Share of predicted survivors among the feed's versions, per hour of receipt.

    Every distinct version ``(passenger_id, received_at)`` of the unlabelled
    feed is scored with the saved scoring pipeline (fitted on labelled rows
    when no path is given), so a shift in what arrives - or in how the model
    sees it - shows as a change in the hourly share.
    """
    checkpoint_dir(spark)
    if model_path is None:
        model_path = save_model(spark, fit_svm_pipeline(stored(_svm_rows(spark, base_dir), "svm_rows"),
                                                        {"C": 1.0, "kernel": "linear"}),
                                new_work_dir(spark, "svm_pipeline"))
    model = PipelineModel.load(model_path)
    versions = clean_floats(read_table(spark, base_dir, "passengers_unlabelled")
                            .dropDuplicates(["passenger_id", "received_at"]))
    scored = model.transform(versions).select("received_at", F.col("prediction").cast("int").alias("survived"))
    return (scored.groupBy(F.date_trunc("hour", "received_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("survived").alias("predicted_survivors"))
            .select("hour_start", F.col("versions").cast("long"), F.col("predicted_survivors").cast("long"),
                    (F.col("predicted_survivors") / F.col("versions")).alias("share")))
