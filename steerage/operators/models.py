"""Classifiers and the scoring pipelines built from the package's stages.

* ``SoftMarginSVC`` fits a linear soft-margin classifier minimising
  ``C * sum(hinge) + |w|^2 / 2`` over all rows, in a few passes (see
  ``soft_margin``).
* The Gaussian kernel is approximated with random Fourier features ahead of
  the linear classifier (seeded, so refits repeat).  The classifier works them
  out itself where it needs them, so they are not stored.
* Boosted trees are those of Spark's ``GBTClassifier``, learned from counted
  cells (see ``boosting``); the search-space names map to its parameters in
  ``boosted_params``.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.operators import stages as st
from steerage.operators.boosting import BoostedTrees
from steerage.operators.soft_margin import fit_distributed

FOURIER_FEATURES = 256
FOURIER_SEED = 7
# Parameters each model understands; anything else in a space is rejected.
SVM_PARAMS = {"C", "kernel", "gamma", "degree"}
BOOSTED_PARAMS = {"n_estimators", "max_depth", "learning_rate", "gamma", "subsample", "colsample_bytree",
                  "min_child_weight"}
# Spark's information gain is per row, XGBoost's split penalty is a loss sum:
# the searched penalty in [0, 5] is scaled into a comparable gain range.
SPLIT_PENALTY_SCALE = 0.002


class SoftMarginModel(Model, HasFeaturesCol, st._Saveable):
    """A fitted ``SoftMarginSVC``: adds ``rawPrediction`` (minus the margin, the margin) and ``prediction``."""
    weights = Param(Params._dummy(), "weights", "coefficients, then the intercept",
                    typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, featuresCol="features", weights=None):
        super().__init__()
        self._setDefault(featuresCol="features")
        self._set(**self._input_kwargs)

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.weights)[:-1])

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.weights)[-1]

    def _transform(self, df: DataFrame) -> DataFrame:
        *w, intercept = self.getOrDefault(self.weights)
        column, kernel = st.before_kernel(df, self.getFeaturesCol())
        x = vector_to_array(column)
        if kernel:
            @F.pandas_udf("double")
            def margin_after_kernel(xs: pd.Series) -> pd.Series:
                return pd.Series(kernel(np.stack(xs.to_numpy())) @ np.array(w) + intercept if len(xs) else [], dtype=float)

            margin = margin_after_kernel(x)
        else:
            products = F.zip_with(x, F.array(*map(F.lit, w)), lambda a, b: a * b)
            margin = F.aggregate(products, F.lit(float(intercept)), lambda total, one: total + one)
        raw = array_to_vector(F.array(-F.col("_margin"), F.col("_margin")))
        return (df.withColumn("_margin", margin).withColumn("rawPrediction", raw)
                .withColumn("prediction", (F.col("_margin") > 0).cast("double")).drop("_margin"))


class SoftMarginSVC(Estimator, HasFeaturesCol, HasLabelCol, st._Saveable):
    """Linear soft-margin SVM with cost ``C``."""
    C = Param(Params._dummy(), "C", "cost of margin violations", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", C=1.0):
        super().__init__()
        self._setDefault(C=1.0, featuresCol="features", labelCol="label")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> SoftMarginModel:
        column, kernel = st.before_kernel(df, self.getFeaturesCol())
        weights = fit_distributed(df, column, self.getLabelCol(), self.getOrDefault(self.C), *filter(None, [kernel]))
        return SoftMarginModel(featuresCol=self.getFeaturesCol(), weights=weights.tolist())


def svm_preprocessing(fare_bands: int = 3, fare_seed: int = 42) -> list:
    """Stages from raw passenger columns to the ``features`` vector of the SVM job."""
    return [
        st.MedianFill(inputCols=["age", "fare"]),
        st.FamilyColumns(),
        st.OrderedBands(inputCol="fare", outputCol="fare_cluster", k=fare_bands, seed=fare_seed),
        st.ZScale(inputCols=["age", "fare", "family_size"]),
        st.OneHotSlots(inputCols=["pclass", "sex", "embarked", "is_alone", "fare_cluster"], outputCol="slots"),
        st.AssembleFeatures(inputCols=["age_z", "fare_z", "family_size_z", "slots"], outputCol="features"),
    ]


def svm_classifier(params: dict) -> list:
    """Classifier stages for SVM parameters ``C``, ``kernel`` and ``gamma`` (``degree`` is ignored)."""
    unknown = set(params) - SVM_PARAMS
    if unknown:
        raise ValueError(f"unknown SVM parameters {sorted(unknown)}")
    c = float(params.get("C", 1.0))
    if params.get("kernel", "linear") == "rbf":
        gamma = float(params.get("gamma", 0.0) or 0.0)
        return [st.RandomFourier(inputCol="features", outputCol="kernel_features", seed=FOURIER_SEED,
                                 gamma=gamma, numFeatures=FOURIER_FEATURES),
                SoftMarginSVC(featuresCol="kernel_features", labelCol="label", C=c)]
    return [SoftMarginSVC(featuresCol="features", labelCol="label", C=c)]


def svm_pipeline(params: dict) -> Pipeline:
    return Pipeline(stages=svm_preprocessing() + svm_classifier(params))


def boosted_params(params: dict) -> dict:
    """Map searched boosted-tree parameters to ``GBTClassifier`` settings."""
    unknown = set(params) - BOOSTED_PARAMS
    if unknown:
        raise ValueError(f"unknown boosted-tree parameters {sorted(unknown)}")
    out = {}
    if "n_estimators" in params:
        out["maxIter"] = int(float(params["n_estimators"]))
    if "max_depth" in params:
        out["maxDepth"] = int(float(params["max_depth"]))
    if "learning_rate" in params:
        out["stepSize"] = float(params["learning_rate"])
    if "gamma" in params:
        out["minInfoGain"] = float(params["gamma"]) * SPLIT_PENALTY_SCALE
    if "subsample" in params:
        out["subsamplingRate"] = float(params["subsample"])
    if "colsample_bytree" in params:
        out["featureSubsetStrategy"] = repr(round(float(params["colsample_bytree"]), 6))
    if "min_child_weight" in params:
        out["minInstancesPerNode"] = max(1, int(round(float(params["min_child_weight"]))))
    return out


def boosted_classifier(params: dict, seed: int = 41) -> list:
    return [BoostedTrees(featuresCol="features", labelCol="label", seed=seed, settings=json.dumps(boosted_params(params)))]


def assemble_columns(columns) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def margin_of(predictions: DataFrame) -> DataFrame:
    """Add ``margin``: the signed decision value (raw score of the positive class)."""
    return predictions.withColumn("margin", vector_to_array("rawPrediction")[1])


def as_label(df: DataFrame, label: str = "survived") -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))
