"""Spark ML stages for the passenger scoring pipelines.

Every stage that learns from data is an ``Estimator`` whose ``Model`` keeps
only small, JSON-serialisable state (medians, thresholds, means, vocabularies),
so a whole pipeline - from raw passenger columns to a prediction - saves and
loads with Spark's own ``PipelineModel`` writer and reader.  Transforms are
built-in column expressions; only the random Fourier feature map runs numpy
inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steerage.functions.values import indicator, nan_to_null
from steerage.operators.cluster import band_of, fit_bands
from steerage.operators.features import fit_vocabulary
from steerage.operators.quantiles import exact_median


# Where the metadata of a column of random Fourier features says how it was made.
KERNEL_NOTE = "random_fourier"


class _Saveable(DefaultParamsReadable, DefaultParamsWritable):
    pass


def _json_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=TypeConverters.toString)


class MedianFillModel(Model, HasInputCols, _Saveable):
    fills = _json_param("fills", "column -> fill value, as JSON")

    @keyword_only
    def __init__(self, inputCols=None, fills=None):
        super().__init__()
        self._setDefault(fills="{}")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = json.loads(self.getOrDefault(self.fills))
        return df.withColumns({c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(v).cast("double"))
                               for c, v in fills.items()})


class MedianFill(Estimator, HasInputCols, _Saveable):
    """Fill NULL/NaN with the exact median learned at fit time."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MedianFillModel:
        cols = self.getInputCols()
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in cols])).alias("kv")).select("kv.*")
        medians = {r["c"]: r["median"] for r in exact_median(long, "v", ["c"]).collect()}
        fills = {c: medians.get(c) for c in cols}
        return MedianFillModel(inputCols=self.getInputCols(), fills=json.dumps(fills))


class FamilyColumns(Transformer, _Saveable):
    """family_size = sibsp + parch + 1 and is_alone = (family_size == 1)."""

    def __init__(self):
        super().__init__()

    def _transform(self, df: DataFrame) -> DataFrame:
        fam = (F.col("sibsp") + F.col("parch") + 1).cast("int")
        return df.withColumn("family_size", fam).withColumn("is_alone", indicator(fam == 1))


class OrderedBandsModel(Model, HasInputCol, HasOutputCol, _Saveable):
    thresholds = Param(Params._dummy(), "thresholds", "band upper bounds", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, thresholds=None):
        super().__init__()
        self._setDefault(thresholds=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(),
                             band_of(F.col(self.getInputCol()), self.getOrDefault(self.thresholds)))


class OrderedBands(Estimator, HasInputCol, HasOutputCol, HasSeed, _Saveable):
    """Ordered one-dimensional k-means bands (0 = lowest centroid)."""
    k = Param(Params._dummy(), "k", "number of bands", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, k=3, seed=42):
        super().__init__()
        self._setDefault(k=3)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> OrderedBandsModel:
        fit = fit_bands(df, self.getInputCol(), self.getOrDefault(self.k), self.getOrDefault(self.seed))
        return OrderedBandsModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                 thresholds=fit["thresholds"])


class ZScaleModel(Model, HasInputCols, _Saveable):
    stats = _json_param("stats", "column -> [mean, sd], as JSON")

    @keyword_only
    def __init__(self, inputCols=None, stats=None):
        super().__init__()
        self._setDefault(stats="{}")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        stats = json.loads(self.getOrDefault(self.stats))
        return df.withColumns({f"{c}_z": (F.col(c) - F.lit(m)) / F.lit(sd) for c, (m, sd) in stats.items()})


class ZScale(Estimator, HasInputCols, _Saveable):
    """Centre and divide by the population standard deviation (1 when it is 0)."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ZScaleModel:
        cols = self.getInputCols()
        row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        stats = {c: [row[f"m{i}"] or 0.0, 1.0 if not row[f"s{i}"] else row[f"s{i}"]] for i, c in enumerate(cols)}
        return ZScaleModel(inputCols=cols, stats=json.dumps(stats))


class OneHotSlotsModel(Model, HasInputCols, HasOutputCol, _Saveable):
    vocabulary = _json_param("vocabulary", "column -> sorted levels (null last), as JSON")

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, vocabulary=None):
        super().__init__()
        self._setDefault(vocabulary="{}")
        self._set(**self._input_kwargs)

    def slot_names(self) -> list[str]:
        vocab = json.loads(self.getOrDefault(self.vocabulary))
        return [f"{c}={'null' if v is None else v}" for c, vals in vocab.items() for v in vals]

    def _transform(self, df: DataFrame) -> DataFrame:
        vocab = json.loads(self.getOrDefault(self.vocabulary))
        slots = []
        for c, vals in vocab.items():
            for v in vals:
                hit = F.col(c).isNull() if v is None else (F.col(c).cast("string") == F.lit(v))
                slots.append(indicator(hit).cast("double"))
        return df.withColumn(self.getOutputCol(), F.array(*slots))


class OneHotSlots(Estimator, HasInputCols, HasOutputCol, _Saveable):
    """One slot per level seen at fit (sorted; NULL last when seen); unseen values give zeros."""

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> OneHotSlotsModel:
        vocab = fit_vocabulary(df, self.getInputCols())
        return OneHotSlotsModel(inputCols=self.getInputCols(), outputCol=self.getOutputCol(),
                                vocabulary=json.dumps(vocab))


class AssembleFeatures(Transformer, HasInputCols, HasOutputCol, _Saveable):
    """Concatenate numeric and array columns into one ``Vector`` column."""

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        parts = []
        for c in self.getInputCols():
            dtype = df.schema[c].dataType
            parts.append(F.col(c).cast("array<double>") if isinstance(dtype, T.ArrayType)
                         else F.array(F.col(c).cast("double")))
        return df.withColumn(self.getOutputCol(), array_to_vector(F.concat(*parts)))


def fourier_map(seed: int, gamma: float, dim: int):
    """The random Fourier features of a seed: a function from rows to ``dim`` columns.

    It uses numpy only and is shipped whole, so executors need nothing else.
    """
    def features(x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(x.shape[1], dim))
        b = rng.uniform(0.0, 2.0 * np.pi, size=dim)
        return np.sqrt(2.0 / dim) * np.cos(x @ w + b)
    return features


def before_kernel(df: DataFrame, column: str):
    """The column that ``column`` of ``df`` was mapped from and the map; itself and no map for other columns."""
    note = df.schema[column].metadata.get(KERNEL_NOTE)
    if note is None or note["inputCol"] not in df.columns:
        return column, None
    return note["inputCol"], fourier_map(note["seed"], note["gamma"], note["dim"])


class RandomFourierModel(Model, HasInputCol, HasOutputCol, HasSeed, _Saveable):
    gamma = Param(Params._dummy(), "gamma", "kernel width", typeConverter=TypeConverters.toFloat)
    numFeatures = Param(Params._dummy(), "numFeatures", "output dimension", typeConverter=TypeConverters.toInt)
    inputDim = Param(Params._dummy(), "inputDim", "input dimension", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, seed=None, gamma=None, numFeatures=None, inputDim=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        features = fourier_map(self.getOrDefault(self.seed), self.getOrDefault(self.gamma),
                               self.getOrDefault(self.numFeatures))
        d_in = self.getOrDefault(self.inputDim)

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def fourier(xs: pd.Series) -> pd.Series:
            return pd.Series(list(features(np.stack(xs.to_numpy()) if len(xs) else np.zeros((0, d_in)))))

        # A classifier that finds this note maps the input itself, inside its tasks.
        note = {KERNEL_NOTE: {"inputCol": self.getInputCol(), "seed": self.getOrDefault(self.seed),
                              "gamma": self.getOrDefault(self.gamma), "dim": self.getOrDefault(self.numFeatures)}}
        mapped = array_to_vector(fourier(vector_to_array(F.col(self.getInputCol()))))
        return df.withColumn(self.getOutputCol(), mapped.alias(self.getOutputCol(), metadata=note))


class RandomFourier(Estimator, HasInputCol, HasOutputCol, HasSeed, _Saveable):
    """Random Fourier features approximating exp(-gamma * |x - y|^2) (Rahimi and Recht, 2007).

    ``gamma`` <= 0 means ``1 / (n_features * variance of all feature values)``,
    learned at fit time.
    """
    gamma = Param(Params._dummy(), "gamma", "kernel width (<= 0: from the data)", typeConverter=TypeConverters.toFloat)
    numFeatures = Param(Params._dummy(), "numFeatures", "output dimension", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, seed=7, gamma=0.0, numFeatures=256):
        super().__init__()
        self._setDefault(gamma=0.0, numFeatures=256)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> RandomFourierModel:
        arr = vector_to_array(F.col(self.getInputCol()))
        d_in = df.select(F.size(arr).alias("d")).first()["d"]
        gamma = self.getOrDefault(self.gamma)
        if gamma <= 0:
            stats = df.select(F.explode(arr).alias("v")).agg(F.var_pop("v").alias("var")).first()
            var = stats["var"] or 1.0
            gamma = 1.0 / (d_in * var) if var > 0 else 1.0
        return RandomFourierModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                  seed=self.getOrDefault(self.seed), gamma=float(gamma),
                                  numFeatures=self.getOrDefault(self.numFeatures), inputDim=int(d_in))
