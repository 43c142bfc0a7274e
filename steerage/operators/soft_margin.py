"""Fits of the soft-margin classifier by Newton steps.

``fit_margin`` fits rows that one task can hold.  ``fit_distributed`` fits a
whole table: it starts from the weights of a small seeded part and improves
them on all rows.  Each step adds up the loss, its gradient and its curvature
in one pass, and a handful of steps reach the minimum, where a gradient method
needs hundreds of passes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.session import share_package

# The hinge is rounded off this far around its corner, less and less.  The first
# value is above 1, so that all rows count where the fit begins, at zero weights.
ROUNDINGS = (2.0, 1.0, 0.3, 0.1, 0.03)
NEWTON_STEPS = 30
START_ROWS = 20_000
ADDERS = 4
# Small tables are read by few tasks, as every step reads them again.
TASK_ROWS = 50_000
# Rows whose features are worked out at once: few enough to stay in a processor's cache.
ROWS_AT_ONCE = 1_000
# A fit to all rows ends when a step promises less than this share of the loss.
LEAST_GAIN = 2e-5
# Hashes that draw rows lie below this number.
DRAWS = 1 << 40
DRAWN = pa.schema([("draw", pa.float64()), ("label", pa.float64()), ("x", pa.list_(pa.float64()))])


def fit_margin(x: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Weights that minimise ``cost * sum(hinge) + |w|^2 / 2``; the last column of ``x`` is the free intercept."""
    shrink = np.ones(x.shape[1])
    shrink[-1] = 1e-8
    w = np.zeros(x.shape[1])
    for h in ROUNDINGS:
        def loss(w):
            gap = 1 + h - y * (x @ w)
            return cost * np.where(gap > 2 * h, gap - h, np.maximum(gap, 0) ** 2 / (4 * h)).sum() + shrink @ w**2 / 2

        now = loss(w)
        for _ in range(NEWTON_STEPS):
            gap = 1 + h - y * (x @ w)
            gradient = shrink * w - cost * (x.T @ (y * np.clip(gap / (2 * h), 0, 1)))
            near = (gap > 0) & (gap < 2 * h)
            for curved in (x[near], x):  # all rows bound the curvature: that step always descends
                step = np.linalg.solve(cost / (2 * h) * (curved.T @ curved) + np.diag(shrink + 1e-6), gradient)
                size = 1.0
                while (after := loss(w - size * step)) > now - 1e-4 * size * (gradient @ step) and size > 1e-4:
                    size /= 2
                if after < now * (1 - 1e-6):
                    break
            else:
                break
            w, now = w - size * step, after
    return w


def _with_ones(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def _packed(rows: DataFrame, drawn: int = -1) -> DataFrame:
    """The rows (x, label) as compressed matrices, column by column: -1 or 1 for the label, then x.

    Most features are indicators, which take next to no room this way.  Rows
    whose ``draw`` (by default a hash of the row) is at most ``drawn`` are
    listed apart as well, so that working out the features once is enough.
    """
    if "draw" not in rows.columns:
        rows = rows.withColumn("draw", F.pmod(F.xxhash64("x", "label"), F.lit(DRAWS)))

    def pack(batches):
        for batch in batches:
            if len(batch):
                x = batch.column("x").flatten().to_numpy().reshape(len(batch), -1)
                y = np.where(batch.column("label").to_numpy() > 0, 1.0, -1.0)
                block = pa.compress(np.vstack([y, x.T]).tobytes(), "lz4", asbytes=True)
                draw = batch.column("draw").to_numpy()
                taken = draw <= drawn
                some = np.column_stack([draw, y, x])[taken] if taken.any() else np.zeros(0)
                yield pa.RecordBatch.from_pydict({"rows": [len(x)], "width": [x.shape[1] + 1], "block": [block],
                                                  "drawn": [some.tobytes()]})

    return rows.mapInArrow(pack, "rows long, width long, block binary, drawn binary")


def drawn_rows(blocks: DataFrame) -> DataFrame:
    """The rows that ``_packed`` listed apart: draw, label (-1 or 1), x."""
    def unpack(batches):
        for batch in batches:
            for width, drawn in zip(batch.column("width").to_pylist(), batch.column("drawn").to_pylist()):
                some = np.frombuffer(drawn).reshape(-1, width + 1)
                yield pa.RecordBatch.from_pydict({"draw": some[:, 0], "label": some[:, 1], "x": list(some[:, 2:])}, DRAWN)

    return blocks.select("width", "drawn").mapInArrow(unpack, "draw double, label double, x array<double>")


def _unpacked(batch: pa.RecordBatch):
    """The matrices of ``_packed``, a row for each row."""
    for n, width, block in zip(*(batch.column(c).to_pylist() for c in ("rows", "width", "block"))):
        yield np.frombuffer(pa.decompress(block, 8 * n * width, "lz4")).reshape(width, n).T


def _added(parts):
    total = None
    for part in parts:
        total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})


def _sums(blocks: DataFrame, features, w: np.ndarray, h: float) -> tuple[float, np.ndarray, np.ndarray]:
    """The rounded hinge over all rows at the weights ``w``, its gradient and its curvature."""
    def measure(batches):
        def parts():
            for batch in batches:
                for whole in _unpacked(batch):
                    for first in range(0, len(whole), ROWS_AT_ONCE):
                        rows = whole[first:first + ROWS_AT_ONCE]
                        x, y = _with_ones(features(rows[:, 1:])), rows[:, 0]
                        gap = 1 + h - y * (x @ w)
                        near = x[(gap > 0) & (gap < 2 * h)]
                        loss = np.where(gap > 2 * h, gap - h, np.maximum(gap, 0) ** 2 / (4 * h)).sum()
                        yield np.concatenate([[loss], -((y * np.clip(gap / (2 * h), 0, 1)) @ x),
                                              (near.T @ near).ravel() / (2 * h)])
        return _added(parts())

    def add(batches):
        return _added(np.frombuffer(sums) for batch in batches for sums in batch.column("sums").to_pylist())

    found = blocks.select("rows", "width", "block").mapInArrow(measure, "sums binary").repartition(ADDERS).mapInArrow(add, "sums binary").collect()
    total = sum(np.frombuffer(row["sums"]) for row in found)
    return total[0], total[1:len(w) + 1], total[len(w) + 1:].reshape(len(w), len(w))


def fit_distributed(df: DataFrame, features_col: str, label_col: str, cost: float, features=lambda x: x) -> np.ndarray:
    """``fit_margin`` over all rows of a table, the intercept last.

    ``features`` maps a matrix of feature vectors to what the classifier sees;
    it is applied inside the tasks, so wide features are never stored.
    """
    share_package(df.sparkSession)
    rows = df.select(vector_to_array(features_col).alias("x"), F.col(label_col).cast("double").alias("label"))
    n = df.count()
    blocks = _packed(rows.coalesce(math.ceil(n / TASK_ROWS) or 1),
                     int(min(1.0, 2 * START_ROWS / max(n, 1)) * DRAWS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        some = drawn_rows(blocks).orderBy("draw", "x", "label").limit(START_ROWS).toPandas()
        if len(some):
            x, y = _with_ones(features(np.stack(some["x"]))), some["label"].to_numpy()
            w, roundings = fit_margin(x, y, cost * n / len(some)), ROUNDINGS[-1:]
        else:  # few distinct rows, none of them drawn
            first = np.stack(rows.limit(1).toPandas()["x"])
            w, roundings = np.zeros(features(first).shape[1] + 1), ROUNDINGS
        shrink = np.ones(len(w))
        shrink[-1] = 1e-8

        def measure(w, h):
            loss, gradient, curvature = _sums(blocks, features, w, h)
            return (cost * loss + shrink @ w**2 / 2, cost * gradient + shrink * w,
                    cost * curvature + np.diag(shrink + 1e-6))

        for h in roundings:
            now, gradient, curvature = measure(w, h)
            for _ in range(NEWTON_STEPS):
                step, size = np.linalg.solve(curvature, gradient), 1.0
                if gradient @ step < 2 * LEAST_GAIN * now:
                    break
                while (after := measure(w - size * step, h))[0] > now - 1e-4 * size * (gradient @ step) and size > 1e-4:
                    size /= 2
                if after[0] >= now:
                    break
                w, (now, gradient, curvature) = w - size * step, after
        return w
    finally:
        blocks.unpersist()
