"""The distributed operators against short NumPy / pandas formulas, on generated inputs.

Inputs favour the awkward cases: few distinct values (ties), one group
holding most rows, NULLs and NaNs, single-row groups.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from steerage.operators import evaluate
from steerage.operators.quantiles import exact_quantiles
from steerage.operators.ranking import row_number_within

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.just(float("nan")), st.integers(-3, 3).map(float),
                   st.floats(-1e6, 1e6, allow_nan=False))
# Group 0 is drawn far more often than the others: a hot group.
groups = st.sampled_from([0, 0, 0, 0, 1, 2])
rows = st.lists(st.tuples(groups, values), min_size=1, max_size=120)


@SETTINGS
@given(data=rows, parts=st.integers(1, 6))
def test_exact_quantiles_match_numpy(spark, data, parts):
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    df = spark.createDataFrame(data, "g int, v double").repartition(parts)
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    pdf = pd.DataFrame(data, columns=["g", "v"])
    expect = {}
    for g, part in pdf.groupby("g"):
        present = part.v.dropna().to_numpy()
        for p in probs:
            if len(present):
                expect[(g, p)] = float(np.quantile(present, p))
    assert got.keys() == expect.keys()
    for key, v in expect.items():
        assert got[key] == pytest.approx(v, rel=1e-12, abs=1e-9), key


@SETTINGS
@given(data=st.lists(st.tuples(groups, st.integers(0, 4)), min_size=1, max_size=150), parts=st.integers(1, 6))
def test_row_numbers_match_pandas(spark, data, parts):
    pdf = pd.DataFrame(data, columns=["g", "v"])
    pdf["id"] = np.arange(len(pdf))
    df = spark.createDataFrame(pdf).repartition(parts)
    got = row_number_within(df, ["g"], ["v", "id"], "rn").toPandas().set_index("id").rn
    expect = pdf.sort_values(["g", "v", "id"]).groupby("g").cumcount() + 1
    assert (got.loc[expect.index].to_numpy() == expect.to_numpy()).all()


def pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float | None:
    pos, neg = scores[labels == 1], scores[labels == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


@SETTINGS
@given(data=st.lists(st.tuples(st.integers(0, 1), st.integers(-2, 2).map(float)), min_size=1, max_size=100),
       parts=st.integers(1, 6))
def test_roc_auc_matches_pairwise_count(spark, data, parts):
    df = spark.createDataFrame(data, "y int, s double").repartition(parts)
    got = evaluate.roc_auc(df, "s", "y").first()["auc"]
    arr = np.array(data, dtype=float)
    expect = pairwise_auc(arr[:, 1], arr[:, 0])
    if expect is None:
        assert got is None
    else:
        assert math.isclose(got, expect, rel_tol=1e-12)
