"""Worked examples and properties of the reusable operators."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from steerage.operators import evaluate
from steerage.operators.features import add_family_features, ticket_counts
from steerage.operators.profile import describe_categorical, describe_numeric
from steerage.operators.quantiles import exact_median, exact_quantiles, leave_one_out_median
from steerage.operators.ranking import row_number_within
from steerage.plans import sketches


def test_exact_quantiles_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, "v", [0.5, 0.6, 0.7, 0.8]).collect()}
    assert got == pytest.approx({0.5: 2.5, 0.6: 2.8, 0.7: 3.7, 0.8: 5.8})


def test_exact_quantiles_match_numpy_under_repartitioning(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.exponential(20, 5000), 1)
    groups = rng.integers(0, 4, 5000)
    pdf = pd.DataFrame({"g": groups.astype(int), "v": values})
    df = spark.createDataFrame(pdf).repartition(7)
    got = exact_quantiles(df, "v", [0.1, 0.5, 0.9], ["g"]).toPandas()
    for _, r in got.iterrows():
        expect = np.quantile(pdf.v[pdf.g == r.g], r.p)
        assert r.value == pytest.approx(expect)


def test_median_hot_group(spark):
    # One group holds most rows; the answer must still be exact.
    pdf = pd.DataFrame({"g": [1] * 9000 + [2] * 3, "v": list(range(9000)) + [5, 6, 7]})
    got = {r["g"]: r["median"] for r in exact_median(spark.createDataFrame(pdf), "v", ["g"]).collect()}
    assert got == {1: 4499.5, 2: 6.0}


def test_row_number_within_is_exact(spark):
    pdf = pd.DataFrame({"k": [0] * 500 + [1] * 20, "id": list(range(520))})
    got = row_number_within(spark.createDataFrame(pdf).repartition(5), ["k"], ["id"], "rn").toPandas()
    got = got.sort_values("id")
    expect = pdf.groupby("k").cumcount() + 1
    assert list(got.rn) == list(expect)


def test_describe_worked_examples(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "b"), (3.0, "a"), (10.0, "a"), (None, None)], "x double, s string")
    num = {r["statistic"]: r["value"] for r in describe_numeric(df, ["x"]).collect()}
    assert num["count"] == 4 and num["mean"] == 4 and num["std"] == pytest.approx(4.08)
    assert (num["50%"], num["60%"], num["70%"], num["80%"]) == (2.5, 2.8, 3.7, 5.8)
    cat = describe_categorical(df, ["s"]).first()
    assert (cat["count"], cat["unique"], cat["top"], cat["freq"]) == (4, 2, "a", 2)


def test_group_count_null_key(spark):
    df = spark.createDataFrame([(1, "A", 0, 0, 10.0, 3, "labelled"), (2, "A", 0, 0, 10.0, 3, "labelled"),
                                (3, "B", 1, 0, 4.0, 3, "unlabelled"), (4, None, 0, 0, None, 3, "unlabelled")],
                               "passenger_id long, ticket string, sibsp int, parch int, fare double, pclass int, "
                               "source string")
    got = {r["passenger_id"]: r for r in add_family_features(df, ticket_counts(df)).collect()}
    assert [got[i]["ticket_group_count"] for i in (1, 2, 3, 4)] == [2, 2, 1, None]
    assert got[4]["group_size"] == 1 and got[3]["group_size"] == 2
    # Missing share takes the class-3 median of present shares: median(5, 5, 4) = 5.
    assert got[4]["fare_p"] == 5.0


def test_roc_auc_worked_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.35), (1, 0.8)], "y int, s double")
    assert evaluate.roc_auc(df, "s", "y").first()["auc"] == pytest.approx(0.75)


def test_stratified_folds_worked_example(spark):
    df = spark.createDataFrame([(i, 0 if i <= 4 else 1) for i in range(1, 9)], "passenger_id long, survived int")
    got = evaluate.stratified_folds(df, 3).orderBy("passenger_id").toPandas()
    sizes = got.groupby(["survived", "fold"]).size()
    assert sizes.max() - sizes.min() <= 1
    for _, part in got.groupby("survived"):
        assert list(part.sort_values("passenger_id").fold) == sorted(part.fold)


def test_holdout_exact_size_and_partition_invariance(spark):
    df = spark.range(1, 892).withColumnRenamed("id", "passenger_id")
    a = evaluate.holdout_split(df, 0.2, 41).where("in_holdout").select("passenger_id")
    b = evaluate.holdout_split(df.repartition(5), 0.2, 41).where("in_holdout").select("passenger_id")
    ids_a = {r[0] for r in a.collect()}
    assert len(ids_a) == 179 and ids_a == {r[0] for r in b.collect()}
    other = {r[0] for r in evaluate.holdout_split(df, 0.2, 7).where("in_holdout").collect()}
    assert other != ids_a


def test_sketches_within_error(spark, sf001, duck001):
    from steerage.plans.common_sql import UNION_SQL
    got = sketches.approx_distinct_tickets(spark, sf001).toPandas()
    exact = duck001.sql(f"SELECT pclass, count(*) n, count(DISTINCT ticket) t FROM ({UNION_SQL}) "
                        f"GROUP BY ROLLUP (pclass)").df()
    merged = got.merge(exact, on="pclass", how="outer")
    assert (merged.passengers == merged.n).all()
    assert ((merged.tickets - merged.t).abs() <= 0.05 * merged.t).all()
    q = sketches.approx_fare_quantiles(spark, sf001).toPandas()
    fares = duck001.sql(f"SELECT pclass, fare FROM ({UNION_SQL}) WHERE fare IS NOT NULL").df()
    for _, r in q.iterrows():
        vals = np.sort(fares.fare[fares.pclass == r.pclass].to_numpy())
        assert r.passengers == len(vals) and r.fare in set(vals)
        lo = np.searchsorted(vals, r.fare, "left")
        hi = np.searchsorted(vals, r.fare, "right")
        target = r.p * len(vals)
        assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_numeric_description_of_an_empty_column(spark):
    rows = spark.createDataFrame([(1.0, None), (3.0, float("nan"))], "a double, b double")
    found = {(r.column_name, r.statistic): r.value for r in describe_numeric(rows, ["a", "b"]).collect()}
    assert len(found) == 18 and found["a", "50%"] == 2.0 and found["b", "count"] == 0.0
    assert all(v is None for (name, statistic), v in found.items() if name == "b" and statistic != "count")


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10])
def test_leave_one_out_median(spark, n):
    values = np.random.default_rng(n).integers(0, 6, n).astype(float)
    rows = spark.createDataFrame([("a", float(v)) for v in values] + [("a", None), ("b", 1.0)], "g string, x double")
    found = {r.value: r.median for r in leave_one_out_median(rows, "x", ["g"]).where("g = 'a'").collect()}
    for i, v in enumerate(values):
        assert found[v] == (np.median(np.delete(values, i)) if n > 1 else None)
