"""Outcomes, shuffled columns and default settings on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from steerage.plans.comparison import _shuffled_variants
from steerage.plans.outcomes import training_rows
from steerage.plans.shift import source_shift
from steerage.sources.passengers import PASSENGER_COLUMNS

SCHEMA = ("passenger_id long, survived int, pclass int, name string, sex string, age double, sibsp int, parch int, "
          "ticket string, fare double, cabin string, embarked string")


def passenger(number, survived=0, age=30.0, sex="male"):
    return (number, survived, 1, f"Person {number}", sex, age, 0, 0, f"T{number}", 5.0, None, "S")


def day(n):
    return dt.datetime(2026, 3, n)


def test_later_versions_and_late_outcomes_do_not_enter_the_training_rows(spark):
    labelled = spark.createDataFrame([passenger(1)], SCHEMA)
    versions = spark.createDataFrame(
        [(*passenger(2, age=a), day(d)) for a, d in ((20.0, 1), (21.0, 3), (99.0, 6))] + [(*passenger(3), day(9))],
        SCHEMA + ", received_at timestamp").drop("survived")
    outcomes = spark.createDataFrame([(2, 0, day(5)), (2, 1, day(8)), (3, 1, day(4)), (1, 1, day(4))],
                                     "passenger_id long, survived int, recorded_at timestamp")
    found = {r["passenger_id"]: r for r in training_rows(labelled, versions, outcomes).collect()}
    assert sorted(found) == [1, 2] and found[1]["survived"] == 0
    assert (found[2]["age"], found[2]["survived"], found[2]["first_recorded_at"]) == (21.0, 1, day(5))
    before = {r["passenger_id"]: r["survived"] for r in training_rows(labelled, versions, outcomes, day(8)).collect()}
    assert before == {1: 0, 2: 0}


def test_shift_is_nothing_between_equal_sources_and_null_without_values(spark):
    rows = spark.createDataFrame([passenger(n, age=float(n), sex=s) for n, s in ((1, "male"), (2, "female"))], SCHEMA)
    from pyspark.sql import functions as F
    same = rows.withColumn("source", F.explode(F.array(F.lit("labelled"), F.lit("unlabelled"))))
    assert {r["distance"] for r in source_shift(same).collect()} == {0.0}
    empty = {r["column_name"]: r for r in source_shift(same.where("source = 'labelled'")).collect()}
    assert len(empty) == 7 and empty["age"]["distance"] is None and empty["age"]["labelled"] == 2
    assert {r["labelled"] for r in source_shift(same.limit(0)).collect()} == {0}


def test_a_shuffled_column_keeps_its_values_and_the_others_their_places(spark):
    rows = spark.createDataFrame([passenger(n, age=None if n == 3 else float(n)) for n in range(40)], SCHEMA)
    found = _shuffled_variants(rows, ["age", "ticket"], 1).collect()
    original = {r["passenger_id"]: r for r in found if r["shuffled"] is None}
    aged = {r["passenger_id"]: r for r in found if r["shuffled"] == "age"}
    assert len(original) == len(aged) == 40 and len(found) == 120
    assert all(original[n]["age"] == (None if n == 3 else n) for n in original)
    assert sorted(map(str, (r["age"] for r in aged.values()))) == sorted(map(str, (r["age"] for r in original.values())))
    assert any(aged[n]["age"] != original[n]["age"] for n in aged)
    assert all(aged[n][c] == original[n][c] for n in aged for c in PASSENGER_COLUMNS if c != "age")
