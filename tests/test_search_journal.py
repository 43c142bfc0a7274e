"""A search that is cut off and taken up again equals one that never stopped."""

from __future__ import annotations

import pytest
from steerage.plans import models


class CutOff(Exception):
    pass


def scorer(scored, stop=None, one_by_one=True):
    """Scores by a formula, notes what it scores, and fails at the trial after ``stop``."""
    def score_batch(batch):
        found = []
        for params in batch:
            if len(scored) == stop:
                raise CutOff
            scored.append(params)
            found.append(1 / params["C"] + (params["kernel"] == "a"))
            if one_by_one:
                yield [found[-1]]
        if not one_by_one:
            yield found
    return score_batch


def test_resumed_svm_search(spark, sf0001, tmp_path):
    settings = {"trials": 5, "k": 2, "seed": 9}
    resumed = models.search_resume(spark, sf0001, stop=3, journal_path=str(tmp_path / "a"), **settings)
    resumed = [r.asDict() for r in resumed.orderBy("trial").collect()]
    at_once = models.search_resume(spark, sf0001, stop=5, journal_path=str(tmp_path / "b"), **settings)
    assert [r.pop("run") for r in resumed] == [1, 1, 1, 2, 2]
    assert resumed == [{k: v for k, v in r.asDict().items() if k != "run"} for r in at_once.orderBy("trial").collect()]


def test_boosted_recipe_goes_on_from_its_journal(spark, sf0001, tmp_path):
    settings = {"k": 2, "journal_path": str(tmp_path / "j")}
    first = models.boosted_recipe(spark, sf0001, trials=1, **settings)
    again = models.boosted_recipe(spark, sf0001, trials=1, **settings)
    assert sorted(first.collect()) == sorted(again.collect())
    journal = spark.read.parquet(settings["journal_path"])
    assert journal.count() == 1
