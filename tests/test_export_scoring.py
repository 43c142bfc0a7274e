"""The job from export files to a submission names every passenger once."""

from __future__ import annotations

import re

from steerage.plans import export_scoring, manifest


def test_every_exported_passenger_is_predicted(spark, sf0001, tmp_path):
    predicted = export_scoring.manifest_submission_recipe(spark, sf0001).toPandas()
    parsed = manifest.manifest_parse(spark, sf0001).toPandas()
    rejected = manifest.manifest_quarantine(spark, sf0001).toPandas()
    lines = spark.read.parquet(f"{sf0001}/manifest_lines.parquet").toPandas().sort_values("line_no")
    headers = lines.groupby("file_name").line.first()
    bare = {name for name, header in headers.items() if header.startswith("PassengerId") and "Survived" not in header}
    begun = {int(m[0]) for line in rejected[rejected.file_name.isin(bare)].line if (m := re.match(r"[+-]?\d+(?=,|\r?$)", line))}
    assert predicted.passenger_id.is_unique and set(predicted.survived) == {0, 1}
    assert set(predicted[predicted.basis == "features"].passenger_id) == set(parsed[parsed.survived.isna()].passenger_id)
    assert set(predicted[predicted.basis == "default"].passenger_id) == begun - set(parsed.passenger_id)
    assert predicted[predicted.basis == "default"].survived.nunique() == 1


def test_lost_passengers_by_hand(spark):
    header, labelled = "PassengerId,Pclass,Name", "PassengerId,Survived,Pclass"
    files = {"a": [header, '7,"open', "8,1,x", "abc,1", "9\r"], "b": [labelled, "10,x"], "c": ["Name,PassengerId", "11,3"]}
    lines = [(i * 10 + n, name, n + 1, line) for i, (name, text) in enumerate(files.items()) for n, line in enumerate(text)]
    table = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    parsed = spark.createDataFrame([(8,)], "passenger_id long")
    found = export_scoring.lost_passengers(table, table.where("line_no > 1"), parsed)
    assert sorted(r.passenger_id for r in found.collect()) == [7, 9]
