"""Raw export lines that arrive in several batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from steerage.sources.manifest import parse_manifest
from steerage.streaming import feeds


def test_each_line_is_parsed_in_its_own_batch_only(spark, tmp_path, monkeypatch):
    """One file in three batches; its lines are made up for the test."""
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    texts = [header, *[f'{i % 7},1,3,"Doe, Mr. {i}",male,20,0,0,T{i},7.5,,S' for i in range(10)], "1,2", ""]
    lines = spark.createDataFrame([(i, "a.csv", i + 1, text) for i, text in enumerate(texts)],
                                  "line_id long, file_name string, line_no int, line string")
    for first in (0, 5, 10):
        lines.where(F.col("line_id").between(first, first + 4)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    parsed, classify = [], feeds.classify_lines
    monkeypatch.setattr(feeds, "classify_lines", lambda some, *rest: parsed.append(some.count()) or classify(some, *rest))
    stored, rejected = feeds.ingest_manifest(feeds.feed_stream(spark, f"{tmp_path}/in", lines.schema), f"{tmp_path}/store",
                                             f"{tmp_path}/progress")
    kept, quarantined, _ = parse_manifest(lines)
    assert sorted(feeds.read_parsed(spark, stored).collect()) == sorted(kept.drop("line_id").collect())
    assert sorted(feeds.read_quarantine(spark, rejected).collect()) == sorted(quarantined.collect())
    assert sum(parsed) == len(texts)
