"""The range table: merges touch only the ranges they change, and merging again changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from steerage.sources.ranges import RangeTable

SCHEMA = T.StructType([T.StructField("passenger_id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("received_at", T.LongType())])


def files_below(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith("parquet")}


def test_merge_touches_only_the_ranges_it_changes(spark, tmp_path):
    table = RangeTable(spark, str(tmp_path), SCHEMA)

    def rows(*values):
        return spark.createDataFrame(list(values), SCHEMA)

    table.create(rows(*[(i, f"n{i}", 1) for i in range(40)], (5, "old", 0), (5, "n5", 1)), width=10)
    before = table.folders()
    batch = rows((12, "new", 2), (12, "newer", 3), (13, "n13", 2), (25, "late", 0), (55, None, 1), (55, None, 1))
    changes = {r[0]: tuple(r)[1:] for r in table.merge(batch).collect()}
    assert changes == {12: (3, 1, "updated"), 13: (2, 1, "unchanged"), 25: (1, 1, "unchanged"), 55: (1, None, "inserted")}
    after = table.folders()
    assert {part for part in after if after[part] != before.get(part)} == {1, 5}
    expected = {i: (f"n{i}", 1) for i in range(40)} | {12: ("newer", 3), 13: ("n13", 2), 55: (None, 1)}
    assert {r[0]: tuple(r)[1:] for r in table.read().collect()} == expected

    files = files_below(tmp_path)
    assert {r["change"] for r in table.merge(batch).collect()} == {"unchanged"}
    assert files_below(tmp_path) == files and table.read().count() == len(expected)


def test_merge_into_an_empty_table(spark, tmp_path):
    table = RangeTable(spark, str(tmp_path), SCHEMA)
    table.create(spark.createDataFrame([], SCHEMA))
    assert table.read().isEmpty() and table.merge(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert [r["change"] for r in table.merge(spark.createDataFrame([(1, "a", 1)], SCHEMA)).collect()] == ["inserted"]
    assert table.read().count() == 1
