"""The export-line parser against a plain-Python reading of the same rules."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from steerage.plans import manifest

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")


def split_line(text):
    """Fields of a CSV line, or None when a quote never closes or sits inside a bare field."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            value, i = "".join(buf), j + 1
            if i < n and text[i] != ",":
                return None
        else:
            j = i
            while j < n and text[j] != ",":
                if text[j] == '"':
                    return None
                j += 1
            value, i = text[i:j], j
        fields.append(value if value != "" else None)
        if i >= n:
            return fields
        i += 1


def brute_force(lines: pd.DataFrame):
    lines = lines.sort_values("line_id")
    parsed, rejected, seen = {}, {}, {}
    for fname, part in lines.groupby("file_name"):
        part = part.sort_values("line_no")
        header = part.line.iloc[0].removesuffix("\r")
        names = [h.strip().lower() for h in header.split(",")]
        labelled = "survived" in names
        for rec in part.itertuples():
            text = rec.line.removesuffix("\r")
            if text == "" or text == header:
                continue
            fields = split_line(text)
            if fields is None:
                rejected[rec.line_id] = "open_quote"
                continue
            if len(fields) != len(names):
                rejected[rec.line_id] = "field_count"
                continue
            row = dict(zip(names, fields))
            ints = ["passengerid", "pclass", "sibsp", "parch"] + (["survived"] if labelled else [])
            if any(row[c] is None or not INT.match(row[c]) for c in ints) or any(
                    row[c] is not None and not DEC.match(row[c]) for c in ["age", "fare"]):
                rejected[rec.line_id] = "bad_number"
                continue
            if int(row["pclass"]) not in (1, 2, 3):
                rejected[rec.line_id] = "bad_class"
                continue
            if labelled and int(row["survived"]) not in (0, 1):
                rejected[rec.line_id] = "bad_label"
                continue
            if row["sex"] not in ("male", "female"):
                rejected[rec.line_id] = "bad_sex"
                continue
            seen.setdefault(int(row["passengerid"]), []).append((rec.line_id, row, labelled, fname, rec.line_no))
    for pid, versions in seen.items():
        versions.sort(key=lambda v: v[0])
        line_id, row, labelled, fname, line_no = versions[0]
        parsed[pid] = (int(row["survived"]) if labelled else None, int(row["pclass"]), row["name"], row["sex"],
                       None if row["age"] is None else float(row["age"]), int(row["sibsp"]), int(row["parch"]),
                       row["ticket"], None if row["fare"] is None else float(row["fare"]), row["cabin"],
                       row["embarked"], fname, line_no)
        for later in versions[1:]:
            rejected[later[0]] = "duplicate_id"
    return parsed, rejected


@pytest.fixture(scope="module")
def expected(sf001):
    return brute_force(pd.read_parquet(os.path.join(sf001, "manifest_lines.parquet")))


def test_parse_matches_brute_force(spark, sf001, expected):
    parsed, _ = expected
    got = manifest.manifest_parse(spark, sf001).toPandas()
    assert got.passenger_id.is_unique and len(got) == len(parsed)
    for rec in got.itertuples(index=False):
        want = parsed[rec.passenger_id]
        have = tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in rec[1:])
        assert have == want


def test_quarantine_matches_brute_force(spark, sf001, expected):
    _, rejected = expected
    got = manifest.manifest_quarantine(spark, sf001).toPandas()
    assert dict(zip(got.line_id, got.reason)) == rejected


def test_file_summary_balances(spark, sf001):
    got = manifest.manifest_file_summary(spark, sf001).toPandas()
    assert (got.lines == got.blank_lines + got.header_lines + got.passengers + got.rejected).all()
    assert set(got.kind) <= {"labelled", "unlabelled"}


def test_load_merge_is_idempotent(spark, sf001, tmp_path):
    root = str(tmp_path / "stores")
    first = manifest.manifest_load_merge(spark, sf001, root).toPandas().set_index("target")
    assert (first.parsed == first.inserted + first.updated + first.unchanged).all()
    labelled, unlabelled = manifest.load_stores(spark, sf001, root)
    parsed, _, _ = manifest.parse_and_store(spark, sf001, str(tmp_path / "again"))
    second = manifest.merge_parsed(spark, parsed, labelled, unlabelled).toPandas().set_index("target")
    assert (second.inserted == 0).all() and (second.updated == 0).all()
    assert (second.unchanged == first.parsed).all()


def test_long_quoted_fields_match(spark):
    """Made-up lines with fields far longer than a stack of matches would hold."""
    from steerage.sources.manifest import LINE

    lines = [('1,"' + "x" * 100_000 + '",2',), ('1,"' + '""' * 50_000 + '",2',), ('1,"open,2',)]
    found = spark.createDataFrame(lines, "line string").selectExpr("line", "length(line) n")
    assert [row[0] for row in found.select(found.line.rlike(LINE)).collect()] == [True, True, False]


def test_every_odd_line_is_parsed_or_quarantined(spark):
    """Made-up lines: numbers that do not fit, an empty first field, and quotes inside a bare field."""
    from steerage.sources.manifest import parse_manifest

    header = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    texts = [header,
             '1,3,Doe "Al" B,male,30,0,0,T1,7,,S',
             '2,3,"Doe, Mr. Al ""Bo"" C",male,30,0,0,T1,7,,S',
             '99999999999999999999,3,X,male,30,0,0,T1,7,,S',
             '4,3,X,male,30,3000000000,0,T1,7,,S',
             ',3,X,male,30,0,0,T1,7,,S',
             '6,3000000000,X,male,30,0,0,T1,7,,S',
             '7,99999999999999999999,X,male,30,0,0,T1,7,,S',
             '8,3,Doe "Al,male,30,0,0,T1,7,,S',
             '9,3,"' + "x" * 100_000 + '",male,30,0,0,T1,7,,S']
    lines = spark.createDataFrame([(i, "f.csv", i, t) for i, t in enumerate(texts, 1)],
                                  "line_id long, file_name string, line_no int, line string")
    kept, rejected, _ = parse_manifest(lines)
    names = {r["passenger_id"]: r["name"] for r in kept.collect()}
    assert names == {1: 'Doe "Al" B', 2: 'Doe, Mr. Al "Bo" C', 9: "x" * 100_000}
    assert {r["line_id"]: r["reason"] for r in rejected.collect()} == {
        4: "bad_number", 5: "bad_number", 6: "bad_number", 7: "bad_class", 8: "bad_class", 9: "open_quote"}


def test_loaded_rows_get_the_time_of_the_load(spark, sf0001, tmp_path):
    labelled, unlabelled = manifest.load_stores(spark, sf0001, str(tmp_path))
    parsed, _, _ = manifest.parse_and_store(spark, sf0001, str(tmp_path / "lines"))
    known = unlabelled.read().limit(3).withColumn("survived", F.lit(None).cast("int")).withColumn("pclass", F.lit(9))
    parsed = parsed.unionByName(known.drop("received_at"), allowMissingColumns=True).checkpoint()
    latest = unlabelled.read().agg(F.max("received_at")).first()[0]
    counts = {r.target: r for r in manifest.merge_parsed(spark, parsed, labelled, unlabelled).collect()}
    assert counts["unlabelled"].updated == 3 and counts["unlabelled"].inserted > 0
    stored = unlabelled.read()
    assert stored.where("received_at IS NULL").isEmpty()
    loaded = stored.where(F.col("received_at") > F.lit(latest))
    assert loaded.count() == 3 + counts["unlabelled"].inserted
    assert loaded.select("received_at").distinct().count() == 1
    for again in manifest.merge_parsed(spark, parsed, labelled, unlabelled).collect():
        assert again.inserted == again.updated == 0
    assert unlabelled.read().exceptAll(stored).isEmpty()
