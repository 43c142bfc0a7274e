"""Secrets that are short, or share a word with others.  All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import string

import pytest

from steerage.llm import secret_scan


@pytest.mark.parametrize("text, expected", [
    ('password = "Tr0ub4dor&3"', [("password", "Tr0ub4dor&3")]),
    ("db_password: hunter", [("db_password", "hunter")]),
    ('{"user":"bob","password":"S3cretS3cret99","token":"abc"}', [("password", "S3cretS3cret99"), ("token", "abc")]),
    ('{"a": 1, "password": "xyzzy"}', [("password", "xyzzy")]),
    ("https://example.com/x?token=abcdef&pwd=q1&n=2", [("token", "abcdef"), ("pwd", "q1")]),
    ("'secret'=>'plugh',", [("secret", "plugh")]),
    ('token = "24be77aa01"### and', [("token", "24be77aa01")]),
    ("(pwd='a.b;')!", [("pwd", "a.b;")]),
    ("key dGhpc2lzYXRlc3Q1== here", [("", "dGhpc2lzYXRlc3Q1==")]),
    ("the password of the day: none", []), (None, [])])
def test_values_of_secret_names_are_found(spark, text, expected):
    found = secret_scan.find_candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(row["name"], row["value"]) for row in found if not row["value"].startswith("http")] == expected


def test_forest_on_findings_labelled_by_hand(spark):
    """Labels come from how the texts were made, never from the names in them."""
    draw = random.Random(6)
    code = lambda n, of: "".join(draw.choices(of, k=n))
    hexes, mixed, words = "0123456789abcdef", string.ascii_letters + string.digits, ["river", "stone", "winter", "light"]
    rows, secret = [], {}
    for i in range(300):
        key, other = code(40, hexes if i % 2 else mixed), f"{draw.choice(words)}-{draw.choice(words)}-{i:04d}"
        rows.append((i, f"{' '.join(words)} {draw.choice(['token =', 'see', 'for'])} {key} then {other} "
                        f"or 4111-1111-1111-{i:04d}"))
        secret |= {key: True, other: False, f"4111-1111-1111-{i:04d}": False}
    hashed = {hashlib.sha256(value.encode()).hexdigest(): is_secret for value, is_secret in secret.items()}
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 900
    wrong = [r for r in found if hashed[r.value_sha256] != r.is_secret]
    assert len(wrong) <= 45, wrong[:5]


def test_dictionary_holds_whole_words(spark):
    docs = spark.createDataFrame([("internationalization, of Rivers",)] * 3, "text string")
    assert sorted(r.part for r in secret_scan.dictionary(docs, 3).collect()) == ["internationalization", "rivers"]
