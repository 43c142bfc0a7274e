"""The distributed Merkle tree against one built in a list."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from steerage.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, leaf int, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes):
    """The root of a list of nodes and the siblings of each."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // 3 * 3
            proofs[i] += nodes[start:place] + nodes[place + 1:start + 3]
            at[i] = place // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def plain_tree(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append((ordered, *climb([leaf_of(r) for r in ordered])))
    root, upper = climb([subroot for _, subroot, _ in trees])
    return sorted(((row[0], leaf_of(row), subroot, root, digest(*proof, *above))
                   for (ordered, subroot, proofs), above in zip(trees, upper)
                   for row, proof in zip(ordered, proofs)), key=repr)


def check(spark, rows, **settings):
    docs = spark.createDataFrame(rows, COLUMNS)
    found = merkle.verify_documents(docs, {"text": F.replace("text", F.lit("x"), F.lit(""))}, **settings).collect()
    assert sorted((tuple(r)[:5] for r in found), key=repr) == plain_tree(rows)
    return found


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_equals_a_tree_in_a_list(spark, levels):
    # "\uffee" and "\U0001F600" sort differently by UTF-8 and by UTF-16.
    names = ["b"] * 60 + ["a"] * 28 + [None] * 9 + ["\uffee"] * 3 + ["\U0001F600"] * 2 + ["one"]
    rows = [(i * 7 % 103, name, "en", i, f"line {i}" + "x" * (i % 2), 1, "t") for i, name in enumerate(names)]
    rows += [(5, "b", None, None, None, 1, "t"), (5, "b", "en", 1, "", 1, "t"), (None, "b", "en", 1, "x", 1, "t"),
             (None, None, None, None, None, None, None)] + rows[:2]
    texts = {leaf_of(row): row[4] or "" for row in rows}
    for row in check(spark, rows, block_levels=levels):
        assert row.verified == (row.folded_root == row.root) == ("x" not in texts[row.leaf])


def test_a_version_is_the_tree_of_the_changed_table(spark):
    rows = [(i, "ab"[i % 2], "en", 1, f"{i}\n", 1, "t") for i in range(12)]
    docs = spark.createDataFrame(rows, COLUMNS)
    changed = F.when(F.col("doc_id") == 4, F.lit("new")).otherwise(F.col("text"))
    versions = {r.doc_id: r for r in merkle.merkle_versions(docs, {"text": changed}).collect()}
    rebuilt = plain_tree([(*row[:4], "new", *row[5:]) if row[0] == 4 else row for row in rows])
    assert versions[4].changed and versions[4].copies[-1] == rebuilt[0][3] != versions[4].root
    assert all(not v.changed and v.copies[-1] == v.root for i, v in versions.items() if i != 4)


def test_small_tables(spark):
    check(spark, [(1, "a", "en", 3, "one", 1, "t")])
    check(spark, [(1, "a", "en", 3, "long" * 500000, 1, "t"), (2, None, "en", 3, "\U0001F600", 1, "t")])
    assert not merkle.merkle_versions(spark.createDataFrame([], COLUMNS)).collect()
