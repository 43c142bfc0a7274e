"""Merkle tree over the rows of a dataset, with a version of it for every changed row.

Each source has a tree over its rows, and the sources' roots have one more on
top.  Three neighbours make a node.  The rows of a tree are cut into aligned
blocks of 2187 (three to the seventh), which no node up to their own root
reaches across: a block is hashed in one task, and the block roots are the
rows of the next, much smaller table, until every tree has one root.

A changed row does not rebuild anything.  Its version of the tree copies only
the nodes between the row and the root and shares all others.  Within a block
the copies are made beside the block's own nodes; above it they go on along
the path that all rows of the block have in common, which is joined to the
block, so versions stay spread over the cluster up to the last root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerage.llm.tables import stored
from steerage.operators.ranking import row_number_within

FANOUT = 3
#: Levels within a block, which holds up to FANOUT ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 7
#: The columns of a row that its leaf vouches for, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(values: Iterable[Column]) -> Column:
    """SHA-256 over the values of a row: ``-`` where null, else UTF-8 length, ``:`` and the value."""
    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(value) for value in values]), 256)


class _Block:
    """The nodes of one block of a tree, level by level from its members to its root.

    A block that is the whole tree ends at its single node; one of several
    blocks climbs as many levels as a full one.  ``upper`` is the path from
    the block's root on.  A path holds two strings a level: the siblings
    before the node and those after it.
    """

    def __init__(self, rows: pd.DataFrame, block_levels: int):
        whole = rows["size"].iloc[0] <= FANOUT ** block_levels
        self.levels = [list(rows["digest"])]
        while len(self.levels[-1]) > 1 if whole else len(self.levels) <= block_levels:
            below = self.levels[-1]
            self.levels.append([_digest(*below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
        self.upper = list(rows["path"].iloc[0]) if "path" in rows else []

    def path(self, place: int) -> list[str]:
        steps = []
        for level in self.levels[:-1]:
            start = place - place % FANOUT
            steps += ["".join(level[start:place]), "".join(level[place + 1:start + FANOUT])]
            place //= FANOUT
        return steps + self.upper


def _copies(node: str, path: list[str]) -> list[str]:
    """The nodes of the version that has ``node`` at the start of ``path``, from it up to the root."""
    copies = [node]
    for before, after in zip(path[::2], path[1::2]):
        copies.append(_digest(before, copies[-1], after))
    return copies


def _in_blocks(nodes: DataFrame, block_levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** block_levels))


def _under(nodes: DataFrame, paths: DataFrame, block_levels: int) -> DataFrame:
    """``nodes`` with their block and the path from its root on."""
    return _in_blocks(nodes, block_levels).join(paths.withColumnRenamed("place", "block"), ["tree", "block"])


def _block_roots(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The next table up: the root of each block of ``nodes`` (tree, place, size of the tree, digest)."""
    def climb(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        blocks = -(-rows["size"].iloc[0] // FANOUT ** block_levels)
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "place": rows["block"].iloc[:1], "size": blocks,
                             "digest": _Block(rows, block_levels).levels[-1][0]})

    blocks = _in_blocks(nodes.select("tree", "place", "size", "digest"), block_levels)
    return blocks.groupBy("tree", "block").applyInPandas(climb, "tree long, place long, size long, digest string")


def _paths_of(nodes: DataFrame, above: DataFrame, block_levels: int) -> DataFrame:
    """The path of each node to the last root (tree, place, path), given the paths of their blocks."""
    def descend(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        block = _Block(rows, block_levels)
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"],
                             "path": [block.path(i) for i in range(len(rows))]})

    return _under(nodes, above, block_levels).groupBy("tree", "block").applyInPandas(
        descend, "tree long, place long, path array<string>")


def _tables_above(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """The tables of block roots above ``nodes``, up to the one that holds the root of each tree."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    tables = [stored(_block_roots(nodes, block_levels), "block-roots")]
    while largest > FANOUT ** block_levels:
        largest = -(-largest // FANOUT ** block_levels)
        tables.append(stored(_block_roots(tables[-1], block_levels), "block-roots"))
    return tables


def _block_paths(tables: list[DataFrame], root_paths: DataFrame, block_levels: int) -> DataFrame:
    """The paths of the nodes of the lowest of ``tables``, given those of the trees' roots."""
    paths = root_paths
    for nodes in reversed(tables[:-1]):
        paths = stored(_paths_of(nodes, paths, block_levels), "block-paths")
    return paths


def merkle_versions(docs: DataFrame, received: dict[str, Column] | None = None,
                    block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The tree over ``docs`` and the version of it that each row makes as received.

    ``received`` names columns whose value may have changed, with that value.
    One row per document: doc_id; leaf, subroot (of the row's source), root
    and path (for each level from the leaf up, the siblings before and after
    it) of the tree over ``docs``; changed, whether the received row has
    another leaf; copies, the nodes that its version of the tree has in place
    of the ones above, from the leaf up to the version's root.
    ``block_levels`` says how much a task hashes at once, not what comes out.

    The rows of a source ascend by doc_id, null first, and rows that repeat a
    doc_id by their leaf, so any order of the input gives the same tree.
    Sources ascend by their text, null first.  A null counts as such in the
    leaf.  Further columns are ignored.  An empty table gives no rows.
    """
    received = received or {}
    sizes = docs.groupBy("source").agg(F.count("*").alias("size"))
    trees = stored(row_number_within(sizes, [], ["source"], "tree"), "trees")
    rows = docs.select("doc_id", "source", row_digest(F.col(name) for name in FIELDS).alias("digest"),
                       row_digest(received.get(name, F.col(name)) for name in FIELDS).alias("received"))
    rows = rows.join(trees.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    numbered = row_number_within(rows.drop("source", "name"), ["tree"], ["doc_id", "digest"], "number")
    leaves = stored(numbered.withColumn("place", F.col("number") - 1).drop("number"), "leaves")

    tables = _tables_above(leaves, block_levels)
    sources = stored(tables[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
                                       F.lit(trees.count()).cast("long").alias("size"), "digest"), "subroots")
    tops = _tables_above(sources, block_levels)
    root_path = tops[-1].select("tree", "place", F.array().cast("array<string>").alias("path"))
    source_paths = _paths_of(sources, _block_paths(tops, root_path, block_levels), block_levels)
    source_paths = source_paths.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "path")
    paths = _block_paths(tables, stored(source_paths, "source-paths"), block_levels)
    subroots = sources.select((F.col("place") + 1).alias("tree"), F.col("digest").alias("subroot"))

    def versions(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        block = _Block(rows, block_levels)
        paths = [block.path(i) for i in range(len(rows))]
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": rows["subroot"],
            "root": _copies(rows["digest"].iloc[0], paths[0])[-1], "path": paths,
            "changed": rows["digest"] != rows["received"],
            "copies": [_copies(node, path) for node, path in zip(rows["received"], paths)]})

    return _under(leaves, paths, block_levels).join(subroots, "tree").groupBy("tree", "block").applyInPandas(
        versions, "doc_id long, leaf string, subroot string, root string, path array<string>, changed boolean, "
                  "copies array<string>")


def verify_documents(docs: DataFrame, received: dict[str, Column], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check each received row against the tree over ``docs``: doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified.

    proof_sha256 is the digest of the siblings on the way to the root;
    folded_root is the root that the received row leads to with them.
    """
    return merkle_versions(docs, received, block_levels).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("path", ""), 256).alias("proof_sha256"),
        F.element_at("copies", -1).alias("folded_root"),
        (F.element_at("copies", -1) == F.col("root")).alias("verified"))
