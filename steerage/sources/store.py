"""Parquet tables kept in a shared folder and replaced by merges.

A store is a folder of numbered snapshots (``snapshot=000001`` ...).  A merge
computes the next snapshot from the current one and the incoming rows,
writes it completely, and only then becomes visible: readers take the
highest-numbered snapshot that has Spark's ``_SUCCESS`` marker.  A job that
dies half-way leaves an unmarked folder that is ignored, so a rerun of the
same merge is safe.  Snapshots are read back after writing, which also cuts
the lineage of the merge plan.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from steerage.session import new_work_dir

_SNAPSHOT = re.compile(r"^snapshot=(\d{6,})$")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def _snapshots(spark: SparkSession, root: str) -> list[int]:
    fs, hroot, jvm = _hadoop_fs(spark, root)
    if not fs.exists(hroot):
        return []
    done = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        m = _SNAPSHOT.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(m.group(1)))
    return sorted(done)


class SnapshotTable:
    """A merged table stored as complete, numbered Parquet snapshots."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def version(self) -> int:
        snaps = _snapshots(self.spark, self.root)
        return snaps[-1] if snaps else 0

    def _path(self, version: int) -> str:
        return f"{self.root}/snapshot={version:06d}"

    def exists(self) -> bool:
        return self.version() > 0

    def read(self) -> DataFrame:
        v = self.version()
        if v == 0:
            if self.schema is None:
                raise FileNotFoundError(f"no snapshot in {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(self._path(v))

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next snapshot and return it read back."""
        path = self._path(self.version() + 1)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return it read back (a lineage cut); an existing path is an error."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a new table of the session's work folder, for jobs that read it several times.

    Cuts the lineage like a checkpoint, but readers take only the columns they
    need, and the planner knows the table's size.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_local_parent(path: str) -> None:
    if "://" not in path or path.startswith("file:"):
        os.makedirs(os.path.dirname(_local(path)) or ".", exist_ok=True)
