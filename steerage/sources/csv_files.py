"""Passenger CSV files with a header, as exported by the competition site.

``read_passenger_csv`` reads one file or a folder of files with fixed types.
Every file names its columns in its own header, in any order.  Quoted fields
may hold commas, doubled quotes and line breaks; an empty field is missing,
and nothing else is.  ``read_passenger_exports`` stacks both kinds of files.

``load_passenger_csv`` turns a labelled and an unlabelled file into the two
Parquet tables every job reads, so a folder of CSV exports can be used with
the whole package.  Unlabelled rows get ``received_at`` = the load time
given, which makes a later load of newer rows a newer version.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.sources.passengers import PASSENGER_COLUMNS, table_path, union_passengers
from steerage.sources.store import write_table

# Header names of the export files, in their order, and the column each becomes.
CSV_HEADER = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare",
              "Cabin", "Embarked"]
CSV_TYPES = ["bigint", "int", "int", "string", "string", "double", "int", "int", "string", "double", "string",
             "string"]


def _csv(spark: SparkSession):
    return spark.read.option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")


def header_layouts(spark: SparkSession, path: str, names: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by the order in which their header names the columns.

    A file with rows but without a header of exactly ``names`` is an error.
    """
    cells = [f"c{i}" for i in range(len(names))]
    rows = _csv(spark).option("mode", "PERMISSIVE").schema(", ".join(f"{c} string" for c in cells)).csv(path)
    row = F.array(*cells)
    headers = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.max(F.when(F.array_sort(row) == F.array(*map(F.lit, sorted(names))), row)).alias("header")).collect()
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, header in headers:  # one row per file, as in Spark's own list of input files
        if header is None:
            raise ValueError(f"{file} has no header of the columns {names}")
        layouts.setdefault(tuple(header), []).append(unquote(file))
    return layouts


def read_passenger_csv(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """The passenger rows of CSV export files, with the package's column names."""
    header = [h for h in CSV_HEADER if labelled or h != "Survived"]
    types, names = dict(zip(CSV_HEADER, CSV_TYPES)), dict(zip(CSV_HEADER, PASSENGER_COLUMNS))
    column = lambda h: F.nullif(F.col(h), F.lit("")) if types[h] == "string" else F.col(h)
    parts = [_csv(spark).option("header", True).option("enforceSchema", False)
             .schema(", ".join(f"{h} {types[h]}" for h in layout)).csv(files)
             .select(*[column(h).alias(names[h]) for h in header])
             for layout, files in sorted(header_layouts(spark, path, header).items())]
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{names[h]} {types[h]}" for h in header))
    return reduce(DataFrame.unionByName, parts)


def read_passenger_exports(spark: SparkSession, labelled_path: str, unlabelled_path: str) -> DataFrame:
    """All passengers of labelled and unlabelled export files in one table, marked by source."""
    return union_passengers(read_passenger_csv(spark, labelled_path, labelled=True),
                            read_passenger_csv(spark, unlabelled_path, labelled=False))


def load_passenger_csv(spark: SparkSession, labelled_path: str, unlabelled_path: str, out_dir: str,
                       received_at: dt.datetime) -> str:
    """Write ``passengers_labelled`` and ``passengers_unlabelled`` under ``out_dir``; returns ``out_dir``."""
    write_table(read_passenger_csv(spark, labelled_path, labelled=True), table_path(out_dir, "passengers_labelled"))
    unlabelled = read_passenger_csv(spark, unlabelled_path, labelled=False).withColumn(
        "received_at", F.lit(received_at).cast("timestamp"))
    write_table(unlabelled, table_path(out_dir, "passengers_unlabelled"))
    return out_dir
