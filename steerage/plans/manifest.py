"""Raw CSV export jobs: parse, quarantine, per-file summary and load-merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.session import new_work_dir
from steerage.sources.manifest import PARSED_COLUMNS, QUARANTINE_COLUMNS, parse_manifest
from steerage.sources.passengers import (FEATURE_SOURCE_COLUMNS, PASSENGER_COLUMNS, clean_floats, read_table,
                                         unlabelled_current)
from steerage.sources.store import SnapshotTable, write_table


def parse_and_store(spark: SparkSession, base_dir: str, out_root: str | None = None):
    """Parse every export line; write the parsed rows and the quarantine as tables.

    Returns ``(parsed, quarantine, classified)``; the first two are read back
    from the written tables.
    """
    root = out_root or new_work_dir(spark, "manifest")
    parsed, quarantine, classified = parse_manifest(read_table(spark, base_dir, "manifest_lines"))
    parsed = write_table(parsed, f"{root}/parsed")
    quarantine = write_table(quarantine, f"{root}/quarantine")
    return parsed, quarantine, classified


def manifest_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed passenger rows of the valid export lines, one per passenger (its first line)."""
    parsed, _, _ = parse_and_store(spark, base_dir)
    return parsed.select(*PARSED_COLUMNS)


def manifest_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected export lines with the first reason each failed."""
    _, quarantine, _ = parse_and_store(spark, base_dir)
    return quarantine.select(*QUARANTINE_COLUMNS)


def manifest_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: kind, line endings, and its lines split into passengers, rejects, blanks and headers."""
    parsed, quarantine, classified = parse_and_store(spark, base_dir)
    per_file = classified.groupBy("file_name").agg(
        F.first("kind").alias("kind"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank_lines"),
        F.count(F.when(F.col("status") == "header", 1)).alias("header_lines"))
    kept = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("passengers"))
    rejected = quarantine.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    out = per_file.join(kept, "file_name", "left").join(rejected, "file_name", "left")
    return out.select("file_name", "kind", "crlf", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                                     ["lines", "blank_lines", "header_lines", "passengers",
                                                      "rejected"]])


def merge_into_store(store: SnapshotTable, rows: DataFrame, key: str, compare_cols,
                     stamps: dict[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert ``rows`` into ``store`` by ``key``.

    A row whose key is new is inserted; a row whose compared columns differ
    from the stored ones (NULL equals NULL) replaces them; an identical row
    changes nothing.  ``stamps`` are columns of the store that the
    rows lack and that inserted and updated rows get; others keep their stored
    values.  Returns ``(new snapshot, per-row outcome)``.
    """
    current = store.read()
    incoming = rows.select(key, *compare_cols)
    stored = current.select(key, *[F.col(c).alias(f"_s_{c}") for c in current.columns if c != key])
    same = F.lit(True)
    for c in compare_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    marker = current.select(key).withColumn("_in_store", F.lit(True))
    joined = incoming.join(marker, key, "left").join(stored, key, "left")
    exists = F.coalesce(F.col("_in_store"), F.lit(False))
    outcome = joined.select(key, F.when(~exists, F.lit("inserted")).when(same, F.lit("unchanged"))
                            .otherwise(F.lit("updated")).alias("outcome"))
    extra = [c for c in current.columns if c != key and c not in compare_cols]
    stamps = stamps or {}
    changed = joined.where(~exists | ~same).select(
        key, *compare_cols, *[stamps.get(c, F.col(f"_s_{c}")).alias(c) for c in extra])
    untouched = current.join(changed.select(key), key, "left_anti")
    new_snapshot = store.write(untouched.unionByName(changed.select(*current.columns)))
    return new_snapshot, outcome


def load_stores(spark: SparkSession, base_dir: str, root: str) -> tuple[SnapshotTable, SnapshotTable]:
    """Create the labelled and unlabelled stores under ``root`` from the passenger tables."""
    labelled = SnapshotTable(spark, f"{root}/labelled")
    unlabelled = SnapshotTable(spark, f"{root}/unlabelled")
    if not labelled.exists():
        labelled.write(clean_floats(read_table(spark, base_dir, "passengers_labelled")
                                    .dropDuplicates(["passenger_id"])).select(*PASSENGER_COLUMNS))
    if not unlabelled.exists():
        unlabelled.write(unlabelled_current(spark, base_dir))
    return labelled, unlabelled


def merge_parsed(spark: SparkSession, parsed: DataFrame, labelled: SnapshotTable,
                 unlabelled: SnapshotTable) -> DataFrame:
    """Merge parsed rows into the two stores; one count row per target.

    Exports carry no time of receipt: rows inserted or updated in the
    unlabelled store get the time of the load, which is later than any stored.
    """
    load_time = unlabelled.read().agg(F.greatest(
        F.current_timestamp(), F.max("received_at") + F.expr("INTERVAL 1 MICROSECOND"))).first()[0]
    lab_cols = [c for c in PASSENGER_COLUMNS if c != "passenger_id"]
    unl_cols = FEATURE_SOURCE_COLUMNS
    _, lab_out = merge_into_store(labelled, parsed.where(F.col("survived").isNotNull()), "passenger_id", lab_cols)
    _, unl_out = merge_into_store(unlabelled, parsed.where(F.col("survived").isNull()), "passenger_id", unl_cols,
                                  {"received_at": F.lit(load_time)})
    outcomes = (lab_out.withColumn("target", F.lit("labelled"))
                .unionByName(unl_out.withColumn("target", F.lit("unlabelled"))))
    targets = spark.createDataFrame([("labelled",), ("unlabelled",)], "target string")
    counts = outcomes.groupBy("target").agg(
        F.count(F.lit(1)).alias("parsed"), F.count(F.when(F.col("outcome") == "inserted", 1)).alias("inserted"),
        F.count(F.when(F.col("outcome") == "updated", 1)).alias("updated"),
        F.count(F.when(F.col("outcome") == "unchanged", 1)).alias("unchanged"))
    return targets.join(counts, "target", "left").select(
        "target", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                    for c in ["parsed", "inserted", "updated", "unchanged"]])


def manifest_load_merge(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge parsed export rows into the labelled and unlabelled passenger stores."""
    root = store_root or new_work_dir(spark, "passenger_stores")
    labelled, unlabelled = load_stores(spark, base_dir, root)
    parsed, _, _ = parse_and_store(spark, base_dir, f"{root}/manifest")
    counts = merge_parsed(spark, parsed, labelled, unlabelled)
    return write_table(counts, new_work_dir(spark, "merge_counts"))
