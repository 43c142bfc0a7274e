"""Structured Streaming jobs over the passenger feed and raw export lines.

Every job reads a streaming DataFrame, processes each micro-batch with
``foreachBatch`` into tables kept in a shared folder, and records progress in
a checkpoint location.  Each batch's effect is idempotent - merges keyed on
the passenger, appends guarded by an anti-join on the row key - so a batch
replayed after a crash or a restart changes nothing, and the final tables do
not depend on how the stream was cut into batches or in what order versions
arrived.

* ``upsert_current``   - latest version of each unlabelled passenger.
* ``collect_arrivals`` - distinct feed rows, appended per batch, partitioned
  by hour of receipt; ``hourly_arrivals`` summarises them.
* ``ticket_counts``    - passengers per ticket over labelled passengers
  (static) and current unlabelled passengers (streamed).
* ``score_stream``     - prediction of each passenger's current version
  with a saved pipeline.
* ``ingest_manifest``  - parsed passengers and quarantined lines of raw
  export lines arriving in ``line_id`` order.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.plans.stores import CURRENT_COLUMNS, CurrentTable
from steerage.sources.manifest import PARSED_COLUMNS, QUARANTINE_COLUMNS, classify_lines, file_headers, typed_rows
from steerage.sources.passengers import clean_floats, latest_versions
from steerage.sources.store import SnapshotTable


def feed_stream(spark: SparkSession, source_dir: str, schema, max_files: int = 1) -> DataFrame:
    """A streaming read of Parquet files landing in ``source_dir``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def run_to_end(stream: DataFrame, handler, checkpoint: str, name: str):
    """Process everything available in micro-batches, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).queryName(name).start())
    query.awaitTermination()
    return query


# Current table -------------------------------------------------------------

def upsert_current(stream: DataFrame, store_root: str, checkpoint: str) -> CurrentTable:
    """Merge every micro-batch of the feed into the current table."""
    table = CurrentTable(stream.sparkSession, store_root)

    def handle(batch: DataFrame, batch_id: int):
        table.merge(batch)
    run_to_end(stream, handle, checkpoint, "feed_upsert")
    return table


# Hourly arrivals -----------------------------------------------------------

ROW_KEY = "row_key"


def _row_key(cols) -> F.Column:
    """A key of the whole row (NULL and NaN included) for exact-repeat checks."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)


def collect_arrivals(stream: DataFrame, store_dir: str, checkpoint: str) -> str:
    """Append each micro-batch's new distinct rows to an hour-partitioned table."""
    spark = stream.sparkSession
    cols = [c for c in stream.columns]

    def handle(batch: DataFrame, batch_id: int):
        rows = (batch.withColumn(ROW_KEY, _row_key(cols))
                .withColumn("hour_start", F.date_trunc("hour", "received_at"))
                .dropDuplicates([ROW_KEY]))
        try:
            stored = spark.read.parquet(store_dir)
            hours = rows.select("hour_start").distinct()
            # Only the hours present in the batch are read back (partition pruning).
            known = stored.join(F.broadcast(hours), "hour_start", "left_semi").select("hour_start", ROW_KEY)
            rows = rows.join(known, ["hour_start", ROW_KEY], "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        rows.write.mode("append").partitionBy("hour_start").parquet(store_dir)
    run_to_end(stream, handle, checkpoint, "feed_arrivals")
    return store_dir


def hourly_arrivals(rows: DataFrame) -> DataFrame:
    """Per hour: distinct rows, distinct passengers, and passengers re-sent (having an earlier row)."""
    first_seen = rows.groupBy("passenger_id").agg(F.min("received_at").alias("first_at"))
    per_hour_id = rows.groupBy("hour_start", "passenger_id").agg(F.max("received_at").alias("last_in_hour"))
    resent = (per_hour_id.join(first_seen, "passenger_id")
              .groupBy("hour_start").agg(F.count(F.lit(1)).alias("passengers"),
                                         F.count(F.when(F.col("first_at") < F.col("last_in_hour"), 1)).alias("resent")))
    counts = rows.groupBy("hour_start").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(resent, "hour_start").select(
        F.col("hour_start").cast("timestamp"), F.col("rows").cast("long"), F.col("passengers").cast("long"),
        F.col("resent").cast("long"))


# Ticket counts -------------------------------------------------------------

def ticket_counts(stream: DataFrame, labelled: DataFrame, store_root: str, checkpoint: str) -> SnapshotTable:
    """Keep passengers per ticket up to date as unlabelled versions stream in.

    Each micro-batch is merged into the current table, then the count table
    is rebuilt from the static labelled counts and the current table, so a
    passenger whose ticket changes moves between tickets and a replayed
    batch leaves the counts as they were.
    """
    spark = stream.sparkSession
    current = CurrentTable(spark, f"{store_root}/current")
    counts = SnapshotTable(spark, f"{store_root}/ticket_counts", "ticket string, passengers bigint")
    static = (labelled.where(F.col("ticket").isNotNull()).groupBy("ticket")
              .agg(F.count(F.lit(1)).alias("n"))).checkpoint()

    def handle(batch: DataFrame, batch_id: int):
        now = current.merge(batch)
        streamed = now.where(F.col("ticket").isNotNull()).groupBy("ticket").agg(F.count(F.lit(1)).alias("n"))
        merged = static.unionByName(streamed).groupBy("ticket").agg(F.sum("n").cast("long").alias("passengers"))
        counts.write(merged)
    run_to_end(stream, handle, checkpoint, "ticket_counts")
    return counts


# Scoring -------------------------------------------------------------------

def score_stream(stream: DataFrame, model_path: str, store_root: str, checkpoint: str) -> SnapshotTable:
    """Score each arriving version; keep the prediction of every passenger's latest version."""
    spark = stream.sparkSession
    model = PipelineModel.load(model_path)
    table = SnapshotTable(spark, store_root, "passenger_id bigint, received_at timestamp, survived int")

    def handle(batch: DataFrame, batch_id: int):
        latest = clean_floats(latest_versions(batch.select(*CURRENT_COLUMNS)))
        scored = model.transform(latest).select("passenger_id", "received_at",
                                                F.col("prediction").cast("int").alias("survived"))
        # A late version loses to the stored newer one; equal times are the same version.
        kept = latest_versions(table.read().unionByName(scored))
        table.write(kept.select("passenger_id", "received_at", "survived"))
    run_to_end(stream, handle, checkpoint, "score_stream")
    return table


# Raw export lines ----------------------------------------------------------

def ingest_manifest(stream: DataFrame, store_root: str, checkpoint: str) -> tuple[str, str]:
    """Parse export lines arriving in ``line_id`` order into parsed and quarantine tables.

    A file's header is its first line, which may have arrived in an earlier
    batch: the lines seen so far are kept in ``lines``, and headers are looked
    up there.  A passenger keeps its first valid line; a
    later valid line for a stored passenger is quarantined as a duplicate.
    """
    spark = stream.sparkSession
    lines_dir, parsed_dir, quarantine_dir = (f"{store_root}/lines", f"{store_root}/parsed",
                                             f"{store_root}/quarantine")

    def read_or_empty(path, schema):
        try:
            return spark.read.parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            return spark.createDataFrame([], schema)

    def handle(batch: DataFrame, batch_id: int):
        seen = read_or_empty(lines_dir, batch.schema)
        fresh = batch.join(seen.select("line_id"), "line_id", "left_anti").checkpoint()
        files = fresh.select("file_name").distinct()
        # Headers come from all lines of the touched files; only new lines are parsed, and only once.
        headers = file_headers(seen.join(files, "file_name", "left_semi").unionByName(fresh))
        classified = classify_lines(fresh, headers).drop("text", "fields", "header", "header_fields").checkpoint()
        rejected = classified.where(~F.col("status").isin("blank", "header", "valid")).select(
            "line_id", "file_name", "line_no", F.col("status").alias("reason"), "line")
        valid = typed_rows(classified.where(F.col("status") == "valid"))
        parsed_all = read_or_empty(parsed_dir, "passenger_id bigint, line_id bigint").select("passenger_id", "line_id")
        quarantined = read_or_empty(quarantine_dir, "line_id bigint").select("line_id")
        # Rows an interrupted attempt of this same batch already wrote do not count as earlier.
        parsed_before = parsed_all.join(fresh.select("line_id"), "line_id", "left_anti").select("passenger_id")
        first_in_batch = valid.groupBy("passenger_id").agg(F.min("line_id").alias("first_line_id"))
        marked = valid.join(first_in_batch, "passenger_id").join(
            parsed_before.withColumn("_stored", F.lit(True)), "passenger_id", "left")
        keep = marked.where((F.col("line_id") == F.col("first_line_id")) & F.col("_stored").isNull())
        dups = marked.where((F.col("line_id") != F.col("first_line_id")) | F.col("_stored").isNotNull())
        dup_rows = classified.join(dups.select("line_id"), "line_id", "left_semi").select(
            "line_id", "file_name", "line_no", F.lit("duplicate_id").alias("reason"), "line")
        (keep.select(*PARSED_COLUMNS, "line_id").join(parsed_all.select("line_id"), "line_id", "left_anti")
         .write.mode("append").parquet(parsed_dir))
        (rejected.unionByName(dup_rows).join(quarantined, "line_id", "left_anti")
         .write.mode("append").parquet(quarantine_dir))
        # Lines are recorded last: a batch replayed after a failure before
        # this point is processed again, and the checks above skip what it
        # already wrote.
        fresh.write.mode("append").parquet(lines_dir)
    run_to_end(stream, handle, checkpoint, "manifest_ingest")
    return parsed_dir, quarantine_dir


def read_parsed(spark: SparkSession, parsed_dir: str) -> DataFrame:
    return spark.read.parquet(parsed_dir).select(*PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).select(*QUARANTINE_COLUMNS)
