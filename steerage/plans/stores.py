"""Store jobs: the clean labelled table, the stacked table, the current
unlabelled table kept by merges, version history and ticket consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.session import new_work_dir
from steerage.plans.common_sql import CURRENT_UNLABELLED_SQL, LABELLED_CLEAN_SQL, UNION_SQL
from steerage.sources.passengers import (PASSENGER_COLUMNS, clean_floats, labelled_passengers, latest_versions,
                                         passenger_union_frame, read_table)
from steerage.sources.store import SnapshotTable, write_table

CURRENT_COLUMNS = [c for c in PASSENGER_COLUMNS if c != "survived"] + ["received_at"]
CURRENT_SCHEMA = ("passenger_id bigint, pclass int, name string, sex string, age double, sibsp int, parch int, "
                  "ticket string, fare double, cabin string, embarked string, received_at timestamp")
VERSION_KEY_SCHEMA = "passenger_id bigint, received_at timestamp"


def labelled_clean(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the clean labelled table (one row per passenger, NaN as NULL) and return it."""
    path = out_path or new_work_dir(spark, "labelled_clean")
    return write_table(labelled_passengers(spark, base_dir).select(*PASSENGER_COLUMNS), path)


LABELLED_CLEAN_TABLE_SQL = LABELLED_CLEAN_SQL


def passenger_union(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write labelled plus current unlabelled passengers, marked by source, for feature jobs."""
    path = out_path or new_work_dir(spark, "passenger_union")
    return write_table(passenger_union_frame(spark, base_dir), path)


PASSENGER_UNION_SQL = UNION_SQL


class CurrentTable:
    """The current version of every unlabelled passenger, kept by merges.

    Two snapshot tables live under ``root``: ``current`` (one row per
    passenger, its latest version plus ``versions``) and ``version_keys``
    (distinct ``(passenger_id, received_at)`` pairs).  A merge is a union
    followed by keyed aggregations, so its result does not depend on the
    order or batching of the rows merged, and merging rows again changes
    nothing.  Late rows (older ``received_at``) never win.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.current = SnapshotTable(spark, f"{root.rstrip('/')}/current", CURRENT_SCHEMA + ", versions bigint")
        self.keys = SnapshotTable(spark, f"{root.rstrip('/')}/version_keys", VERSION_KEY_SCHEMA)

    def read(self) -> DataFrame:
        return self.current.read()

    def merge(self, batch: DataFrame) -> DataFrame:
        rows = clean_floats(batch.select(*CURRENT_COLUMNS))
        keys = self.keys.read().unionByName(rows.select("passenger_id", "received_at")).distinct()
        keys = self.keys.write(keys)
        latest = latest_versions(self.current.read().select(*CURRENT_COLUMNS).unionByName(rows))
        versions = keys.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("versions"))
        merged = latest.join(versions, "passenger_id", "inner").select(*CURRENT_COLUMNS, "versions")
        return self.current.write(merged)


def feed_batches(feed: DataFrame, pieces: int = 3) -> list[DataFrame]:
    """Split a feed into consecutive ``received_at`` ranges covering every row."""
    bounds = feed.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if bounds["lo"] is None:
        return [feed]
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) / pieces
    cuts = [lo + step * i for i in range(1, pieces)]
    batches, prev = [], None
    for cut in cuts + [None]:
        cond = F.lit(True)
        if prev is not None:
            cond = cond & (F.col("received_at") > F.lit(prev))
        if cut is not None:
            cond = cond & (F.col("received_at") <= F.lit(cut))
        batches.append(feed.where(cond))
        prev = cut
    return batches


def unlabelled_current_upsert(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the unlabelled feed into a stored current table, in time-ordered batches.

    The last batch is merged a second time to show that a re-run leaves the
    table unchanged.
    """
    table = CurrentTable(spark, store_root or new_work_dir(spark, "unlabelled_current"))
    batches = feed_batches(read_table(spark, base_dir, "passengers_unlabelled"))
    for batch in batches:
        table.merge(batch)
    return table.merge(batches[-1])


UNLABELLED_CURRENT_UPSERT_SQL = f"""
SELECT c.*, CAST(v.versions AS BIGINT) AS versions
FROM ({CURRENT_UNLABELLED_SQL}) c
JOIN (SELECT passenger_id, count(DISTINCT received_at) AS versions FROM passengers_unlabelled GROUP BY 1) v
USING (passenger_id)
"""

# Columns compared between a passenger's first and latest version, in name order.
VERSIONED_COLUMNS = sorted(c for c in CURRENT_COLUMNS if c not in ("passenger_id", "received_at"))


def passenger_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers sent more than once: versions, first and last receipt, changed columns."""
    feed = read_table(spark, base_dir, "passengers_unlabelled")
    row = F.struct(*[F.col(c) for c in VERSIONED_COLUMNS])
    per_id = feed.groupBy("passenger_id").agg(
        F.count_distinct("received_at").alias("versions"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
        F.min_by(row, "received_at").alias("_first"), F.max_by(row, "received_at").alias("_last"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c)) for c in VERSIONED_COLUMNS]))
    return per_id.where(F.col("versions") >= 2).select(
        "passenger_id", F.col("versions").cast("long"), "first_received_at", "last_received_at",
        changed.alias("changed_columns"))


def _version_history_sql() -> str:
    checks = ", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in VERSIONED_COLUMNS)
    return f"""
WITH v AS (SELECT DISTINCT ON (passenger_id, received_at) * FROM passengers_unlabelled),
s AS (SELECT passenger_id, count(*) AS versions, min(received_at) AS first_received_at,
             max(received_at) AS last_received_at FROM v GROUP BY 1 HAVING count(*) >= 2),
f AS (SELECT DISTINCT ON (passenger_id) * FROM v ORDER BY passenger_id, received_at),
l AS (SELECT DISTINCT ON (passenger_id) * FROM v ORDER BY passenger_id, received_at DESC)
SELECT s.passenger_id, CAST(s.versions AS BIGINT) AS versions, s.first_received_at, s.last_received_at,
       list_filter([{checks}], lambda x: x IS NOT NULL) AS changed_columns
FROM s JOIN f USING (passenger_id) JOIN l USING (passenger_id)
"""


PASSENGER_VERSION_HISTORY_SQL = _version_history_sql()


def ticket_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets whose passengers disagree on class or on the (present) fare."""
    union = passenger_union_frame(spark, base_dir, columns=["passenger_id", "pclass", "ticket", "fare"]).where(
        F.col("ticket").isNotNull())
    # Counted first: the distinct counts need several copies of each row they see.
    alike = union.groupBy("ticket", "pclass", "fare").agg(F.count(F.lit(1)).alias("n"))
    per_ticket = alike.groupBy("ticket").agg(
        F.sum("n").alias("passengers"), F.count_distinct("pclass").alias("classes"),
        F.count_distinct("fare").alias("fares"),
        F.coalesce(F.sum(F.when(F.col("fare").isNull(), F.col("n"))), F.lit(0)).alias("missing_fares"))
    return per_ticket.where((F.col("classes") > 1) | (F.col("fares") > 1)).select(
        "ticket", *[F.col(c).cast("long") for c in ["passengers", "classes", "fares", "missing_fares"]])


TICKET_CONSISTENCY_CHECK_SQL = f"""
SELECT ticket, CAST(count(*) AS BIGINT) AS passengers, CAST(count(DISTINCT pclass) AS BIGINT) AS classes,
       CAST(count(DISTINCT fare) AS BIGINT) AS fares,
       CAST(count(*) FILTER (WHERE fare IS NULL) AS BIGINT) AS missing_fares
FROM ({UNION_SQL}) WHERE ticket IS NOT NULL GROUP BY ticket
HAVING count(DISTINCT pclass) > 1 OR count(DISTINCT fare) > 1
"""
