"""A merged table in id ranges, of which a merge rewrites only those it changes.

Ids are handed out in order, so recent rows share a few ranges, and a day of
changes leaves most of a large table alone.  Each range has a folder of its
own.  A small list, kept in snapshots, says which folder holds which range
now.  A merge writes new folders first and the list last: readers see all of
a merge or nothing, and one that died is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.sources.passengers import latest_versions
from steerage.sources.store import SnapshotTable

#: A new table gets about this many ranges, within the bounds on their width.
RANGES = 256
NARROWEST, WIDEST = 1_000, 1_000_000


class RangeTable:
    """The latest row of every ``key`` by ``order``, in ranges of keys."""

    def __init__(self, spark: SparkSession, root: str, schema, key: str = "passenger_id", order: str = "received_at"):
        self.spark, self.root, self.schema, self.key, self.order = spark, root.rstrip("/"), schema, key, order
        self.list = SnapshotTable(spark, f"{self.root}/ranges", "part long, folder string, width long")

    def folders(self) -> dict[int, str]:
        """The folder of each range that has rows."""
        return {row["part"]: row["folder"] for row in self.list.read().collect()}  # one row a range

    def read(self, parts=None) -> DataFrame:
        """The rows of the table, or of some of its ranges."""
        folders = self.folders()
        paths = [folders[part] for part in (folders if parts is None else parts) if part in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _part(self, width: int):
        return F.floor(F.col(self.key) / width).alias("part")

    def _replace(self, rows: DataFrame, width: int) -> None:
        """Make ``rows`` all that their ranges hold."""
        target = f"{self.root}/data-{uuid.uuid4().hex[:12]}"
        rows = rows.select("*", self._part(width))
        rows.repartition("part").write.partitionBy("part").parquet(target)
        written = {row["part"]: f"{target}/part={row['part']}" for row in rows.select("part").distinct().collect()}
        folders = self.folders() | written
        self.list.write(self.spark.createDataFrame([(part, path, width) for part, path in folders.items()],
                                                   self.list.schema).coalesce(1))

    def create(self, rows: DataFrame, width: int | None = None) -> None:
        """Fill a new table; ``width`` keys make a range."""
        if self.list.exists():
            raise FileExistsError(self.root)
        rows = latest_versions(rows, self.key, self.order).select(*self.schema.names).checkpoint()
        if width is None:
            low, high = rows.agg(F.min(self.key), F.max(self.key)).first()
            width = min(max(((high or 0) - (low or 0)) // RANGES, NARROWEST), WIDEST)
        self._replace(rows, width)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge rows in and tell what they did: key, order, previous order, change.

        One row per key of the batch: ``inserted`` if it is new, ``updated``
        if any other column differs between its stored and its latest row
        (null equals null), else ``unchanged``.  A row that is not later than
        the stored one changes nothing, so a batch can be merged again.
        """
        width = (self.list.read().first() or {"width": WIDEST})["width"]
        others = [c for c in self.schema.names if c not in (self.key, self.order)]
        new = latest_versions(batch, self.key, self.order).select(*self.schema.names).checkpoint()
        touched = [row["part"] for row in new.select(self._part(width)).distinct().collect()]
        stored = self.read(touched)
        old = stored.select(self.key, F.struct(*stored.columns).alias("old"))
        both = new.join(old, self.key, "left")
        before = F.col(f"old.{self.order}")
        later = before.isNull() | (F.col(self.order) > before)
        same = F.struct(*others).eqNullSafe(F.struct(*[F.col(f"old.{c}") for c in others]))
        change = F.when(F.col("old").isNull(), "inserted").when(later & ~same, "updated").otherwise("unchanged")
        outcome = both.select(self.key, F.greatest(self.order, before).alias(self.order),
                              before.alias(f"previous_{self.order}"), change.alias("change"),
                              later.alias("later")).checkpoint()
        fresh = new.join(outcome.where("later").select(self.key), self.key, "left_semi")
        rewritten = [row["part"] for row in fresh.select(self._part(width)).distinct().collect()]
        if rewritten:
            kept = self.read(rewritten).join(fresh.select(self.key), self.key, "left_anti")
            self._replace(kept.unionByName(fresh), width)
        return outcome.drop("later")
