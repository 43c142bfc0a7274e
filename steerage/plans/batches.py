"""Merging one day of the passenger feed into a stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.session import checkpoint_dir, new_work_dir
from steerage.sources.passengers import clean_floats, read_table
from steerage.sources.ranges import RangeTable

LAST_DAY = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)


def feed_batch_merge(spark: SparkSession, base_dir: str, since: dt.datetime = LAST_DAY,
                     store_root: str | None = None, width: int | None = None) -> DataFrame:
    """Merge the feed rows received from ``since`` on into the current table and list what changed.

    The table holds the latest version of every passenger from before.  Only
    the id ranges that the batch changes are written again.
    """
    checkpoint_dir(spark)
    feed = clean_floats(read_table(spark, base_dir, "passengers_unlabelled"))
    store = RangeTable(spark, store_root or new_work_dir(spark, "current_ranges"), feed.schema)
    store.create(feed.where(F.col("received_at") < F.lit(since)), width)
    return store.merge(feed.where(F.col("received_at") >= F.lit(since)))


FEED_BATCH_MERGE_SQL = """
WITH feed AS (
  SELECT * REPLACE (CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
                    CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare) FROM passengers_unlabelled),
stored AS (SELECT DISTINCT ON (passenger_id) * FROM feed WHERE received_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
           ORDER BY passenger_id, received_at DESC),
batch AS (SELECT DISTINCT ON (passenger_id) * FROM feed WHERE received_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00'
          ORDER BY passenger_id, received_at DESC)
SELECT b.passenger_id, b.received_at, s.received_at AS previous_received_at,
       CASE WHEN s.passenger_id IS NULL THEN 'inserted'
            WHEN (b.pclass, b.name, b.sex, b.age, b.sibsp, b.parch, b.ticket, b.fare, b.cabin, b.embarked)
                 IS DISTINCT FROM
                 (s.pclass, s.name, s.sex, s.age, s.sibsp, s.parch, s.ticket, s.fare, s.cabin, s.embarked)
            THEN 'updated' ELSE 'unchanged' END AS change
FROM batch b LEFT JOIN stored s USING (passenger_id)
"""
