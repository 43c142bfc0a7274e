"""Reading and cleaning the passenger tables.

Two stores feed every job:

* ``passengers_labelled`` - passengers with a 0/1 ``survived``.  Repeated
  rows of one ``passenger_id`` are exact copies, so one row per id is kept.
* ``passengers_unlabelled`` - a feed of versions of passengers to score,
  each with ``received_at``.  The current version of a passenger is its row
  with the latest ``received_at``; rows tied on both are copies.

Both dedup steps are keyed aggregations with a map-side partial aggregate,
so a repeated id never moves more than one row per map task across the
network.  NaN ages and fares become NULL on the way in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.functions.values import nan_to_null
from steerage.session import new_work_dir
from steerage.sources.store import write_table

# Column order of the passenger tables.
PASSENGER_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch",
                     "ticket", "fare", "cabin", "embarked"]
FEATURE_SOURCE_COLUMNS = [c for c in PASSENGER_COLUMNS if c not in ("passenger_id", "survived")]
FLOAT_COLUMNS = ["age", "fare"]

LABELLED = "labelled"
UNLABELLED = "unlabelled"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def clean_floats(df: DataFrame, cols=FLOAT_COLUMNS) -> DataFrame:
    """Turn NaN into NULL in the given floating columns."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c in cols if c in df.columns})


def dedup_labelled(raw: DataFrame, clean: bool = True) -> DataFrame:
    """One row per passenger_id (repeats are identical copies)."""
    one = raw.dropDuplicates(["passenger_id"])
    return clean_floats(one) if clean else one


def latest_versions(raw: DataFrame, key: str = "passenger_id", order: str = "received_at") -> DataFrame:
    """Each key's row with the greatest ``order`` value.

    ``max_by`` over a struct of the row is a keyed aggregate with partial
    aggregation; no window over all versions of a key is needed.
    """
    others = [c for c in raw.columns if c != key]
    return (raw.groupBy(key)
            .agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others]))


def current_unlabelled(raw: DataFrame, clean: bool = True) -> DataFrame:
    """The current version of every unlabelled passenger (NaN cleaned unless ``clean`` is False)."""
    latest = latest_versions(raw)
    return clean_floats(latest) if clean else latest


def labelled_passengers(spark: SparkSession, base_dir: str, clean: bool = True) -> DataFrame:
    return dedup_labelled(read_table(spark, base_dir, "passengers_labelled"), clean)


def unlabelled_current(spark: SparkSession, base_dir: str, clean: bool = True) -> DataFrame:
    return current_unlabelled(read_table(spark, base_dir, "passengers_unlabelled"), clean)


def union_passengers(labelled: DataFrame, unlabelled: DataFrame, with_source: bool = True,
                     columns=PASSENGER_COLUMNS) -> DataFrame:
    """Stack labelled and current unlabelled passengers by column name.

    ``survived`` is NULL for unlabelled rows; ``received_at`` is dropped.
    """
    lab = labelled.select(*columns)
    unl = unlabelled.select(*[c for c in columns if c != "survived"])
    if with_source:
        lab = lab.withColumn("source", F.lit(LABELLED))
        unl = unl.withColumn("source", F.lit(UNLABELLED))
    return lab.unionByName(unl, allowMissingColumns=True)


def passenger_union_frame(spark: SparkSession, base_dir: str, with_source: bool = True,
                          clean: bool = True, columns=PASSENGER_COLUMNS) -> DataFrame:
    """Labelled plus current unlabelled passengers.

    Finding the current version of a passenger moves all columns of its rows,
    so name those that are needed (``passenger_id`` among them).
    """
    feed = read_table(spark, base_dir, "passengers_unlabelled").select(
        *[c for c in columns if c != "survived"], "received_at")
    return union_passengers(labelled_passengers(spark, base_dir, clean), current_unlabelled(feed, clean),
                            with_source=with_source, columns=columns)


def stored_union(union: DataFrame) -> DataFrame:
    """The union written once, for jobs that read it several times: finding current versions sorts all rows."""
    return write_table(union, new_work_dir(union.sparkSession, "passenger_union"))
