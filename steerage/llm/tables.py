"""What the corpus jobs share: reading a table and cutting lineage on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from steerage.session import checkpoint_dir, share_package


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def shared_path(spark: SparkSession, label: str) -> str:
    """A new path below the session's checkpoint folder, which all executors see."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet on shared storage and read it back.

    Cuts the lineage, survives lost executors, and gives the planner the
    real size of the table for its choice of join.
    """
    path = shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
