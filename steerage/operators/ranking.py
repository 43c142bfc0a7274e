"""Distributed running sums and row numbers within groups.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to a
single task.  That is fine for bounded groups but not for a group holding a
third of the table (a global ranking, one hot key, the survivors class of a
binary label).  The operators here give the same result while keeping every
task bounded:

1. range-partition the rows on ``(group, order)`` - a hot group is spread
   over several partitions, each holding a contiguous slice of its order;
2. compute the running sum inside each ``(partition, group)`` slice;
3. total every slice (one row per slice, so at most partitions + groups
   rows), and take the running total of the slices of a group in partition
   order as the slice's offset;
4. add the offset back with an equi-join on ``(partition, group)``.

Range bounds come from sampling, which is not repeatable when the input
order varies, so the slice sums are stored (in the shared work folder)
before the totals and the join read them: both must see the same partition
numbers.

The order columns must make the order total (add a unique tie-breaker) when
row numbers are wanted; for sums over distinct keys they already are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steerage.session import checkpoint_dir
from steerage.sources.store import stored


def cumulative_sum(df: DataFrame, group_cols, order_cols, weight, out_col: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the inclusive running sum of ``weight`` within each group.

    ``weight`` is a column name or Column.  Rows are ordered by
    ``order_cols`` (ascending; pass Columns with ``.desc()`` for descending
    parts) within ``group_cols``.
    """
    group_cols = list(group_cols)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    weight_col = F.col(weight) if isinstance(weight, str) else weight
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.withColumn("_w", weight_col)
                .repartitionByRange(parts, *[F.col(c) for c in group_cols], *order)
                .withColumn("_pid", F.spark_partition_id()))
    slice_window = (Window.partitionBy("_pid", *group_cols).orderBy(*order)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    checkpoint_dir(spark)
    local = stored(ranged.withColumn("_local", F.sum("_w").over(slice_window)), "running_sums")
    totals = local.groupBy("_pid", *group_cols).agg(F.sum("_w").alias("_tot"))
    # One row per (partition, group) slice: partitions + groups rows at most.
    offsets = totals.withColumn("_off", F.coalesce(
        F.sum("_tot").over(Window.partitionBy(*group_cols).orderBy("_pid")
                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = local.join(offsets.select("_pid", *group_cols, "_off"), on=["_pid", *group_cols], how="inner") \
        if group_cols else local.join(offsets.select("_pid", "_off"), on="_pid", how="inner")
    return joined.withColumn(out_col, F.col("_local") + F.col("_off")).drop("_pid", "_w", "_local", "_off")


def row_number_within(df: DataFrame, group_cols, order_cols, out_col: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """1-based row number within each group, without a one-task window.

    ``order_cols`` must be a total order within each group.
    """
    return cumulative_sum(df, group_cols, order_cols, F.lit(1).cast("long"), out_col, num_partitions)


def rank_small(df: DataFrame, group_cols, order, out_col: str = "rank") -> DataFrame:
    """Row number within groups for an already-aggregated, bounded table."""
    window = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return df.withColumn(out_col, F.row_number().over(window).cast("int"))
