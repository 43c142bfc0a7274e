"""Profiling operators: schema, descriptive statistics, counts and rates.

Every operator here reads its input once and aggregates with partial
(map-side) aggregation.  Wide summaries over several columns unpivot the
columns first, so one shuffle covers all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steerage.operators.quantiles import exact_quantiles
from steerage.operators.ranking import rank_small

FLOATING = (T.DoubleType, T.FloatType)


def rank_within(df: DataFrame, group_cols, order, out_col: str = "rank") -> DataFrame:
    """Row number within groups of an aggregated (bounded) table."""
    return rank_small(df, group_cols, order, out_col)


def unpivot_columns(df: DataFrame, columns, value_type: str = "double", keep=()) -> DataFrame:
    """Long form ``(keep..., column_name, value)`` of the named columns."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in columns]
    return df.select(*keep, F.explode(F.array(*pairs)).alias("_kv")).select(*keep, "_kv.column_name", "_kv.value")


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, SQL type and present / NaN / total counts of each column.

    A value is present when it is neither NULL nor NaN; NaN is counted only
    for floating columns.  One aggregate pass over the table.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        if isinstance(f.dataType, FLOATING):
            aggs.append(F.count(F.when(c.isNotNull() & ~F.isnan(c), 1)).alias(f"_nn{i}"))
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"_nan{i}"))
        else:
            aggs.append(F.count(c).alias(f"_nn{i}"))
            aggs.append(F.lit(0).cast("long").alias(f"_nan{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("type"),
                     F.col(f"_nn{i}").alias("non_null"), F.col(f"_nan{i}").alias("nan"))
            for i, f in enumerate(fields)]
    return wide.select(F.explode(F.array(*rows)).alias("r"), "_rows").select(
        F.col("r.position").cast("int").alias("position"), "r.column_name", "r.type",
        F.col("r.non_null").cast("long").alias("non_null"), F.col("r.nan").cast("long").alias("nan"),
        F.col("_rows").cast("long").alias("rows"))


DESCRIBE_PERCENTILES = [0.5, 0.6, 0.7, 0.8]


def describe_numeric(df: DataFrame, columns, percentiles=DESCRIBE_PERCENTILES, places: int = 2) -> DataFrame:
    """Count, mean, sample std, min, exact percentiles and max of each column.

    NULL and NaN are skipped.  Values are rounded half-to-even to ``places``.
    Returns long rows ``(column_name, statistic, value)``; a column without
    values has count 0 and NULL for the rest.
    """
    long = unpivot_columns(df, columns).where(F.col("value").isNotNull() & ~F.isnan("value"))
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("double").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    basic_long = basic.select("column_name", F.explode(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value"))
        for s in ["count", "mean", "std", "min", "max"]])).alias("s")).select("column_name", "s.statistic", "s.value")
    pct = exact_quantiles(long, "value", percentiles, ["column_name"]).select(
        "column_name", F.concat((F.round(F.col("p") * 100)).cast("int").cast("string"), F.lit("%")).alias("statistic"),
        "value")
    names = ["count", "mean", "std", "min", *[f"{round(p * 100)}%" for p in percentiles], "max"]
    wanted = df.sparkSession.createDataFrame([(c, s) for c in columns for s in names],
                                             "column_name string, statistic string")
    value = F.when(F.col("statistic") == "count", F.coalesce("value", F.lit(0.0))).otherwise(F.col("value"))
    return wanted.join(basic_long.unionByName(pct), ["column_name", "statistic"], "left").select(
        "column_name", "statistic", F.bround(value, places).alias("value"))


def describe_categorical(df: DataFrame, columns) -> DataFrame:
    """Present count, distinct count, most frequent value and its frequency.

    Values compare exactly; a tie for the most frequent value goes to the
    value that sorts first.  The per-value counts are a partial aggregate, so
    a column with a dominant value does not load one task.
    """
    long = unpivot_columns(df, columns, "string").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = freq.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"))
    present = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return present.join(summary, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "top",
        F.col("freq").cast("long").alias("freq"))


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Stored rows, distinct rows, repeated rows and repeated first-column keys.

    NULL equals NULL and NaN equals NaN, as in Spark grouping.  Whole rows are
    counted once per distinct value (partial aggregate), and the key counts
    are taken from that reduced table.
    """
    first = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_row.groupBy(first).agg(F.sum("_c").alias("_k"), F.count(F.lit(1)).alias("_d"))
    totals = per_key.agg(F.sum("_k").alias("rows"), F.sum("_d").alias("distinct_rows"),
                         F.count(F.when(F.col("_k") > 1, 1)).alias("repeated_keys"))
    return totals.select(
        F.lit(table_name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
        F.col("repeated_keys").cast("long"))

def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each present value, largest first."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(column)))


def target_rate(df: DataFrame, key_cols, label: str, positive=1, level_type: str | None = None) -> DataFrame:
    """Rows, positives and positive rate per level of each key column.

    Several keys are unpivoted into ``(column_name, level)`` first, so all of
    them are aggregated in one shuffle.  NULL levels are dropped.
    """
    long = unpivot_columns(df, key_cols, level_type or "string", keep=[label]).withColumnRenamed("value", "level")
    return (long.where(F.col("level").isNotNull())
            .groupBy("column_name", "level")
            .agg(F.count(F.lit(1)).alias("passengers"),
                 F.count(F.when(F.col(label) == positive, 1)).alias("survivors"))
            .withColumn("rate", F.col("survivors") / F.col("passengers")))

