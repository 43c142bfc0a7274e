"""Feature operators: group counts, family features, indicator columns and
median fills.

Group counts are computed as an aggregate joined back on the key, never as
a window over the key: one ticket may hold a tenth of all passengers, and a
keyed window would put all of them in one task.  The aggregate is combined
map-side and stored: a count table read back is either broadcast, being
small, or shuffled for the join, whose skewed partition adaptive execution
then splits.  Joined straight from the aggregate it could do neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.functions.values import indicator, per_member_share, sum_columns
from steerage.operators.quantiles import exact_median
from steerage.session import new_work_dir
from steerage.sources.store import write_table

# Above this many levels an indicator encoding is refused: the level list is
# collected to the driver and becomes one column per level.
MAX_LEVELS = 1000


def ticket_counts(union: DataFrame, key: str = "ticket") -> DataFrame:
    """Rows per non-null key, split by source, with the class range."""
    return (union.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("passengers"),
                 F.count(F.when(F.col("source") == "labelled", 1)).alias("labelled"),
                 F.count(F.when(F.col("source") == "unlabelled", 1)).alias("unlabelled"),
                 F.min("pclass").alias("pclass_min"), F.max("pclass").alias("pclass_max")))


def attach_group_count(df: DataFrame, counts: DataFrame, key: str = "ticket",
                       count_col: str = "passengers", out_col: str = "ticket_group_count") -> DataFrame:
    """Give every row the size of its key's group (NULL for a NULL key)."""
    sizes = write_table(counts.select(key, F.col(count_col).cast("long").alias(out_col)),
                        new_work_dir(df.sparkSession, "group_counts"))
    return df.join(sizes, on=key, how="left")


def class_share_median(df: DataFrame, share_col: str = "fare_p", class_col: str = "pclass",
                       donor_class: int = 3):
    """Exact median of the per-member share over the rows of one class (a scalar)."""
    row = exact_median(df.where(F.col(class_col) == donor_class), share_col).first()
    return None if row is None else row["median"]


def add_family_features(union: DataFrame, counts: DataFrame, fare_fill=None, donor_class: int = 3) -> DataFrame:
    """family_size, ticket_group_count, group_size, is_alone and fare_p.

    ``fare_p`` is the fare divided by the ticket's count; where that is
    missing it becomes ``fare_fill``, by default the exact median of the
    present shares of class ``donor_class`` rows.
    """
    df = attach_group_count(union, counts)
    df = (df.withColumn("family_size", sum_columns(F.col("sibsp"), F.col("parch"), constant=1).cast("int"))
            .withColumn("group_size", F.greatest(F.col("family_size").cast("long"), F.col("ticket_group_count")))
            .withColumn("is_alone", indicator(F.col("group_size") == 1))
            .withColumn("fare_p", per_member_share(F.col("fare"), F.col("ticket_group_count"))))
    if fare_fill is None:
        fare_fill = class_share_median(df, donor_class=donor_class)
    return df.withColumn("fare_p", F.coalesce(F.col("fare_p"), F.lit(fare_fill).cast("double")))


def fit_levels(df: DataFrame, columns, max_levels: int = MAX_LEVELS) -> dict:
    """Sorted distinct non-null levels of each column (checked against a cap)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])).alias("kv")
    ).select("kv.*")
    rows = long.where(F.col("v").isNotNull()).distinct().limit(max_levels * len(columns) + 1).collect()
    if len(rows) > max_levels * len(columns):
        raise ValueError(f"more than {max_levels} levels in {columns}")
    levels = {}
    numeric = {c: dict(df.dtypes)[c] in ("int", "bigint", "smallint", "tinyint", "double", "float") for c in columns}
    for c in columns:
        vals = [r["v"] for r in rows if r["c"] == c]
        if numeric[c]:
            vals = sorted(vals, key=lambda v: float(v))
        else:
            vals = sorted(vals)
        if len(vals) > max_levels:
            raise ValueError(f"column {c} has more than {max_levels} levels")
        levels[c] = vals
    return levels


def dummy_columns(levels: dict, prefixes: dict | None = None) -> list:
    """One ``prefix_level`` indicator per level: 1 on an exact match, else 0."""
    cols = []
    for c, vals in levels.items():
        prefix = (prefixes or {}).get(c, c)
        for v in vals:
            cols.append(indicator(F.col(c).cast("string") == F.lit(v)).alias(f"{prefix}_{v}"))
    return cols


def source_medians(df: DataFrame, columns, source_col: str = "source") -> DataFrame:
    """Exact median of each column per source: ``source, <col>_median ...``.

    The columns are unpivoted first, so one distributed quantile pass covers
    every (source, column) pair.
    """
    long = df.select(source_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_v")) for c in columns])).alias("_kv")
    ).select(source_col, "_kv._c", "_kv._v")
    med = exact_median(long, "_v", [source_col, "_c"])
    return med.groupBy(source_col).pivot("_c", list(columns)).agg(F.first("median")).select(
        source_col, *[F.col(c).alias(f"{c}_median") for c in columns])


def fit_vocabulary(df: DataFrame, columns) -> dict:
    """Sorted levels of each column, with None appended when NULL occurs."""
    levels = fit_levels(df, columns)
    nulls = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in columns]).first()
    return {c: levels[c] + ([None] if nulls[c] else []) for c in columns}


def one_hot_slots(vocab: dict) -> tuple[list, list[str]]:
    """Slot expressions and names (``column=level``, ``column=null``)."""
    exprs, names = [], []
    for c, vals in vocab.items():
        for v in vals:
            if v is None:
                exprs.append(indicator(F.col(c).isNull()))
                names.append(f"{c}=null")
            else:
                exprs.append(indicator(F.col(c).cast("string") == F.lit(v)))
                names.append(f"{c}={v}")
    return exprs, names
