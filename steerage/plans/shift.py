"""How far the passengers to score differ from those the models learn from.

Both sources are reduced to counts per distinct value first, so the work after
the scan grows with the distinct values, not with the passengers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.operators.ranking import cumulative_sum
from steerage.plans.common_sql import UNION_SQL
from steerage.session import checkpoint_dir
from steerage.sources.passengers import LABELLED, UNLABELLED, passenger_union_frame

NUMBER_COLUMNS = ["pclass", "age", "sibsp", "parch", "fare"]
TEXT_COLUMNS = ["sex", "embarked"]


def source_shift(passengers: DataFrame) -> DataFrame:
    """Per column: present values and missing share of both sources, and the distance of their distributions.

    The distance is the largest gap between the cumulative shares for numbers
    (Kolmogorov-Smirnov) and half the summed gaps between the shares for
    texts (total variation).  It is null where a source has no present value,
    and a missing share is null where the source has no passenger.
    """
    def cell(name, number, text):
        return F.struct(F.lit(name).alias("column_name"), number.cast("double").alias("number"),
                        text.cast("string").alias("text"))

    cells = F.array(*[cell(c, F.col(c), F.lit(None)) for c in NUMBER_COLUMNS],
                    *[cell(c, F.lit(None), F.col(c)) for c in TEXT_COLUMNS])
    of = {s: F.count(F.when(F.col("source") == s, 1)) for s in (LABELLED, UNLABELLED)}
    values = (passengers.select("source", F.inline(cells)).groupBy("column_name", "number", "text")
              .agg(*[n.alias(f"{s}_n") for s, n in of.items()])
              .withColumn("present", F.coalesce(F.col("number").cast("string"), "text").isNotNull()).checkpoint())
    totals = values.groupBy("column_name").agg(
        *[F.coalesce(F.sum(F.when(F.col("present"), F.col(f"{s}_n"))), F.lit(0)).alias(s) for s in of],
        *[F.try_divide(F.sum(F.when(F.col("present"), 0).otherwise(F.col(f"{s}_n"))), F.sum(f"{s}_n"))
          .alias(f"{s}_missing") for s in of])
    # Shares over a common denominator are whole numbers, so that equal distributions give exactly 0.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    gaps = (values.where("present").join(totals, "column_name")
            .withColumn("gap", (whole("labelled_n") * whole("unlabelled") - whole("unlabelled_n") * whole("labelled"))
                        .cast("decimal(38,0)")))
    running = cumulative_sum(gaps, ["column_name"], ["number", "text"], "gap", "rise")
    distances = running.groupBy("column_name").agg(
        F.max(F.abs("rise")).cast("double").alias("largest"), (F.sum(F.abs("gap")).cast("double") / 2).alias("half"))
    gap = F.when(F.col("column_name").isin(TEXT_COLUMNS), F.col("half")).otherwise(F.col("largest"))
    names = passengers.sparkSession.createDataFrame([(c,) for c in NUMBER_COLUMNS + TEXT_COLUMNS], "column_name string")
    return (names.join(totals, "column_name", "left").join(distances, "column_name", "left")
            .select("column_name", *[F.coalesce(s, F.lit(0)).cast("long").alias(s) for s in of],
                    *[f"{s}_missing" for s in of],
                    F.try_divide(gap, F.col(LABELLED).cast("double") * F.col(UNLABELLED)).alias("distance")))


def source_shift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column by column, how current unlabelled passengers differ from labelled ones."""
    checkpoint_dir(spark)
    return source_shift(passenger_union_frame(spark, base_dir))


_CELLS_SQL = " UNION ALL ".join(
    [f"SELECT source, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v, NULL AS t FROM passengers" for c in NUMBER_COLUMNS]
    + [f"SELECT source, '{c}', NULL, {c} FROM passengers" for c in TEXT_COLUMNS])

SOURCE_SHIFT_REPORT_SQL = f"""
WITH passengers AS ({UNION_SQL}), cells AS ({_CELLS_SQL}),
sizes AS (
    SELECT column_name,
           count(*) FILTER (source = 'labelled' AND (v IS NOT NULL OR t IS NOT NULL)) AS labelled,
           count(*) FILTER (source = 'unlabelled' AND (v IS NOT NULL OR t IS NOT NULL)) AS unlabelled,
           avg(CASE WHEN v IS NULL AND t IS NULL THEN 1.0 ELSE 0.0 END) FILTER (source = 'labelled') AS labelled_missing,
           avg(CASE WHEN v IS NULL AND t IS NULL THEN 1.0 ELSE 0.0 END) FILTER (source = 'unlabelled')
               AS unlabelled_missing
    FROM cells GROUP BY column_name),
shares AS (
    SELECT column_name, v, t, count(*) FILTER (source = 'labelled') / any_value(labelled)
           - count(*) FILTER (source = 'unlabelled') / any_value(unlabelled) AS gap
    FROM cells JOIN sizes USING (column_name) WHERE v IS NOT NULL OR t IS NOT NULL GROUP BY column_name, v, t),
steps AS (SELECT *, sum(gap) OVER (PARTITION BY column_name ORDER BY v) AS rise FROM shares)
SELECT column_name, labelled, unlabelled, labelled_missing, unlabelled_missing,
       CASE WHEN labelled > 0 AND unlabelled > 0 THEN
            (SELECT CASE WHEN max(v) IS NULL THEN sum(abs(gap)) / 2 ELSE max(abs(rise)) END
             FROM steps WHERE steps.column_name = sizes.column_name) END AS distance
FROM sizes
"""
