"""Profiling jobs over the passenger tables.

Row counts, the schema profile of the stacked table, numeric and text
summaries of labelled passengers, duplicate checks of the raw tables and the
list of passengers whose values need filling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.functions.values import is_missing
from steerage.operators import features as feat
from steerage.operators import profile as prof
from steerage.operators.quantiles import exact_quantiles
from steerage.plans.common_sql import CURRENT_UNLABELLED_SQL, LABELLED_CLEAN_SQL, UNION_SQL
from steerage.sources.passengers import (LABELLED, PASSENGER_COLUMNS, UNLABELLED, labelled_passengers,
                                         passenger_union_frame, read_table)

RAW_TABLES = ["passengers_labelled", "passengers_unlabelled", "manifest_lines", "submissions"]


def passenger_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows and distinct passengers of each source and of both together."""
    def counts(name, source):
        return read_table(spark, base_dir, name).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("passenger_id").alias("passengers")
        ).select(F.lit(source).alias("source"), "rows", "passengers")
    both = counts("passengers_labelled", LABELLED).unionByName(counts("passengers_unlabelled", UNLABELLED))
    # The id sets are disjoint, so the union's distinct count is the sum.
    total = both.agg(F.sum("rows").alias("rows"), F.sum("passengers").alias("passengers")).select(
        F.lit("all").alias("source"), "rows", "passengers")
    return both.unionByName(total).select("source", F.col("rows").cast("long"), F.col("passengers").cast("long"))


PASSENGER_ROW_COUNTS_SQL = """
WITH c AS (SELECT 'labelled' AS source, count(*) AS rows, count(DISTINCT passenger_id) AS passengers
           FROM passengers_labelled
           UNION ALL
           SELECT 'unlabelled', count(*), count(DISTINCT passenger_id) FROM passengers_unlabelled)
SELECT source, CAST(rows AS BIGINT) AS rows, CAST(passengers AS BIGINT) AS passengers FROM c
UNION ALL
SELECT 'all', CAST(sum(rows) AS BIGINT), CAST(sum(passengers) AS BIGINT) FROM c
"""


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each column of the stacked passenger table with its type and present / NaN counts."""
    stacked = passenger_union_frame(spark, base_dir, with_source=False, clean=False).select(*PASSENGER_COLUMNS)
    return prof.schema_profile(stacked)


_RAW_LABELLED = "SELECT DISTINCT ON (passenger_id) * FROM passengers_labelled"
_RAW_CURRENT = ("SELECT DISTINCT ON (passenger_id) * FROM passengers_unlabelled "
                "ORDER BY passenger_id, received_at DESC")
_RAW_UNION = f"""
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM ({_RAW_LABELLED})
UNION ALL
SELECT passenger_id, NULL, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM ({_RAW_CURRENT})
"""


def _schema_profile_sql() -> str:
    types = {"passenger_id": "bigint", "survived": "int", "pclass": "int", "age": "double", "sibsp": "int",
             "parch": "int", "fare": "double"}
    parts = []
    for i, c in enumerate(PASSENGER_COLUMNS):
        floating = types.get(c) == "double"
        non_null = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}))" if floating else f"count({c})"
        nan = f"count(*) FILTER (WHERE isnan({c}))" if floating else "0"
        parts.append(f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, "
                     f"'{types.get(c, 'string')}' AS type, CAST({non_null} AS BIGINT) AS non_null, "
                     f"CAST({nan} AS BIGINT) AS nan, CAST(count(*) AS BIGINT) AS rows FROM u")
    return f"WITH u AS ({_RAW_UNION})\n" + "\nUNION ALL\n".join(parts)


SCHEMA_PROFILE_SQL = _schema_profile_sql()

NUMERIC_COLUMNS = ["passenger_id", "survived", "pclass", "age", "sibsp", "parch", "fare"]
TEXT_COLUMNS = ["name", "sex", "ticket", "cabin", "embarked"]


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, 50/60/70/80th percentiles and max of labelled numeric columns."""
    return prof.describe_numeric(labelled_passengers(spark, base_dir).select(*NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def _describe_numeric_sql() -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(f"""SELECT '{c}' AS column_name, s.statistic, round_even(s.value, 2) AS value FROM (
  SELECT unnest([
    {{'statistic': 'count', 'value': CAST(count({v}) AS DOUBLE)}},
    {{'statistic': 'mean', 'value': avg({v})}},
    {{'statistic': 'std', 'value': stddev_samp({v})}},
    {{'statistic': 'min', 'value': min({v})}},
    {{'statistic': '50%', 'value': quantile_cont({v}, 0.5)}},
    {{'statistic': '60%', 'value': quantile_cont({v}, 0.6)}},
    {{'statistic': '70%', 'value': quantile_cont({v}, 0.7)}},
    {{'statistic': '80%', 'value': quantile_cont({v}, 0.8)}},
    {{'statistic': 'max', 'value': max({v})}}]) AS s
  FROM ({LABELLED_CLEAN_SQL}) WHERE {c} IS NOT NULL)""")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_numeric_sql()


def describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present count, distinct values, most frequent value and its count for labelled text columns."""
    return prof.describe_categorical(labelled_passengers(spark, base_dir).select(*TEXT_COLUMNS), TEXT_COLUMNS)


def _describe_categorical_sql() -> str:
    parts = []
    for c in TEXT_COLUMNS:
        parts.append(f"""SELECT '{c}' AS column_name,
  CAST((SELECT count({c}) FROM l) AS BIGINT) AS count,
  CAST((SELECT count(DISTINCT {c}) FROM l) AS BIGINT) AS unique,
  (SELECT {c} FROM l WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  CAST((SELECT count(*) FROM l WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS BIGINT) AS freq""")
    return f"WITH l AS ({LABELLED_CLEAN_SQL})\n" + "\nUNION ALL\n".join(parts)


DESCRIBE_CATEGORICAL_SQL = _describe_categorical_sql()


def duplicate_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows, repeated rows and repeated first-column keys of each raw table."""
    out = None
    for name in RAW_TABLES:
        one = prof.duplicate_counts(read_table(spark, base_dir, name), name)
        out = one if out is None else out.unionByName(one)
    return out


def _duplicate_row_report_sql() -> str:
    keys = {"passengers_labelled": "passenger_id", "passengers_unlabelled": "passenger_id",
            "manifest_lines": "line_id", "submissions": "run_name"}
    parts = []
    for t in RAW_TABLES:
        parts.append(f"""SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows,
  CAST((SELECT count(*) FROM (SELECT {keys[t]} FROM {t} GROUP BY {keys[t]} HAVING count(*) > 1)) AS BIGINT)
    AS repeated_keys""")
    return "\nUNION ALL\n".join(parts)


DUPLICATE_ROW_REPORT_SQL = _duplicate_row_report_sql()


def missing_value_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers missing an age, fare or port, naming the missing columns in that order."""
    union = passenger_union_frame(spark, base_dir)
    names = F.array_compact(F.array(
        F.when(is_missing(F.col("age")), F.lit("age")),
        F.when(is_missing(F.col("fare")), F.lit("fare")),
        F.when(F.col("embarked").isNull(), F.lit("embarked"))))
    return (union.select("passenger_id", "source", "pclass", names.alias("missing"))
            .where(F.size("missing") > 0))


MISSING_VALUE_ROWS_SQL = f"""
SELECT passenger_id, source, pclass,
       list_filter([CASE WHEN age IS NULL THEN 'age' END, CASE WHEN fare IS NULL THEN 'fare' END,
                    CASE WHEN embarked IS NULL THEN 'embarked' END], lambda x: x IS NOT NULL) AS missing
FROM (SELECT passenger_id, 'labelled' AS source, pclass, age, fare, embarked FROM ({LABELLED_CLEAN_SQL})
      UNION ALL
      SELECT passenger_id, 'unlabelled', pclass, age, fare, embarked FROM ({CURRENT_UNLABELLED_SQL}))
WHERE age IS NULL OR fare IS NULL OR embarked IS NULL
"""


# Tukey's fences: this many interquartile ranges beyond the quartiles.
FENCE_IQR = 1.5


def fare_outlier_report(spark: SparkSession, base_dir: str, fence: float = FENCE_IQR) -> DataFrame:
    """Passengers whose fare per ticket member lies beyond their class's fences.

    The share is the fare divided by the ticket's passenger count over
    labelled and current unlabelled passengers; only stored fares count
    (missing fares and missing tickets are left out, not filled).  The
    quartiles are exact (interpolated) per class, and a row is reported when
    its share is below ``q1 - fence * iqr`` or above ``q3 + fence * iqr``.
    """
    union = passenger_union_frame(spark, base_dir)
    counts = feat.ticket_counts(union)
    shares = (feat.attach_group_count(union, counts).where(F.col("ticket_group_count").isNotNull())
              .select("passenger_id", "source", "pclass",
                      (F.col("fare") / F.col("ticket_group_count")).alias("fare_p"))
              .where(F.col("fare_p").isNotNull()))
    quartiles = (exact_quantiles(shares, "fare_p", [0.25, 0.75], ["pclass"]).groupBy("pclass")
                 .agg(F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
                      F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.select("pclass", "q1", "q3", (F.col("q1") - F.lit(fence) * iqr).alias("low_fence"),
                              (F.col("q3") + F.lit(fence) * iqr).alias("high_fence"))
    return (shares.join(fences, "pclass")
            .where((F.col("fare_p") < F.col("low_fence")) | (F.col("fare_p") > F.col("high_fence")))
            .select("passenger_id", "source", F.col("pclass").cast("int"), "fare_p", "q1", "q3", "low_fence",
                    "high_fence", F.when(F.col("fare_p") < F.col("low_fence"), "low").otherwise("high").alias("side")))


# Rows beyond Tukey's fences of their class's exact fare-share quartiles.
FARE_OUTLIER_REPORT_SQL = f"""
WITH u AS ({UNION_SQL}),
c AS (SELECT ticket, count(*) AS n FROM u WHERE ticket IS NOT NULL GROUP BY ticket),
s AS (SELECT u.passenger_id, u.source, u.pclass, u.fare / c.n AS fare_p FROM u JOIN c ON u.ticket = c.ticket
      WHERE u.fare IS NOT NULL),
q AS (SELECT pclass, quantile_cont(fare_p, 0.25) AS q1, quantile_cont(fare_p, 0.75) AS q3 FROM s GROUP BY pclass),
f AS (SELECT pclass, q1, q3, q1 - {FENCE_IQR} * (q3 - q1) AS low_fence, q3 + {FENCE_IQR} * (q3 - q1) AS high_fence FROM q)
SELECT passenger_id, source, CAST(pclass AS INTEGER) AS pclass, fare_p, q1, q3, low_fence, high_fence,
       CASE WHEN fare_p < low_fence THEN 'low' ELSE 'high' END AS side
FROM s JOIN f USING (pclass)
WHERE fare_p < low_fence OR fare_p > high_fence
"""
