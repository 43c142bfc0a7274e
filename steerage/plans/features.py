"""Feature jobs: ticket groups, family features, indicators, median fills,
scaling and one-hot encoding of the passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.functions.values import indicator, sum_columns
from steerage.operators import features as feat
from steerage.operators.features import fit_vocabulary, one_hot_slots
from steerage.operators.cluster import kmeans_bands
from steerage.operators.quantiles import exact_quantiles
from steerage.plans.common_sql import TITLE_SQL, UNION_SQL
from steerage.plans.titles import with_titles
from steerage.session import new_work_dir
from steerage.sources.passengers import LABELLED, passenger_union_frame
from steerage.sources.store import write_table

FAMILY_COLUMNS = ["passenger_id", "family_size", "ticket_group_count", "group_size", "is_alone", "fare_p"]
DUMMY_SOURCES = ["pclass", "sex", "embarked", "title"]


def ticket_group_counts(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Store passengers per ticket (total, per source, class range) for scoring jobs."""
    counts = feat.ticket_counts(passenger_union_frame(spark, base_dir, columns=["passenger_id", "pclass", "ticket"]))
    counts = counts.select("ticket", *[F.col(c).cast("long") for c in ["passengers", "labelled", "unlabelled"]],
                           F.col("pclass_min").cast("int"), F.col("pclass_max").cast("int"))
    return write_table(counts, out_path or new_work_dir(spark, "ticket_group_counts"))


TICKET_GROUP_COUNTS_SQL = f"""
SELECT ticket, CAST(count(*) AS BIGINT) AS passengers,
       CAST(count(*) FILTER (WHERE source = 'labelled') AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE source = 'unlabelled') AS BIGINT) AS unlabelled,
       CAST(min(pclass) AS INTEGER) AS pclass_min, CAST(max(pclass) AS INTEGER) AS pclass_max
FROM ({UNION_SQL}) WHERE ticket IS NOT NULL GROUP BY ticket
"""


def family_frame(union: DataFrame) -> DataFrame:
    """The union with family_size, ticket_group_count, group_size, is_alone and fare_p."""
    return feat.add_family_features(union, feat.ticket_counts(union))


def family_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family size, ticket group count, group size, alone flag and per-member fare of every passenger."""
    return family_frame(passenger_union_frame(spark, base_dir)).select(*FAMILY_COLUMNS)


FAMILY_FEATURES_SQL = f"""
WITH u AS ({UNION_SQL}),
c AS (SELECT ticket, count(*) AS n FROM u WHERE ticket IS NOT NULL GROUP BY ticket),
f AS (SELECT u.passenger_id, u.pclass, sibsp + parch + 1 AS family_size, c.n AS tgc, u.fare / c.n AS share
      FROM u LEFT JOIN c ON u.ticket = c.ticket),
m AS (SELECT quantile_cont(share, 0.5) AS med FROM f WHERE pclass = 3)
SELECT passenger_id, CAST(family_size AS INTEGER) AS family_size, CAST(tgc AS BIGINT) AS ticket_group_count,
       CAST(CASE WHEN tgc IS NULL THEN family_size ELSE greatest(family_size, tgc) END AS BIGINT) AS group_size,
       CASE WHEN (CASE WHEN tgc IS NULL THEN family_size ELSE greatest(family_size, tgc) END) = 1 THEN 1 ELSE 0 END
         AS is_alone,
       coalesce(share, med) AS fare_p
FROM f, m
"""


def dummy_frame(union: DataFrame, levels: dict | None = None) -> tuple[DataFrame, list[str]]:
    """The union with missing ports set to S, titles, and one indicator per level."""
    df = with_titles(union.withColumn("embarked", F.coalesce(F.col("embarked"), F.lit("S"))))
    levels = levels or feat.fit_levels(df, DUMMY_SOURCES)
    cols = feat.dummy_columns(levels)
    names = [f"{c}_{v}" for c, vals in levels.items() for v in vals]
    return df.select("*", *cols), names


def dummy_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator columns for class, sex, port (missing as S) and consolidated title."""
    df, names = dummy_frame(passenger_union_frame(spark, base_dir))
    return df.select("passenger_id", *names)


DUMMY_COLUMNS = ["pclass_1", "pclass_2", "pclass_3", "sex_female", "sex_male", "embarked_C", "embarked_Q",
                 "embarked_S", "title_Master", "title_Miss", "title_Mr", "title_Mrs", "title_rare"]


def _dummy_encode_sql() -> str:
    parts = []
    for name in DUMMY_COLUMNS:
        col, level = name.split("_", 1)
        src = {"pclass": "CAST(pclass AS VARCHAR)", "sex": "sex", "embarked": "coalesce(embarked, 'S')",
               "title": f"({TITLE_SQL})"}[col]
        parts.append(f"CASE WHEN {src} = '{level}' THEN 1 ELSE 0 END AS {name}")
    return f"SELECT passenger_id, {', '.join(parts)} FROM ({UNION_SQL})"


DUMMY_ENCODE_SQL = _dummy_encode_sql()


def basic_frame(union: DataFrame) -> DataFrame:
    """Age and fare filled with their source's exact medians, family size, alone flag."""
    medians = feat.source_medians(union, ["age", "fare"])
    # One row per source: a bounded table, so broadcasting it is safe.
    df = union.join(F.broadcast(medians), "source", "left")
    family = sum_columns(F.col("sibsp"), F.col("parch"), constant=1).cast("int")
    return (df.withColumn("age", F.coalesce("age", "age_median"))
              .withColumn("fare", F.coalesce("fare", "fare_median"))
              .withColumn("family_size", family)
              .withColumn("is_alone", indicator(family == 1))
              .drop("age_median", "fare_median"))


def basic_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median-filled age and fare (each source from its own medians), family size and alone flag."""
    return basic_frame(passenger_union_frame(spark, base_dir)).select(
        "passenger_id", "source", "age", "fare", "family_size", "is_alone")


BASIC_FEATURES_SQL = f"""
WITH u AS ({UNION_SQL}),
m AS (SELECT source, quantile_cont(age, 0.5) AS am, quantile_cont(fare, 0.5) AS fm FROM u GROUP BY source)
SELECT passenger_id, source, coalesce(age, am) AS age, coalesce(fare, fm) AS fare,
       CAST(sibsp + parch + 1 AS INTEGER) AS family_size, CASE WHEN sibsp + parch + 1 = 1 THEN 1 ELSE 0 END AS is_alone
FROM u JOIN m USING (source)
"""


def fare_share_median_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers, missing shares and exact median fare per ticket member, per class."""
    union = passenger_union_frame(spark, base_dir)
    df = feat.attach_group_count(union, feat.ticket_counts(union)).withColumn(
        "fare_p", F.try_divide(F.col("fare"), F.col("ticket_group_count")))
    counts = df.groupBy("pclass").agg(F.count(F.lit(1)).alias("passengers"),
                                      F.count(F.when(F.col("fare_p").isNull(), 1)).alias("missing"))
    medians = exact_quantiles(df, "fare_p", [0.5], ["pclass"]).select("pclass", F.col("value").alias("median"))
    return counts.join(medians, "pclass", "left").select(
        F.col("pclass").cast("int"), F.col("passengers").cast("long"), F.col("missing").cast("long"), "median")


FARE_SHARE_MEDIAN_BY_CLASS_SQL = f"""
WITH u AS ({UNION_SQL}),
c AS (SELECT ticket, count(*) AS n FROM u WHERE ticket IS NOT NULL GROUP BY ticket),
f AS (SELECT u.pclass, u.fare / c.n AS share FROM u LEFT JOIN c ON u.ticket = c.ticket)
SELECT CAST(pclass AS INTEGER) AS pclass, CAST(count(*) AS BIGINT) AS passengers,
       CAST(count(*) FILTER (WHERE share IS NULL) AS BIGINT) AS missing, quantile_cont(share, 0.5) AS median
FROM f GROUP BY pclass
"""

SCALED_COLUMNS = ["age", "fare", "family_size"]


def fit_standard_scale(df: DataFrame, columns, fit_filter=None) -> dict:
    """Mean and population standard deviation of each column (sd 0 becomes 1)."""
    rows = df if fit_filter is None else df.where(fit_filter)
    stats = rows.agg(*[F.avg(c).alias(f"{c}_mean") for c in columns],
                     *[F.stddev_pop(c).alias(f"{c}_sd") for c in columns]).first()
    out = {}
    for c in columns:
        sd = stats[f"{c}_sd"]
        out[c] = (stats[f"{c}_mean"], 1.0 if sd is None or sd == 0 else sd)
    return out


def apply_standard_scale(df: DataFrame, stats: dict, suffix: str = "_z") -> DataFrame:
    return df.withColumns({f"{c}{suffix}": (F.col(c) - F.lit(m)) / F.lit(sd) for c, (m, sd) in stats.items()})


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, fare and family size standardised with labelled-passenger statistics."""
    df = basic_frame(passenger_union_frame(spark, base_dir))
    stats = fit_standard_scale(df, SCALED_COLUMNS, F.col("source") == LABELLED)
    return apply_standard_scale(df, stats).select("passenger_id", "source", "age_z", "fare_z", "family_size_z")


STANDARD_SCALE_SQL = f"""
WITH b AS ({BASIC_FEATURES_SQL}),
s AS (SELECT avg(age) AS am, CASE WHEN stddev_pop(age) = 0 THEN 1 ELSE stddev_pop(age) END AS asd,
             avg(fare) AS fm, CASE WHEN stddev_pop(fare) = 0 THEN 1 ELSE stddev_pop(fare) END AS fsd,
             avg(family_size) AS zm,
             CASE WHEN stddev_pop(family_size) = 0 THEN 1 ELSE stddev_pop(family_size) END AS zsd
      FROM b WHERE source = 'labelled')
SELECT passenger_id, source, (age - am) / asd AS age_z, (fare - fm) / fsd AS fare_z,
       (family_size - zm) / zsd AS family_size_z
FROM b, s
"""

ONE_HOT_COLUMNS = ["pclass", "sex", "embarked", "is_alone"]


def one_hot_fit_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabularies learned on labelled passengers; both sources encoded, unseen levels all zeros."""
    df = basic_frame(passenger_union_frame(spark, base_dir))
    vocab = fit_vocabulary(df.where(F.col("source") == LABELLED), ONE_HOT_COLUMNS)
    exprs, names = one_hot_slots(vocab)
    return df.select("passenger_id", "source", F.array(*exprs).alias("encoded"),
                     F.array(*[F.lit(n) for n in names]).alias("slots"))


def _one_hot_sql() -> str:
    vocab_cols, enc_parts, slot_parts = [], [], []
    for c in ONE_HOT_COLUMNS:
        key = f"CAST({c} AS VARCHAR)"
        order = c if c != "sex" and c != "embarked" else c
        vocab_cols.append(f"list(DISTINCT {c} ORDER BY {order}) FILTER (WHERE {c} IS NOT NULL) AS v_{c}, "
                          f"bool_or({c} IS NULL) AS n_{c}")
        enc_parts.append(f"list_transform(coalesce(v_{c}, []), lambda x: CASE WHEN {c} = x THEN 1 ELSE 0 END)")
        enc_parts.append(f"CASE WHEN n_{c} THEN [CASE WHEN {c} IS NULL THEN 1 ELSE 0 END] ELSE [] END")
        slot_parts.append(f"list_transform(coalesce(v_{c}, []), lambda x: '{c}=' || CAST(x AS VARCHAR))")
        slot_parts.append(f"CASE WHEN n_{c} THEN ['{c}=null'] ELSE [] END")
        del key
    return f"""
WITH b AS (SELECT *, CASE WHEN sibsp + parch + 1 = 1 THEN 1 ELSE 0 END AS is_alone FROM ({UNION_SQL})),
v AS (SELECT {', '.join(vocab_cols)} FROM b WHERE source = 'labelled')
SELECT passenger_id, source, flatten([{', '.join(enc_parts)}]) AS encoded,
       flatten([{', '.join(slot_parts)}]) AS slots
FROM b, v
"""


ONE_HOT_FIT_APPLY_SQL = _one_hot_sql()


FARE_BANDS = 3
FARE_SEED = 42


def fare_cluster_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median-filled fares cut into three ordered k-means bands, fitted per source (seed 42)."""
    df = basic_frame(passenger_union_frame(spark, base_dir)).select("passenger_id", "source", "fare").checkpoint()
    return kmeans_bands(df, "fare", FARE_BANDS, FARE_SEED, "fare_cluster", group_col="source").select(
        "passenger_id", "source", "fare", F.col("fare_cluster").cast("int"))
