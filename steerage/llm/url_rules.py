"""Allow and block rules for urls as a sort-merge range join, in DataFrame operations only.

A host read from its end (``com.example.www.``) sorts together with its
parent domains, so a rule's host is a prefix and the hosts under it are one
interval of the sort order.  Intervals of hosts nest or are apart.  Sweeping
their ends in order, a stack of the rules now active is kept; between two ends
it does not change.  Urls and ends are range-partitioned and sorted together,
every url takes the stack of the last end before it, and of these few rules
the longest whose path fits decides.

Urls of one host may be a third of all: the sort breaks ties by page, so they
spread over many partitions, and each partition gets the stack that stands at
its start from the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steerage.llm.tables import read_table, shuffle_partitions
from steerage.session import checkpoint_dir

#: verdict, host, path
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
LAST = "\U0010FFFF"
STACK = "array<struct<length int, rule string, path string, verdict string>>"


def url_host(url) -> F.Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1),
                                  "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url) -> F.Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host) -> F.Column:
    """``www.example.com`` as ``com.example.www.``; the last dot keeps ``comx`` out of ``com``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """The ends of the rules' host intervals (key) with the rules active from there on, longest first.

    The window runs over the rules, not the urls.
    """
    sized = rules.select("verdict", "path", F.concat("host", "path").alias("rule"),
                         reversed_host(F.col("host")).alias("low")).distinct()
    sized = sized.withColumn("high", F.concat("low", F.lit(LAST)))
    entry = F.struct(F.length("rule").alias("length"), "rule", "path", "verdict")
    ends = sized.select(F.col("low").alias("key")).union(sized.select("high")).distinct()
    # Intervals nest, so the active rules are the ones whose host is a prefix of the key.
    hosts = ends.select("key", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("low"))
    active = hosts.join(sized.withColumn("entry", entry), "low").where(F.col("key") != F.col("high"))
    stacks = active.groupBy("key").agg(F.sort_array(F.collect_list("entry"), asc=False).alias("stack"))
    return ends.join(stacks, "key", "left").select("key", F.coalesce("stack", F.array().cast(STACK)).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    A rule fits its host and all subdomains where the url's path starts with
    the rule's; the longest rule wins, by characters of host and path, then by
    text.  Without a rule the verdict is ``default`` and rule is null.  A url
    that is null or has no ``://`` has an empty host and path.  Rows that
    repeat are judged one by one.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.select(reversed_host(F.col("host")).alias("key"), F.lit(1).alias("is_url"), "page_id", "host", "path",
                       F.lit(None).cast(STACK).alias("stack"))
    ends = rule_stacks(rules).select("key", F.lit(0).alias("is_url"), F.lit(None).cast("long").alias("page_id"),
                                     F.lit(None).cast("string").alias("host"),
                                     F.lit(None).cast("string").alias("path"), "stack")
    order = ["key", "is_url", "page_id"]
    lined = (urls.unionByName(ends).repartitionByRange(shuffle_partitions(spark), *order)
             .withColumn("slice", F.spark_partition_id()).checkpoint())
    swept = lined.withColumn("here", F.last("stack", ignorenulls=True).over(
        Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    # The stack at the start of a slice: the last one of the slices before it; one row per slice.
    lasts = lined.groupBy("slice").agg(F.max_by("stack", F.when(F.col("is_url") == 0, F.col("key"))).alias("stack"))
    carried = lasts.select("slice", F.last("stack", ignorenulls=True).over(
        Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    active = F.coalesce("here", "carried", F.array().cast(STACK))
    fits = F.filter(active, lambda r: F.col("path").startswith(r["path"]))
    return (swept.where("is_url = 1").join(carried, "slice").withColumn("best", F.try_element_at(fits, F.lit(1)))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the url rules allow."""
    return judge_urls(read_table(spark, base_dir, "pages"),
                      spark.createDataFrame(RULES, "verdict string, host string, path string"))


PAGE_URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id,
         coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages),
rules(verdict, host, path) AS (VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
  ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/'))
SELECT p.page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR suffix(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY ALL
"""
