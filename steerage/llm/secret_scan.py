"""Find credentials in texts and drop the false alarms, in DataFrame operations only.

A finding is a long word with digits, or whatever is assigned to a secret's
name, however short.  Words that hold several assignments, such as JSON without
spaces and query strings, are cut before each.  Most findings are not secrets:
mail addresses, card and phone numbers, joined words.  A random forest judges each finding by
the length of its value, how often the kind of character changes, how much of
it is made of dictionary words, how path-like it is, and the words around it.

The forest learns from labelled findings.  Where none are given, findings
whose form settles the matter are the labels: known key formats and values
assigned to a secret's name on one side, addresses and grouped numbers on the
other.  The forest never sees these forms, only the features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.tables import read_table, stored

LEAST_LENGTH = 14
DICTIONARY_DOCUMENTS = 20  # a dictionary word stands in at least so many documents
TRAINING_FINDINGS = 20_000
TREES, DEPTH, SEED = 30, 6, 5
KEY_FORMATS = r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}|^xox[abprs]-|^sk_live_|^AIza[0-9A-Za-z_\-]{35}$"
SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|api_?key|access_?key|auth)"
SECRET_NAMES = SECRET_NAME + "$"
ASSIGNS = r"[\"']*(?:=>|:=|[=:]+)"
NAME = rf"(?:[\w.\-]*{SECRET_NAME}|[A-Za-z_\-]+)(?={ASSIGNS})"
OPENING = r"[\"'({\[]*"
#: Where a word goes on with another assignment.
NEXT_ASSIGNMENT = rf"[?&;,{{}}()\[\]]+(?=[\"']*{NAME})"
HARMLESS = r"@|^[0-9()+.\-/:]+$|^https?:|^www\."
NUMERIC = ["n_chars", "changes", "dictionary_share", "digit_share", "path_marks", "assigned", "letters_before"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """A row for each long word with digits and each value of a secret's name: value, name, and the words around it."""
    words = F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+")
    at = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    is_long = lambda x: (F.length(x) >= LEAST_LENGTH) & x.rlike("[0-9]")
    worth_a_look = F.filter(F.transform("words", lambda w, i: F.when(
        is_long(w) | (w.rlike("[=:]") & w.rlike(SECRET_NAME + ASSIGNS + "."))
        | (at(i - 1).rlike("[=:]>?$") & F.concat(at(i - 2), at(i - 1)).rlike(SECRET_NAME + ASSIGNS + "$")), i)),
        lambda i: i.isNotNull())
    word = lambda shift: at(F.col("word_no") + shift)
    found = (docs.select("doc_id", words.alias("words"))
             .select("doc_id", "words", F.explode(worth_a_look).alias("word_no"))
             .select("doc_id", "word_no", word(-1).alias("before"), word(-2).alias("before2"), word(1).alias("after"),
                     F.posexplode(F.split(word(0), NEXT_ASSIGNMENT)).alias("part_no", "part")))
    inline = F.regexp_extract("part", f"^{OPENING}({NAME})", 1)
    last_name = lambda x: F.element_at(F.split(F.regexp_replace(x, r"[\"'=:>)\]]+$", ""), r"[^\p{L}\p{N}_.\-]+"), -1)
    spaced = F.when(F.col("part_no") > 0, "").when(F.col("before").isin("=", ":", ":=", "=>"), last_name("before2")).when(
        F.col("before").rlike("[=:]>?$"), last_name("before")).otherwise("")
    given = F.regexp_replace("part", f"^{OPENING}{NAME}{ASSIGNS}", "")
    quoted = F.regexp_extract(given, r"^[({\[]*([\"'])(.+?)\1", 2)  # ends at its quote, whatever follows
    bare = F.regexp_replace(F.regexp_replace(given, f"^{OPENING}", ""), r"[\"')}\].,;:!?]+$", "")
    value = F.when(quoted != "", quoted).otherwise(bare)
    return (found.select("doc_id", "word_no", "before", "after", F.when(inline != "", inline).otherwise(spaced).alias("name"),
                         value.alias("value"))
            .where((F.length("value") > 0) & (is_long(F.col("value")) | F.col("name").rlike(SECRET_NAMES))))


def dictionary(docs: DataFrame, least_documents: int = DICTIONARY_DOCUMENTS) -> DataFrame:
    """Words of four letters and more that stand in enough documents, counted over all of them."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    return (docs.select(F.explode(words).alias("part")).groupBy("part").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_documents).select("part"))


def with_features(found: DataFrame, known_words: DataFrame) -> DataFrame:
    """Add what the forest looks at; equal values share one look into the dictionary."""
    values = found.select("value").distinct()
    parts = values.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"(\p{L}{4,})"), F.lit(1)))
                          .alias("part"))
    covered = (parts.join(known_words, "part").groupBy("value").agg(F.sum(F.length("part")).alias("covered")))
    kinds = F.lit("value")
    for pattern, kind in (("[a-z]+", "a"), ("[A-Z]+", "B"), ("[0-9]+", "0"), (r"[^a-zA-Z0-9]+", "_")):
        kinds = F.regexp_replace(F.col("value") if kind == "a" else kinds, pattern, kind)
    share = lambda pattern: F.length(F.regexp_replace("value", pattern, "")) / F.length("value")
    return (found.join(stored(covered, "dictionary-cover"), "value", "left")
            .withColumn("n_chars", F.length("value").cast("double"))
            .withColumn("changes", (F.length(kinds) - 1) / F.length("value"))
            .withColumn("dictionary_share", F.coalesce(F.col("covered") / F.length("value"), F.lit(0.0)))
            .withColumn("digit_share", share("[^0-9]").cast("double"))
            .withColumn("path_marks", share(r"[^/\\.@]").cast("double"))
            .withColumn("assigned", (F.col("name") != "").cast("double"))
            .withColumn("letters_before", F.col("before").rlike(r"\p{L}").cast("double"))
            .withColumn("name_word", F.lower("name"))
            .withColumn("word_after", F.regexp_extract(F.lower("after"), r"\p{L}+", 0)).drop("covered"))


def settled_findings(found: DataFrame) -> DataFrame:
    """Findings whose form alone tells what they are, with ``label`` 1 for secrets and 0 for others.

    Names decide many of these labels, so they and the word before, which
    holds the name or its ``=``, are blanked: the forest would learn the rule
    above instead of what secrets look like.
    """
    named, plain = F.col("name").rlike(SECRET_NAMES), F.col("dictionary_share") > 0.5
    label = (F.when(F.col("value").rlike(KEY_FORMATS) | (named & ~plain), 1.0)
             .when(~named & (F.col("value").rlike(HARMLESS) | plain), 0.0))
    return found.withColumn("label", label).where("label is not null").withColumns(
        {"name_word": F.lit(""), "assigned": F.lit(0.0), "letters_before": F.lit(0.0)})


def fit_forest(labelled: DataFrame) -> PipelineModel | None:
    """Fit on at most ``TRAINING_FINDINGS`` labelled findings; None where one of the labels is missing."""
    draw = F.xxhash64("value", "doc_id", "word_no")
    sample = stored(labelled.select(*NUMERIC, "name_word", "word_after", "label", draw.alias("draw"))
                    .orderBy("draw").limit(TRAINING_FINDINGS), "labelled-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        FeatureHasher(inputCols=["name_word", "word_after"], outputCol="around", numFeatures=32),
        VectorAssembler(inputCols=[*NUMERIC, "around"], outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="sqrt"),
    ]).fit(sample)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """One row per finding: doc_id, word_no, name, masked, value_sha256, n_chars, chance, is_secret.

    ``word_no`` counts words from 0.  Values are masked but for their first
    third, at most four characters.  Null and empty texts have no findings.  A value that
    stands several times is found each time.  ``labelled`` findings need the
    columns of ``with_features`` and ``label``.  Where no forest can be
    fitted, ``chance`` is null and every finding is kept as a secret.
    """
    texts = docs.select("doc_id", "text")
    found = stored(with_features(stored(find_candidates(texts), "candidates"), dictionary(texts)), "findings")
    forest = fit_forest(labelled if labelled is not None else settled_findings(found))
    chance = F.lit(None).cast("double")
    if forest is not None:
        found, chance = forest.transform(found), vector_to_array("probability")[1]
    return found.select(
        "doc_id", "word_no", "name", F.concat(F.expr("left(value, least(4, length(value) div 3))"), F.lit("...")).alias("masked"),
        F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("n_chars"), chance.alias("chance"),
        F.coalesce(chance >= 0.5, F.lit(True)).alias("is_secret"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials that stand in the documents."""
    return scan_secrets(read_table(spark, base_dir, "documents"))
