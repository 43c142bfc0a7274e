"""Parsing raw CSV export lines into typed passenger rows.

Each stored line belongs to an export file whose first line is its header.
The parsing is done with built-in expressions only (regular expressions and
array functions), so it runs inside whole-stage code generation on every
executor, with no Python per line:

* the trailing carriage return is dropped;
* blank lines and repeats of the file's header are skipped;
* a line is split into fields at commas outside double quotes; quoted
  fields lose their quotes and doubled quotes become one; an empty field is
  NULL;
* fields are matched to the header's names (case-insensitive), so labelled
  exports (with ``Survived``) and unlabelled ones share one code path;
* each line is validated and either kept or sent to quarantine with the
  first failing reason; a passenger keeps its line with the smallest
  ``line_id``.

A file's header is found with a keyed aggregate on ``file_name`` and joined
back, so files may be spread over any number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field: text without commas and closed quotes, in which commas may stand
# (a doubled quote closes one pair and opens the next).  Possessive repeats keep
# long fields off the stack.
FIELD = r'(?:[^,"]++|"[^"]*+")*+'
# A whole well-formed line: fields separated by commas.
LINE = rf"^{FIELD}(?:,{FIELD})*+$"
# Each field with the comma before it; the line's first field is given one.
FIELD_AT = rf",({FIELD})"
# A field that is quoted as a whole.
QUOTED = r'^"(?:[^"]++|"")*+"$'
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Output columns and the header field each comes from.
FIELD_NAMES = {"passenger_id": "passengerid", "survived": "survived", "pclass": "pclass", "name": "name",
               "sex": "sex", "age": "age", "sibsp": "sibsp", "parch": "parch", "ticket": "ticket",
               "fare": "fare", "cabin": "cabin", "embarked": "embarked"}
INTEGER_FIELDS = ["passenger_id", "pclass", "sibsp", "parch"]
# Integers of any size are compared with the values allowed; these are stored, so they must fit.
STORED_INTEGERS = {"passenger_id": "long", "sibsp": "int", "parch": "int"}
DECIMAL_FIELDS = ["age", "fare"]
PARSED_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare",
                  "cabin", "embarked", "file_name", "line_no"]
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "reason", "line"]
SEXES = ["male", "female"]


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def file_headers(lines: DataFrame) -> DataFrame:
    """The first line of every file, its lower-cased field names and kind."""
    first = lines.groupBy("file_name").agg(F.min_by(strip_cr(F.col("line")), F.col("line_no")).alias("header"))
    names = F.transform(F.split(F.col("header"), ","), lambda x: F.lower(F.trim(x)))
    return first.select("file_name", "header", names.alias("header_fields"),
                        F.when(F.array_contains(names, "survived"), F.lit("labelled"))
                        .otherwise(F.lit("unlabelled")).alias("kind"))


def split_fields(text: Column) -> Column:
    """Field values of a well-formed line: unquoted, doubled quotes undone, empty as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_AT), 1)

    def unquote(f):
        inner = F.when(f.startswith('"') & f.rlike(QUOTED), F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')) \
            .otherwise(f)
        return F.when(inner == "", F.lit(None).cast("string")).otherwise(inner)
    return F.transform(raw, unquote)


def _field_value(name: str) -> Column:
    """The value of a header field in the parsed ``fields`` array (NULL if absent)."""
    pos = F.array_position(F.col("header_fields"), FIELD_NAMES[name])
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def field(name: str) -> Column:
    """The text of a field, from its own column (set by :func:`classify_lines`)."""
    return F.col(f"f_{name}")


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every line with its file's header, a ``status`` and the parsed fields.

    Give ``headers`` (of ``file_headers``) if the lines are only a part of their files.

    ``status`` is ``blank``, ``header``, ``valid`` or a rejection reason:
    ``open_quote``, ``field_count``, ``bad_number``, ``bad_class``,
    ``bad_label`` or ``bad_sex`` (first that applies).  Duplicates are
    resolved later, by :func:`resolve_duplicates`.
    """
    headers = file_headers(lines) if headers is None else headers
    df = lines.join(headers, "file_name", "inner").withColumn("text", strip_cr(F.col("line")))
    well_formed = F.col("text").rlike(LINE)
    df = df.withColumn("fields", F.when(well_formed, split_fields(F.col("text"))))
    df = df.select("*", *[_field_value(c).alias(f"f_{c}") for c in FIELD_NAMES])
    labelled = F.col("kind") == "labelled"
    ints_ok = F.lit(True)
    for c in INTEGER_FIELDS:
        ints_ok = ints_ok & F.coalesce(field(c).rlike(INTEGER), F.lit(False))
    for c, kind in STORED_INTEGERS.items():
        ints_ok = ints_ok & field(c).try_cast(kind).isNotNull()
    ints_ok = ints_ok & (~labelled | F.coalesce(field("survived").rlike(INTEGER), F.lit(False)))
    decs_ok = F.lit(True)
    for c in DECIMAL_FIELDS:
        decs_ok = decs_ok & (field(c).isNull() | F.coalesce(field(c).rlike(DECIMAL), F.lit(False)))
    status = (F.when(F.col("text") == "", F.lit("blank"))
              .when(F.col("text") == F.col("header"), F.lit("header"))
              .when(~well_formed, F.lit("open_quote"))
              .when(F.size("fields") != F.size("header_fields"), F.lit("field_count"))
              .when(~(ints_ok & decs_ok), F.lit("bad_number"))
              .when(~F.coalesce(field("pclass").try_cast("long").isin(1, 2, 3), F.lit(False)), F.lit("bad_class"))
              .when(labelled & ~F.coalesce(field("survived").try_cast("long").isin(0, 1), F.lit(False)),
                    F.lit("bad_label"))
              .when(~F.coalesce(field("sex").isin(SEXES), F.lit(False)), F.lit("bad_sex"))
              .otherwise(F.lit("valid")))
    return df.withColumn("status", status)


def typed_rows(valid: DataFrame) -> DataFrame:
    """Typed passenger columns of valid lines (plus line_id for tie-breaking)."""
    return valid.select(
        field("passenger_id").try_cast("long").alias("passenger_id"),
        F.when(F.col("kind") == "labelled", field("survived").try_cast("int")).alias("survived"),
        field("pclass").try_cast("int").alias("pclass"), field("name").alias("name"), field("sex").alias("sex"),
        field("age").try_cast("double").alias("age"), field("sibsp").try_cast("int").alias("sibsp"),
        field("parch").try_cast("int").alias("parch"), field("ticket").alias("ticket"),
        field("fare").try_cast("double").alias("fare"), field("cabin").alias("cabin"),
        field("embarked").alias("embarked"), "file_name", "line_no", "line_id")


def resolve_duplicates(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid lines into kept passengers and ``duplicate_id`` rejects.

    A passenger keeps its valid line with the smallest ``line_id``; the
    choice is a keyed aggregate on ``passenger_id`` (partial aggregation).
    """
    valid = typed_rows(classified.where(F.col("status") == "valid"))
    first = valid.groupBy("passenger_id").agg(F.min("line_id").alias("first_line_id"))
    marked = valid.join(first, "passenger_id", "inner")
    kept = marked.where(F.col("line_id") == F.col("first_line_id")).select(*PARSED_COLUMNS, "line_id")
    dups = marked.where(F.col("line_id") != F.col("first_line_id")).select("line_id")
    return kept, dups


def parse_manifest(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(parsed passengers, quarantined lines, classified lines) of raw export lines.

    The classified lines feed three outputs, so they are checkpointed once
    (to the shared checkpoint folder) instead of being re-derived by each.
    """
    classified = classify_lines(lines).checkpoint()
    kept, dups = resolve_duplicates(classified)
    rejected = classified.where(~F.col("status").isin("blank", "header", "valid")).select(
        "line_id", "file_name", "line_no", F.col("status").alias("reason"), "line")
    dup_rows = (classified.where(F.col("status") == "valid").join(dups, "line_id", "left_semi")
                .select("line_id", "file_name", "line_no", F.lit("duplicate_id").alias("reason"), "line"))
    return kept, rejected.unionByName(dup_rows), classified
