"""Reference SQL fragments for the cleaned passenger tables.

Each job that has a reference query builds it from these fragments.  They
are plain SQL over tables registered under their stored names, written so
that an independent engine (DuckDB in the tests) can state the expected
result of a job.
"""

# One row per labelled passenger, NaN ages and fares as NULL.
LABELLED_CLEAN_SQL = r"""
SELECT passenger_id, survived, pclass, name, sex,
       CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
       sibsp, parch, ticket,
       CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare,
       cabin, embarked
FROM (SELECT DISTINCT ON (passenger_id) * FROM passengers_labelled)
"""

# The latest version (greatest received_at) of every unlabelled passenger.
CURRENT_UNLABELLED_SQL = r"""
SELECT passenger_id, pclass, name, sex,
       CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
       sibsp, parch, ticket,
       CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare,
       cabin, embarked, received_at
FROM (SELECT DISTINCT ON (passenger_id) * FROM passengers_unlabelled
      ORDER BY passenger_id, received_at DESC)
"""

# Labelled plus current unlabelled passengers, with their source.
UNION_SQL = f"""
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked,
       'labelled' AS source
FROM ({LABELLED_CLEAN_SQL})
UNION ALL
SELECT passenger_id, CAST(NULL AS INTEGER) AS survived, pclass, name, sex, age, sibsp, parch, ticket,
       fare, cabin, embarked, 'unlabelled' AS source
FROM ({CURRENT_UNLABELLED_SQL})
"""

# Raw title: text between the first ", " and the next full stop, trimmed.
RAW_TITLE_SQL = (r"CASE WHEN regexp_matches(name, ',\s(.+?)\.') "
                 r"THEN regexp_replace(regexp_extract(name, ',\s(.+?)\.', 1), '^\s+|\s+$', '', 'g') END")


def consolidated_title_sql(raw: str) -> str:
    """SQL for the consolidated title of a raw-title expression."""
    return (f"CASE WHEN ({raw}) IN ('Ms', 'Mlle') THEN 'Miss' "
            f"WHEN ({raw}) IN ('Mme') THEN 'Mrs' "
            f"WHEN ({raw}) IN ('Major', 'Lady', 'Sir', 'Don', 'Capt', 'the Countess', 'Jonkheer', "
            f"'Dona', 'Dr', 'Rev', 'Col') THEN 'rare' ELSE ({raw}) END")


TITLE_SQL = consolidated_title_sql(RAW_TITLE_SQL)
