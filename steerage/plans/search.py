"""Search-space jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steerage.operators.space import validate_space
from steerage.sources.passengers import read_table


def search_space_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each search-space row with its first problem (NULL when valid)."""
    return validate_space(read_table(spark, base_dir, "search_space"))


SEARCH_SPACE_VALIDATION_SQL = """
SELECT space_param, kind,
  CASE WHEN kind IS NULL OR kind NOT IN ('loguniform', 'uniform', 'quniform', 'randint', 'choice') THEN 'bad_kind'
       WHEN kind = 'choice' AND (options IS NULL OR len(options) = 0) THEN 'no_options'
       WHEN kind <> 'choice' AND (low IS NULL OR high IS NULL OR low >= high OR (kind = 'loguniform' AND low <= 0))
         THEN 'bad_bounds'
       WHEN kind IN ('quniform', 'randint') AND (step IS NULL OR step <= 0) THEN 'bad_step'
       WHEN space_param <> concat_ws('.', space_name, param) THEN 'bad_key'
  END AS problem
FROM search_space
"""
