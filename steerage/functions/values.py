"""Missing-value and indicator expressions.

The package rule: a missing value is NULL.  Floating NaN is turned into NULL
when a table is read, so later steps never have to test for both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(col: Column, floating: bool = True) -> Column:
    """True for NULL and, for floating columns, NaN."""
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()


def indicator(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (a NULL predicate gives 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def sum_columns(*cols: Column, constant: int = 0) -> Column:
    """Add columns and a constant, e.g. family size = sibsp + parch + 1."""
    total = F.lit(constant)
    for col in cols:
        total = total + col
    return total


def per_member_share(amount: Column, members: Column) -> Column:
    """A shared amount divided by the number of members; NULL on zero members."""
    return F.try_divide(amount, members)
