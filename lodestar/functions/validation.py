"""Completeness checks over a list of columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_present(columns: Sequence[str]) -> Column:
    """True when every one of the columns is non-NULL."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def first_null_field(columns: Sequence[str]) -> Column:
    """Name of the first NULL column in the given order, or NULL when there is none."""
    expr = None
    for c in columns:
        expr = F.when(F.col(c).isNull(), F.lit(c)) if expr is None else expr.when(F.col(c).isNull(), F.lit(c))
    return expr
