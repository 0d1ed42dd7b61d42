"""Scoring expressions over distances and their global statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zscore(x: Column, mean: Column, stddev: Column) -> Column:
    """(x - mean) / stddev; NULL when stddev is NULL or 0, never NaN or infinite."""
    return F.when(stddev != F.lit(0.0), (x - mean) / stddev)


def beyond_threshold(z: Column, threshold: float) -> Column:
    """True when z is not NULL and |z| is strictly above the threshold (both sides).

    z is never NaN (see ``zscore``), and a NULL z makes the comparison NULL, which a
    filter drops.
    """
    return F.coalesce(F.abs(z) > F.lit(float(threshold)), F.lit(False))
