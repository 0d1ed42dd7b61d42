"""SQL functions for distance scoring, registered in a session under their source names.

``calculateSquareDistance(features, cluster)`` is the squared Euclidean distance
from a feature array to centre number ``cluster`` of a fixed set of centres, and
``calculateZScore(x, mean, stddev)`` is (x - mean) / stddev, NULL when stddev is 0
or NULL. Both are SQL functions whose bodies are built-in expressions, so queries
that call them keep whole-stage code generation.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def _double(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def _centre_array(centres: Sequence[Sequence[float]]) -> str:
    rows = ", ".join("array(" + ", ".join(_double(x) for x in c) + ")" for c in centres)
    return f"array({rows})"


def register_distance_functions(spark: SparkSession, centres: Sequence[Sequence[float]]) -> None:
    """Register calculateSquareDistance and calculateZScore as session functions."""
    if not centres:
        raise ValueError("at least one centre is needed")
    size = len(centres[0])
    centre = f"element_at({_centre_array(centres)}, cluster + 1)"
    terms = " + ".join(f"(features[{i}] - {centre}[{i}]) * (features[{i}] - {centre}[{i}])" for i in range(size))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION calculateSquareDistance(features ARRAY<DOUBLE>, cluster INT) "
        f"RETURNS DOUBLE RETURN {terms}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION calculateZScore(x DOUBLE, mean DOUBLE, stddev DOUBLE) "
        "RETURNS DOUBLE RETURN CASE WHEN stddev <> 0 THEN (x - mean) / stddev END"
    )
