"""Plan helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_once(parsed: DataFrame) -> DataFrame:
    """Keep filters on parsed columns above the parse.

    The optimizer pushes a filter below the projection that computes the columns it
    tests, substituting each column's whole expression into the condition. For
    parsing projections (splitting text, regular expressions, JSON) that means
    parsing every row again inside the filter. Emitting the parsed row through a
    one-element generator stops the push-down, so each row is parsed exactly once;
    filters on the parsed columns still run right after the parse, in the same
    stage.
    """
    return parsed.select(F.inline(F.array(F.struct(*[F.col(c) for c in parsed.columns]))))
