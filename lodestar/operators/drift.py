"""How far the values of each field have moved from what came before.

The measure is the greatest distance between two cumulative distributions (Kolmogorov and
Smirnov). Each batch of rows leaves one quantile sketch per field, and sketches of earlier batches are
merged, so rows are read once and old batches never again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# With this size a share read from a sketch is off by about a thousandth.
SKETCH_SIZE = 4000
# Distributions are compared at this many quantiles of either.
QUANTILES = 400


def field_sketches(rows: DataFrame, batch: str, fields: Sequence[str], size: int = SKETCH_SIZE) -> DataFrame:
    """One row per batch and field: ``batch``, ``field``, the number of values ``filled``, and their ``sketch``, null without any."""
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).cast("double").alias("value")) for name in fields]))
    found = rows.select(batch, values.alias("_cell")).select(batch, "_cell.*").groupBy(batch, "field").agg(
        F.count("value").alias("filled"), F.expr(f"kll_sketch_agg_double(value, {size})").alias("sketch")
    )
    return found.withColumn("sketch", F.when(F.col("filled") > 0, F.col("sketch")))


def drift_from_earlier(sketches: DataFrame, batch: str) -> DataFrame:
    """``batch``, ``field``, ``filled`` and ``gap``: the greatest difference to the distribution of all batches with a smaller number.

    ``gap`` is null if there are no values on either side. It is within 0.01 of the exact difference.
    """
    before = Window.partitionBy("field").orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    paired = sketches.withColumn("_known", F.sum("filled").over(before) > 0).withColumn("_earlier", F.expr("kll_merge_agg_double(sketch)").over(before))
    ranks = f"array({', '.join(f'{i / QUANTILES}D' for i in range(QUANTILES + 1))})"
    compared = paired.where("_known AND filled > 0")
    # Each quantile is a step up of one of the distributions; the difference is the running sum of steps.
    steps = [
        F.transform(F.expr(f"kll_sketch_get_quantile_double({sketch}, {ranks})"), lambda at: F.struct(at.alias("at"), F.lit(step).alias("step")))
        for sketch, step in (("sketch", 1), ("_earlier", -1))
    ]
    upwards = Window.partitionBy(batch, "field").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = (
        compared.select(batch, "field", F.explode(F.concat(*steps)).alias("_step")).select(batch, "field", "_step.*")
        .withColumn("apart", F.abs(F.sum("step").over(upwards)))
        .groupBy(batch, "field")
        .agg((F.max("apart") / F.lit(QUANTILES + 1)).alias("gap"))
    )
    return sketches.select(batch, "field", "filled").join(gaps, [batch, "field"], "left")
