"""How the outlier report changes as one export after another is merged in.

The distance statistics after each export follow from running sums of what the export
changed, so no export's full table is built again. Only projects that can be an
outlier after some export at all are then followed, and only through the exports that bring
them a new distance or move the report's bounds across the one they have.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestar.functions.stats import beyond_threshold, zscore
from lodestar.workspace import materialize


def stats_after_each(snapshots: DataFrame) -> DataFrame:
    """``export_id`` with mean and sample stddev of all projects' latest distances after it.

    ``snapshots`` has one row per export_id and projectid, with the distance it brings.
    """
    # Sums are taken about a typical distance: squares of raw distances would lose digits.
    typical = snapshots.agg(F.avg("distance")).scalar()
    centred = snapshots.select("export_id", "projectid", (F.col("distance") - typical).alias("d"))
    before = F.lag("d").over(Window.partitionBy("projectid").orderBy("export_id"))
    per_export = (
        centred.withColumn("before", before)
        .groupBy("export_id")
        .agg(
            F.count_if(F.col("before").isNull()).alias("n"),
            F.sum(F.col("d") - F.coalesce("before", F.lit(0.0))).alias("s"),
            F.sum(F.col("d") * F.col("d") - F.coalesce(F.col("before") * F.col("before"), F.lit(0.0))).alias("q"),
        )
    )
    # One row per export is left, so this window is short.
    so_far = Window.orderBy("export_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = per_export.select("export_id", *[F.sum(c).over(so_far).alias(c) for c in "nsq"])
    spread = F.col("q") - F.col("s") * F.col("s") / F.col("n")
    # What rounding leaves of equal distances counts as no spread.
    spread = F.when(spread > F.col("q") * 1e-12, spread).otherwise(0.0)
    return sums.select(
        "export_id",
        (F.col("s") / F.col("n") + typical).alias("mean"),
        F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") - 1))).alias("stddev"),
    )


def report_changes(snapshots: DataFrame, threshold: float = 2.0) -> DataFrame:
    """``export_id``, ``projectid``, ``change`` ('entered' or 'left') and the ``zscore`` after that export."""
    stats = materialize(stats_after_each(snapshots), "export-stats")
    reach = F.col("stddev") * threshold
    least_high = stats.agg(F.min(F.col("mean") + reach)).scalar()
    greatest_low = stats.agg(F.max(F.col("mean") - reach)).scalar()
    # With a little slack, as the exact test follows below.
    slack = F.abs("distance") * 1e-9
    followed = (
        snapshots.where((F.col("distance") + slack >= least_high) | (F.col("distance") - slack <= greatest_low))
        .select("projectid")
        .distinct()
    )
    earlier = Window.orderBy("export_id")  # one row per export
    moves = stats.select("*", F.lag("mean").over(earlier).alias("mean_before"), F.lag("stddev").over(earlier).alias("stddev_before"))
    exports = moves.agg(F.collect_list(F.struct("export_id", "mean", "stddev", "mean_before", "stddev_before"))).scalar()
    path = Window.partitionBy("projectid").orderBy("export_id")

    def reported(mean: Column, stddev: Column) -> Column:
        return F.coalesce(beyond_threshold(zscore(F.col("distance"), mean, stddev), threshold), F.lit(False))

    def may_change(export: Column) -> Column:
        """At a new distance, or where the bounds cross the distance while it stays."""
        crossed = reported(export["mean"], export["stddev"]) != reported(export["mean_before"], export["stddev_before"])
        stays = (export["export_id"] > F.col("since")) & (F.col("until").isNull() | (export["export_id"] < F.col("until")))
        return (export["export_id"] == F.col("since")) | (stays & crossed)

    return (
        snapshots.select("projectid", "export_id", "distance")
        .join(followed, "projectid")
        .select("projectid", "distance", F.col("export_id").alias("since"), F.lead("export_id").over(path).alias("until"))
        .withColumn("exports", exports)
        .select("projectid", "distance", F.inline(F.filter("exports", may_change)))
        .withColumn("zscore", zscore(F.col("distance"), F.col("mean"), F.col("stddev")))
        .withColumn("reported", reported(F.col("mean"), F.col("stddev")))
        .withColumn("before", F.lag("reported", 1, False).over(path))
        .where(F.col("reported") != F.col("before"))
        .select("export_id", "projectid", F.when(F.col("reported"), "entered").otherwise("left").alias("change"), "zscore")
    )
