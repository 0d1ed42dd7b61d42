"""Which offsets of a topic partition have arrived, as unbroken ranges.

A range begins at a record whose predecessor is missing and ends at one whose successor is.
Finding these needs only each record's neighbours, so offsets are cut into blocks that are scanned
independently, and the ends of whole blocks pass from a small table with one row per block. No task
sees a whole partition, however many records or gaps it has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_OFFSETS = 1 << 20

_PARTITION = ["topic", "partition"]


def _with_outer(rows: DataFrame, per_block: Column, window, name: str) -> DataFrame:
    """Add to each row what ``window`` finds in ``per_block`` over the other blocks of its partition."""
    blocks = rows.groupBy(*_PARTITION, "_block").agg(per_block.alias("_own"))
    outer = blocks.select(*_PARTITION, "_block", window(F.col("_own")).alias(name))
    return rows.join(outer, [*_PARTITION, "_block"])


def received_ranges(records: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """One row per unbroken range of received offsets: ``topic``, ``partition``, ``first_offset``, ``last_offset``, ``first_at``, ``last_at``
    and ``missing_before``.

    ``first_at`` and ``last_at`` are the timestamps of the records at both ends. ``missing_before`` is the number of offsets
    missing since the range before, null for a partition's first range. Copies of a record count once, and each range is as long
    as possible, so the order and portions in which records arrived don't matter.
    """
    across = Window.partitionBy(*_PARTITION).orderBy("_block")
    before, after = across.rowsBetween(Window.unboundedPreceding, -1), across.rowsBetween(1, Window.unboundedFollowing)
    inside = Window.partitionBy(*_PARTITION, "_block").orderBy("offset")
    rows = (
        records.select(*_PARTITION, "offset", "timestamp", F.floor(F.col("offset") / F.lit(block)).alias("_block"))
        .repartition(*_PARTITION, "_block")
        .groupBy(*_PARTITION, "_block", "offset")
        .agg(F.min("timestamp").alias("timestamp"))
    )
    rows = _with_outer(rows, F.max("offset"), lambda last: F.max(last).over(before), "_before")
    rows = _with_outer(rows, F.min("offset"), lambda first: F.min(first).over(after), "_after")
    rows = rows.select(
        "*",
        F.coalesce(F.lag("offset").over(inside), "_before").alias("_previous"),
        F.coalesce(F.lead("offset").over(inside), "_after").alias("_next"),
    )
    begins = F.col("_previous").isNull() | (F.col("_previous") < F.col("offset") - 1)
    ends = F.col("_next").isNull() | (F.col("_next") > F.col("offset") + 1)
    # Only the two ends of each range go on.
    edges = rows.select(*_PARTITION, "_block", "offset", "timestamp", "_previous", begins.alias("_begins"), ends.alias("_ends")).where("_begins OR _ends")
    end = F.when(F.col("_ends"), F.struct("offset", "timestamp"))
    edges = _with_outer(edges, F.min(end), lambda first: F.min(first).over(after), "_later")
    last = F.coalesce(F.min(end).over(inside.rowsBetween(Window.currentRow, Window.unboundedFollowing)), "_later")
    return edges.withColumn("_last", last).where("_begins").select(
        *_PARTITION,
        F.col("offset").alias("first_offset"),
        F.col("_last.offset").alias("last_offset"),
        F.col("timestamp").alias("first_at"),
        F.col("_last.timestamp").alias("last_at"),
        (F.col("offset") - F.col("_previous") - 1).alias("missing_before"),
    )
