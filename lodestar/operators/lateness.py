"""Late records: records whose timestamp lags behind earlier records of their partition.

"Earlier" is by offset within (topic, partition). The greatest timestamp among
records with a smaller offset is a running maximum along the offset order. A
topic partition can hold a large share of all records, so the running maximum is
not computed over whole partitions in one task: offsets are cut into blocks, each
block is scanned by its own window, and the maximum of all earlier blocks comes
from a small per-block table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_OFFSETS = 1 << 20


def earlier_max_timestamp(
    records: DataFrame,
    group_cols: list[str],
    order_col: str = "offset",
    time_col: str = "timestamp",
    block: int = BLOCK_OFFSETS,
) -> DataFrame:
    """Distinct rows with ``earlier_max``: the greatest time among rows of the group with a smaller order value.

    Input rows may repeat (identical copies); the output has each distinct row
    once. ``earlier_max`` is NULL when no earlier row exists.

    One shuffle, by (group, block), feeds both the removal of copies and the
    window over each block; block maxima come from a partial aggregate of the raw
    rows (copies do not change a maximum), and the running maximum of earlier
    blocks is a window over that small per-block table.
    """
    columns = [*group_cols, order_col, time_col]
    blocked = records.select(*columns).withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
    per_block = blocked.groupBy(*group_cols, "_block").agg(F.max(time_col).alias("_block_max"))
    before = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(*group_cols, "_block", F.max("_block_max").over(before).alias("_before"))
    rows = blocked.repartition(*[F.col(c) for c in group_cols], F.col("_block")).distinct()
    inside = Window.partitionBy(*group_cols, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_inside", F.max(time_col).over(inside))
    joined = scanned.join(prefix, on=[*group_cols, "_block"], how="inner")
    return joined.withColumn("earlier_max", F.greatest("_inside", "_before")).drop("_block", "_inside", "_before")


def late_records(records: DataFrame, lag_seconds: int = 3600, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Records more than ``lag_seconds`` older than the newest earlier record of their partition.

    Input: records with topic, partition, offset and timestamp (copies allowed). Output:
    topic, partition, offset, timestamp and delay_seconds, the whole seconds
    (rounded down) between that newest earlier timestamp and the record's own.
    """
    scanned = earlier_max_timestamp(records, ["topic", "partition"], "offset", "timestamp", block)
    delay = F.unix_micros(F.col("earlier_max")) - F.unix_micros(F.col("timestamp"))
    late = scanned.where(delay > F.lit(lag_seconds * 1_000_000))
    return late.select(
        "topic", "partition", "offset", "timestamp", F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")
    )
