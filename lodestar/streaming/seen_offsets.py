"""Hand each record of a topic on once, remembering which ones came in one bit each.

Redelivered copies can come months after the record, so what has been seen is never
forgotten. It is kept as a table of bitmaps, one for each run of 32,768 offsets of a topic
partition, instead of a key per record in the state of a streaming query: a million
records take about 125 kilobytes before compression.

Each micro-batch adds the bits of its own records in a folder of its own, and every so many
batches the folders are united into one, so what a batch reads doesn't grow with the number of
batches. A batch that is run again after a failure reads what was there before its first try
and replaces what it wrote, so it hands on the same records.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.schemas import MESSAGE_KEY

UNITE_EVERY = 50

_BLOCK = ["topic", "partition", "block"]
_BITMAPS = "topic STRING, partition INT, block BIGINT, bits BINARY"


def offset_bitmaps(records: DataFrame) -> DataFrame:
    """``topic``, ``partition``, ``block`` and the ``bits`` of the offsets that occur there."""
    placed = records.select("topic", "partition", F.bitmap_bucket_number("offset").alias("block"), F.bitmap_bit_position("offset").alias("place"))
    return placed.groupBy(*_BLOCK).agg(F.bitmap_construct_agg("place").alias("bits"))


def unite_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """One bitmap per block, with the bits of all of its bitmaps."""
    return bitmaps.groupBy(*_BLOCK).agg(F.bitmap_or_agg("bits").alias("bits"))


def unseen_records(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The records whose bit is not set."""
    seen = unite_bitmaps(bitmaps).select(F.struct(*_BLOCK).alias("_at"), F.col("bits").alias("_bits"))
    at = F.struct("topic", "partition", F.bitmap_bucket_number("offset").alias("block"))
    place = F.bitmap_bit_position("offset")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.getbit(byte, (place % 8).cast("int")) == 1
    placed = records.withColumn("_at", at).join(seen, "_at", "left")
    return placed.where(F.col("_bits").isNull() | ~known).select(*records.columns)


class NewRecordsOnly:
    """A writer of micro-batches that passes on the records that no earlier batch had, without copies.

    ``write`` takes the batch's new records and its number. ``folder`` belongs to the query's checkpoint:
    batches must be numbered without gaps from 0.
    """

    def __init__(self, write: Callable[[DataFrame, int], None], folder: str, unite_every: int = UNITE_EVERY):
        self.write = write
        self.folder = folder
        self.unite_every = unite_every

    def _read(self, spark: SparkSession, united: int, until: int) -> DataFrame:
        """The bitmaps of all batches before ``until``, of which those before ``united`` lie in one folder."""
        folders = [f"{self.folder}/until-{united}"] * (united > 0) + [f"{self.folder}/batch-{i}" for i in range(united, until)]
        return spark.read.schema(_BITMAPS).parquet(*folders) if folders else spark.createDataFrame([], _BITMAPS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        united = batch_id - batch_id % self.unite_every
        if batch_id and batch_id == united:
            earlier = self._read(spark, united - self.unite_every, united)
            unite_bitmaps(earlier).write.mode("overwrite").parquet(f"{self.folder}/until-{united}")
        new = unseen_records(batch.dropDuplicates(MESSAGE_KEY), self._read(spark, united, batch_id)).persist()
        try:
            self.write(new, batch_id)
            offset_bitmaps(new).write.mode("overwrite").parquet(f"{self.folder}/batch-{batch_id}")
        finally:
            new.unpersist()
