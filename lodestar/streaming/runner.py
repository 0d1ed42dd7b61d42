"""Running streaming queries to completion, and adding up what their micro-batches count."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.streaming.seen_offsets import NewRecordsOnly

BATCH_COL = "batch_id"


def await_query(query: StreamingQuery) -> None:
    """Wait for a query (for example one with an available-now trigger) and surface failures."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def append_to_files(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    file_format: str = "parquet",
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a folder with the exactly-once file sink.

    The sink's log and the checkpoint together make a restart resume without loss
    or duplicates. With ``available_now`` the query processes what is there and stops.
    """
    writer = stream.writeStream.format(file_format).outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(target)


def start_sink(
    stream: DataFrame,
    sink_format: str = "console",
    checkpoint: str | None = None,
    target: str | None = None,
    output_mode: str = "append",
    processing_time: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Start a stream into any sink (console, parquet, json, kafka, ...) with its options.

    File and Kafka sinks need a checkpoint for exactly-once delivery; the console
    sink is for watching a stream by hand.
    """
    writer = stream.writeStream.format(sink_format).outputMode(output_mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    for k, v in options.items():
        writer = writer.option(k, v)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(target) if target else writer.start()


def write_batches(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Call ``write`` with each micro-batch and its number."""
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def write_new_records(records: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, **options) -> StreamingQuery:
    """Call ``write`` with the records of each micro-batch that never came before, however late copies are.

    ``options`` are those of ``write_batches``.
    """
    return write_batches(records, NewRecordsOnly(write, f"{checkpoint}/seen-offsets"), checkpoint, **options)


def to_batch_folders(target: str, change: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    """A writer of micro-batches into folders ``batch_id=N`` of ``target``, changed by ``change`` before.

    The folder is replaced if the batch is run again after a failure, so the output is
    exactly-once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        change(batch).write.mode("overwrite").parquet(f"{target}/{BATCH_COL}={batch_id}")

    return write


def read_batches(spark: SparkSession, target: str) -> DataFrame:
    """All rows that ``to_batch_folders`` has written."""
    return spark.read.parquet(target).drop(BATCH_COL)


def totals(spark: SparkSession, target: str, key: str, sums: Sequence[str]) -> DataFrame:
    """The sums over all micro-batches of what each one counted for a key."""
    return read_batches(spark, target).groupBy(key).agg(*[F.sum(c).alias(c) for c in sums])
