"""Listing messages from a topic: a Kafka subscription, or a folder of record files.

Records have the columns a Kafka source delivers (key, value, topic, partition,
offset, timestamp, timestampType). Where no broker is reachable, a folder of
Parquet files with those columns stands in for the topic: the file stream source
records the files it has consumed in the query checkpoint, as the Kafka source
records offsets.
"""

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.schemas import MESSAGE_SCHEMA
from lodestar.workspace import local_file_parts

RECORD_COLUMNS = MESSAGE_SCHEMA.fieldNames()


def read_listing_table(spark: SparkSession, path: str) -> DataFrame:
    """Message records stored as a Parquet table (batch)."""
    return spark.read.parquet(path)


def subscribe_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one Kafka topic; needs the Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def subscribe_files(
    spark: SparkSession,
    path: str,
    topic: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the records of one topic from Parquet record files.

    ``path`` is a folder of record files, or a single local file. Every record
    present counts, from the first one on; new files are picked up as they appear.
    The topic filter reaches the Parquet scan.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    parts = local_file_parts(path)
    if parts is not None:
        folder, name = parts
        reader = reader.option("pathGlobFilter", name)
        path = folder
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).where(F.col("topic") == F.lit(topic)).select(*RECORD_COLUMNS)


def read_listing_stream(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    **options,
) -> DataFrame:
    """Subscribe to a topic on a Kafka broker, or on record files when no broker is given."""
    if bootstrap_servers:
        return subscribe_kafka(spark, bootstrap_servers, topic, **options)
    if not path:
        raise ValueError("give bootstrap_servers for Kafka or path for record files")
    return subscribe_files(spark, path, topic, **options)


def start_time(start: str) -> dt.datetime | None:
    """The moment that ``start`` names in ISO form, UTC unless it says otherwise; None for other starts."""
    try:
        moment = dt.datetime.fromisoformat(start)
    except ValueError:
        return None
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


def first_offsets(records: DataFrame, topic: str, start: str) -> DataFrame:
    """``partition`` and its ``first`` offset to deliver, for a start at a time, "latest" or at given offsets.

    A time stands for the smallest offset whose record is from that moment or later. Where
    there is none, as for "latest", delivery starts after the last record there is. Given
    offsets are Kafka's JSON, ``{"topic": {"0": 23}}``.
    """
    of_topic = records.where(F.col("topic") == F.lit(topic))
    moment = start_time(start)
    if moment is None and start != "latest":
        given = [(int(partition), offset) for partition, offset in json.loads(start)[topic].items()]
        return records.sparkSession.createDataFrame(given, "partition int, first bigint")
    reached = F.col("timestamp") >= F.lit(moment) if moment else F.lit(False)
    return of_topic.groupBy("partition").agg(
        F.coalesce(F.min(F.when(reached, F.col("offset"))), F.max("offset") + 1).alias("first")
    )


def _kept_offsets(spark: SparkSession, path: str, topic: str, start: str, kept_at: str) -> dict[int, int]:
    """First offsets by partition, decided when a job first starts and read again whenever it restarts."""
    try:
        known = spark.read.parquet(kept_at)
    except AnalysisException:
        # The job starts for the first time: the table does not exist.
        first_offsets(read_listing_table(spark, path), topic, start).write.parquet(kept_at)
        known = spark.read.parquet(kept_at)
    return {r["partition"]: r["first"] for r in known.collect()}


def subscribe(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str | None,
    path: str | None,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
    kept_at: str | None = None,
) -> DataFrame:
    """Subscribe as a job's options say: ``max_per_trigger`` bounds a micro-batch.

    It counts records for Kafka and files for a folder of record files. ``starting_offsets``
    is "earliest", "latest", a time in ISO form or Kafka's JSON of offsets. Kafka's checkpoint
    remembers where a job started; for record files, the table ``kept_at`` does.
    """
    moment = start_time(starting_offsets)
    if bootstrap_servers:
        start = {"starting_offsets": starting_offsets}
        if moment:
            after_last = {"startingOffsetsByTimestampStrategy": "latest"}
            start = {"options": {"startingTimestamp": str(int(moment.timestamp() * 1000)), **after_last}}
        return read_listing_stream(spark, topic, bootstrap_servers, max_offsets_per_trigger=max_per_trigger, **start)
    records = read_listing_stream(spark, topic, path=path, max_files_per_trigger=max_per_trigger)
    if starting_offsets == "earliest":
        return records
    if not kept_at:
        raise ValueError("record files can only be read from their start without a place to keep the offsets")
    first = _kept_offsets(spark, path, topic, starting_offsets, kept_at)
    # One entry per partition of the topic; partitions that appear later count from their start.
    before = F.lit(False)
    for partition, offset in first.items():
        before = before | ((F.col("partition") == partition) & (F.col("offset") < offset))
    return records.where(~before)
