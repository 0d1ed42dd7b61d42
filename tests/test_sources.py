"""Source options: the Kafka subscription and the file-backed topic."""

import datetime as dt

from lodestar.schemas import MESSAGE_SCHEMA
from lodestar.sources.listing_messages import read_listing_stream, subscribe_files


class RecordingReader:
    """Stands in for spark.readStream and records what the source asks for."""

    def __init__(self):
        self.format_name = None
        self.options = {}

    def format(self, name):
        self.format_name = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self

    def select(self, *columns):
        self.columns = list(columns)
        return self


class RecordingSession:
    def __init__(self):
        self.readStream = RecordingReader()


def test_kafka_subscription_options():
    session = RecordingSession()
    read_listing_stream(session, "listings.incoming", bootstrap_servers="broker:9092", max_offsets_per_trigger=1000)
    reader = session.readStream
    assert reader.format_name == "kafka"
    assert reader.options["kafka.bootstrap.servers"] == "broker:9092"
    assert reader.options["subscribe"] == "listings.incoming"
    assert reader.options["startingOffsets"] == "earliest"
    assert reader.options["maxOffsetsPerTrigger"] == "1000"
    assert reader.columns == MESSAGE_SCHEMA.fieldNames()


def test_file_topic_reads_one_topic_from_a_single_file(spark, tmp_path):
    rows = [
        (b"k", b"{}", "listings.incoming", 0, 1, dt.datetime(2026, 3, 2), 0),
        (b"k", b"{}", "listings.replay", 0, 1, dt.datetime(2026, 3, 2), 1),
    ]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "folder"))
    single = next((tmp_path / "folder").glob("*.parquet"))
    stream = subscribe_files(spark, str(single), "listings.incoming")
    query = stream.writeStream.format("memory").queryName("topic_probe").trigger(availableNow=True).start()
    query.awaitTermination()
    got = spark.sql("SELECT topic, offset FROM topic_probe").collect()
    assert [(r.topic, r.offset) for r in got] == [("listings.incoming", 1)]
