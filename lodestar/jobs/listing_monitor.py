"""Streaming job: running tallies of the listings topic per feed and per hour.

Two checkpointed queries over the same subscription: records
received, decoded and rejected per sending feed, and records and decoded records
per whole UTC hour of their timestamp (late records
count in their own hour). Each micro-batch writes the counts of its new records into a
folder of its own; the current tallies are the sums over all of them.

Run with spark-submit::

    spark-submit --py-files lodestar.zip lodestar/jobs/listing_monitor.py \\
        --bootstrap-servers broker:9092 --topic listings.incoming \\
        --output /data/listing_monitor --trigger "5 minutes"
"""

import argparse

from pyspark.sql import SparkSession

from lodestar.schemas import LISTINGS_TOPIC
from lodestar.sources.listing_messages import subscribe
from lodestar.streaming import listing_streams as S
from lodestar.streaming.runner import to_batch_folders, totals, write_new_records


def run(
    spark: SparkSession,
    output: str,
    topic: str = LISTINGS_TOPIC,
    bootstrap_servers: str | None = None,
    records_path: str | None = None,
    trigger: str | None = None,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
):
    """Start the per-feed and per-hour tallies; returns both StreamingQuery handles."""

    def decoded():
        start = f"{output}/start"
        records = subscribe(spark, topic, bootstrap_servers, records_path, starting_offsets, max_per_trigger, start)
        return S.decoded_stream(records)

    def start(name, count):
        write = to_batch_folders(f"{output}/{name}s", count)
        return write_new_records(
            decoded(), write, f"{output}/checkpoints/{name}s", available_now=trigger is None, processing_time=trigger, name=f"{name}_tallies"
        )

    return start("feed", S.counts_by_feed), start("hour", S.hourly_counts)


def current_tallies(spark: SparkSession, output: str):
    """The current per-feed and per-hour tallies."""
    feeds = totals(spark, f"{output}/feeds", "feed", ["records", "valid", "rejected"])
    hours = totals(spark, f"{output}/hours", "window_start", ["records", "valid"])
    return feeds, hours


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--output", required=True, help="folder for counts and checkpoints")
    parser.add_argument("--topic", default=LISTINGS_TOPIC)
    parser.add_argument("--bootstrap-servers", help="Kafka brokers; without them --records is read")
    parser.add_argument("--records", help="folder of Parquet record files standing in for the topic")
    parser.add_argument("--trigger", help='processing-time trigger such as "5 minutes"; default: process what is there and stop')
    parser.add_argument("--starting-offsets", default="earliest", help="earliest, latest, a time in ISO form or Kafka's JSON of offsets, for a first start")
    parser.add_argument("--max-per-trigger", type=int, help="records (Kafka) or files that one micro-batch takes at most")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("listing-monitor").getOrCreate()
    for query in run(
        spark, args.output, args.topic, args.bootstrap_servers, args.records, args.trigger,
        args.starting_offsets, args.max_per_trigger,
    ):
        query.awaitTermination()
    feeds, _ = current_tallies(spark, args.output)
    feeds.orderBy("records", ascending=False).show(20, truncate=False)


if __name__ == "__main__":
    main()
