"""Streaming job: fit the price model once, then price listing messages as they arrive.

Steps: read the sale history, normalise and validate it (rejected rows go to a
quarantine folder), fit the random forest and save it; subscribe to the listings
topic (Kafka, or a folder of record files standing in for it); decode each
record once, drop redelivered copies, price the records that decode and append
them to the predictions folder; append the records that fail, with their raw
value and failing field, to the quarantine folder. The checkpoint and per-batch
output folders make a restart resume without losing or repeating records.

Run with spark-submit (add the Kafka connector package for a broker)::

    spark-submit --py-files lodestar.zip lodestar/jobs/price_stream.py \\
        --history /data/house_history.parquet --bootstrap-servers broker:9092 \\
        --topic listings.incoming --output /data/listing_prices --trigger "1 minute"
"""

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lodestar.operators.houses import normalize_houses, rejected_houses, usable_houses
from lodestar.operators.listings import DECODED_COLUMNS
from lodestar.operators.pricing import fit_price_model, save_model
from lodestar.schemas import LISTINGS_TOPIC, MESSAGE_KEY
from lodestar.sinks.reports import write_quarantine
from lodestar.sources.house_history import read_history_csv, read_house_table
from lodestar.sources.listing_messages import subscribe
from lodestar.streaming import listing_streams as S


def run(
    spark: SparkSession,
    history_path: str,
    output: str,
    topic: str = LISTINGS_TOPIC,
    bootstrap_servers: str | None = None,
    records_path: str | None = None,
    trigger: str | None = None,
    starting_offsets: str = "latest",
    max_per_trigger: int | None = None,
):
    """Start the scoring stream (priced listings and quarantine); returns its StreamingQuery."""
    if history_path.rstrip("/").endswith(".csv"):
        # The CSV form has no sale numbers; rows are numbered as they are read.
        history = read_history_csv(spark, history_path).withColumn("sale_id", F.monotonically_increasing_id())
    else:
        history = read_house_table(spark, history_path)
    normalized = normalize_houses(history)
    write_quarantine(rejected_houses(normalized), f"{output}/rejected_sales")
    model = fit_price_model(usable_houses(normalized))
    save_model(model, f"{output}/model")

    records = subscribe(spark, topic, bootstrap_servers, records_path, starting_offsets, max_per_trigger, f"{output}/start")
    decoded = S.decoded_stream(records, with_payload=True)
    columns = [*MESSAGE_KEY, *DECODED_COLUMNS, "feed"]
    return S.price_and_quarantine(
        decoded,
        model,
        f"{output}/predictions",
        f"{output}/quarantine",
        f"{output}/checkpoint",
        columns,
        available_now=trigger is None,
        processing_time=trigger,
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--history", required=True, help="sale history table (Parquet), or headered CSV (.csv)")
    parser.add_argument("--output", required=True, help="folder for model, predictions, quarantine, checkpoints")
    parser.add_argument("--topic", default=LISTINGS_TOPIC)
    parser.add_argument("--bootstrap-servers", help="Kafka brokers; without them --records is read")
    parser.add_argument("--records", help="folder of Parquet record files standing in for the topic")
    parser.add_argument("--trigger", help='processing-time trigger such as "1 minute"; default: process what is there and stop')
    parser.add_argument("--starting-offsets", default="latest", help="earliest, latest, a time in ISO form or Kafka's JSON of offsets, for a first start")
    parser.add_argument("--max-per-trigger", type=int, help="records (Kafka) or files that one micro-batch takes at most")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("listing-prices").getOrCreate()
    query = run(
        spark, args.history, args.output, args.topic, args.bootstrap_servers, args.records, args.trigger,
        args.starting_offsets, args.max_per_trigger,
    )
    query.awaitTermination()
    print(spark.read.parquet(f"{args.output}/predictions").agg(F.count(F.lit(1))).first()[0], "listings priced")


if __name__ == "__main__":
    main()
