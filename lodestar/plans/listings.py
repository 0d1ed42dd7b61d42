"""Listing-message queries: decoding, validation, versions, lateness and streaming jobs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators import listings as L
from lodestar.operators import outliers as O
from lodestar.operators.houses import house_features, normalize_houses, usable_houses
from lodestar.operators.lateness import late_records
from lodestar.operators.nearby import add_nearby_prices
from lodestar.operators.offset_ranges import received_ranges
from lodestar.operators.price_reasons import explain_prices
from lodestar.operators.pricing import fit_price_model, predict_prices
from lodestar.schemas import HOUSE_FEATURES, LISTINGS_TOPIC, MESSAGE_KEY
from lodestar.sinks.reports import write_quarantine
from lodestar.sources.house_history import read_house_table, write_history_csv
from lodestar.sources.listing_messages import read_listing_stream, read_listing_table
from lodestar.streaming import listing_streams as S
from lodestar.streaming.runner import append_to_files, await_query, read_batches, to_batch_folders, totals, write_new_records
from lodestar.workspace import materialize, new_work_folder, table_path

THRESHOLD = 2.0
DECODED_OUTPUT = [*MESSAGE_KEY, *L.DECODED_COLUMNS]


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listing_table(spark, table_path(tables_dir, "listing_messages"))


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listing_stream(spark, LISTINGS_TOPIC, path=table_path(tables_dir, "listing_messages"))


def _fit_model(spark: SparkSession, tables_dir: str):
    """Fit the price model once on the validated sale history (rejected rows left out)."""
    history = read_house_table(spark, table_path(tables_dir, "house_history"))
    return fit_price_model(usable_houses(normalize_houses(history)))


# Batch queries over the message table.


def message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload text of every record, metadata dropped."""
    return L.message_text(_messages(spark, tables_dir))


def dedupe_listing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (topic, partition, offset), with all seven record columns."""
    return L.dedupe_records(_messages(spark, tables_dir))


def decode_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed house records of the distinct records whose payload decodes."""
    return L.decode_listings(_messages(spark, tables_dir))


def check_listing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records that fail to decode, with the first failing field.

    The failing records are written with their raw value to a quarantine table
    under the shared folder; the report is read back from it.
    """
    target = new_work_folder(spark, "listing-quarantine")
    write_quarantine(listing_quarantine(spark, tables_dir), target)
    return spark.read.parquet(target).select(*MESSAGE_KEY, "field")


def decode_listings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every distinct record, failing the job on the first record that does not decode."""
    decoded = L.dedupe_records(L.decode_fields(_messages(spark, tables_dir)).select(*DECODED_OUTPUT, "field"))
    return L.require_decodable(decoded).select(*DECODED_OUTPUT)


def listing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table: distinct undecodable records with feed, time, raw value and failing field.

    The same rows the streaming job sets aside, so they can be inspected, fixed at
    the source and replayed.
    """
    decoded = L.decode_fields(_messages(spark, tables_dir)).withColumn("feed", L.feed_name())
    failed = decoded.where(F.col("field").isNotNull())
    return L.dedupe_records(failed.select(*MESSAGE_KEY, "timestamp", "feed", "value", "field"))


def listing_errors_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct failing records per first failing field."""
    failed = check_listing_messages(spark, tables_dir)
    return failed.groupBy("field").agg(F.count(F.lit(1)).alias("failures"))


def latest_listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest decodable record of each listingId and the number of its distinct records."""
    return L.latest_versions(L.decode_fields(_messages(spark, tables_dir)))


def late_listing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than an hour older than the newest earlier record of their partition."""
    return late_records(_messages(spark, tables_dir).select(*MESSAGE_KEY, "timestamp"))


def approx_distinct_listings_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listingIds per feed on the listings topic.

    An HLL sketch per feed (2^14 buckets) keeps the relative error near 1%, is
    exact in practice for small counts, and merges across partitions (and across
    runs, if the sketches are kept) without a shuffle of the ids.
    """
    messages = _messages(spark, tables_dir).where(F.col("topic") == F.lit(LISTINGS_TOPIC))
    return L.distinct_estimates(L.listing_id_sketches(L.decode_fields(messages)))


def score_listings_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct decodable record of the table, priced by the model fitted on the history."""
    model = _fit_model(spark, tables_dir)
    return predict_prices(L.decode_listings(_messages(spark, tables_dir)), model).select(*DECODED_OUTPUT, "prediction")


def explain_listing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight rows per listing record: how much each feature adds to the price that the model gives it, or takes away."""
    model = _fit_model(spark, tables_dir)
    return explain_prices(L.decode_listings(_messages(spark, tables_dir)), model, MESSAGE_KEY)


def nearby_sale_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded listing record with the number and mean price of the sales within five kilometres."""
    history = read_house_table(spark, table_path(tables_dir, "house_history"))
    sales = usable_houses(normalize_houses(history)).dropDuplicates(["sale_id"]).select("latitude", "longitude", F.col("price").alias("label"))
    listings = materialize(L.decode_listings(_messages(spark, tables_dir)).select(*MESSAGE_KEY, "price", "latitude", "longitude"), "listing-places")
    return add_nearby_prices(listings, sales).select(*MESSAGE_KEY, "price", "sales", "mean_price")


def _stated_prices(spark: SparkSession, tables_dir: str, *carried: str) -> DataFrame:
    """Distinct listings-topic records with a stated price, the model's prediction and the ``carried`` columns."""
    model = _fit_model(spark, tables_dir)
    messages = _messages(spark, tables_dir).where(F.col("topic") == F.lit(LISTINGS_TOPIC))
    decoded = L.decode_fields(messages).withColumn("feed", L.feed_name())
    stated = decoded.where(F.col("field").isNull() & (F.col("price") > 0))
    return predict_prices(L.dedupe_records(stated.select(*DECODED_OUTPUT, *carried)), model)


def listing_price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated price against the model's price for listings with a price on the listings topic."""
    gap = (F.col("prediction") - F.col("price")).alias("gap")
    return _stated_prices(spark, tables_dir).select(*MESSAGE_KEY, "price", "prediction", gap)


def listing_price_gap_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: listings with a stated price, and how their prices compare with the model's.

    listings counts the priced records with a stated price above 0 on the listings
    topic; median_relative_gap is the approximate median of (prediction - price) /
    price (positive when the feed states prices below the model's), and
    over_priced the number whose stated price exceeds the prediction by more than
    30%. A feed far from zero lists systematically off-market prices.
    """
    rel = (F.col("prediction") - F.col("price")) / F.col("price")
    per_feed = _stated_prices(spark, tables_dir, "feed").groupBy("feed")
    return per_feed.agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx(rel, 0.5, 10000).alias("median_relative_gap"),
        F.count_if(F.col("price") > F.col("prediction") * F.lit(1.3)).alias("over_priced"),
    )


def price_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of listing timestamps: how far stated prices sit from the model's.

    Over the listings-topic records with a stated price above 0: listings, and the
    approximate median of (prediction - price) / price. A median that moves away
    from its usual level week after week says the market has left the sale history
    behind and the model needs a refit.
    """
    rel = (F.col("prediction") - F.col("price")) / F.col("price")
    # Weeks start on Monday in UTC, whatever the session's time zone.
    zone = F.current_timezone()
    week = F.from_utc_timestamp(F.date_trunc("week", F.to_utc_timestamp("timestamp", zone)), zone)
    weekly = _stated_prices(spark, tables_dir, "timestamp").groupBy(week.alias("week_start"))
    return weekly.agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx(rel, 0.5, 10000).alias("median_relative_gap"),
    )


def received_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken ranges of received offsets per topic partition, to find lost records and where to read again."""
    return received_ranges(_messages(spark, tables_dir))


# Streaming queries over the listings topic. Each runs until the records present are
# consumed (an available-now trigger), then returns what its sink holds.


def read_listing_stream_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the listings topic as delivered by a checkpointed stream."""
    base = new_work_folder(spark, "listing-stream")
    await_query(append_to_files(_topic_stream(spark, tables_dir), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


# A stream over a laid-out topic takes it in so many micro-batches, from files of about so many records at most.
TOPIC_BATCHES = 6
FILE_RECORDS = 100_000


def lay_out_topic(records: DataFrame, folder: str, file_records: int = FILE_RECORDS) -> int:
    """Write a topic's records as a folder of files and return how many files a micro-batch should take.

    Records are spread by their offsets, so a busy topic partition fills many files. Copies of a
    record share a file.
    """
    per_batch = max(1, math.ceil(records.count() / (TOPIC_BATCHES * file_records)))
    records.repartition(TOPIC_BATCHES * per_batch, "partition", "offset").write.parquet(folder)
    return per_batch


def write_listing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded listings appended to a Parquet folder by a stream that is stopped part-way and restarted.

    The topic's records are laid out in several files, of which a micro-batch takes a sixth.
    The first run is stopped once it has written something; the second resumes from its
    checkpoint and takes the rest. Each record is written exactly once.
    """
    base = new_work_folder(spark, "decoded-listings")
    records = _messages(spark, tables_dir).where(F.col("topic") == F.lit(LISTINGS_TOPIC))
    per_batch = lay_out_topic(records, f"{base}/topic")

    def start(to_the_end: bool) -> StreamingQuery:
        topic = read_listing_stream(spark, LISTINGS_TOPIC, path=f"{base}/topic", max_files_per_trigger=per_batch)
        valid = S.decoded_stream(topic).where(F.col("field").isNull()).select(*DECODED_OUTPUT)
        return write_new_records(valid, to_batch_folders(f"{base}/out"), f"{base}/checkpoint", available_now=to_the_end)

    first = start(to_the_end=False)
    while not first.recentProgress and not first.awaitTermination(1):
        pass
    first.stop()
    await_query(start(to_the_end=True))
    return read_batches(spark, f"{base}/out")


def stream_price_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train once, then decode, validate and price each listing of the topic as it streams.

    One stream decodes every record once: records that decode are priced and
    appended to the predictions folder, the rest go to a quarantine folder with
    their raw value and failing field.
    """
    base = new_work_folder(spark, "price-stream")
    model = _fit_model(spark, tables_dir)
    decoded = S.decoded_stream(_topic_stream(spark, tables_dir), with_payload=True)
    await_query(
        S.price_and_quarantine(
            decoded, model, f"{base}/predictions", f"{base}/quarantine", f"{base}/checkpoint", DECODED_OUTPUT
        )
    )
    return spark.read.parquet(f"{base}/predictions").drop("batch_id")


START = "2026-06-01T00:00:00+00:00"


def price_listings_from_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price job as it is run on files: sales from a CSV file, listings from 1 June 2026 on.

    In each partition delivery starts at the first record from that moment or later, and
    every record after it counts, however old.
    """
    from lodestar.jobs.price_stream import run

    base = new_work_folder(spark, "prices-from-position")
    history = f"{base}/history.csv"
    write_history_csv(read_house_table(spark, table_path(tables_dir, "house_history")), history)
    records = table_path(tables_dir, "listing_messages")
    await_query(run(spark, history, f"{base}/out", records_path=records, starting_offsets=START))
    return spark.read.parquet(f"{base}/out/predictions").select(*MESSAGE_KEY, "price", "prediction")


def listing_counts_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming tally per feed of distinct records, decoded and rejected ones."""
    base = new_work_folder(spark, "feed-counts")
    decoded = S.decoded_stream(_topic_stream(spark, tables_dir))
    await_query(write_new_records(decoded, to_batch_folders(f"{base}/counts", S.counts_by_feed), f"{base}/checkpoint"))
    return totals(spark, f"{base}/counts", "feed", ["records", "valid", "rejected"])


def hourly_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming count of distinct and decodable records per hour of their timestamp."""
    base = new_work_folder(spark, "hourly-counts")
    decoded = S.decoded_stream(_topic_stream(spark, tables_dir))
    await_query(write_new_records(decoded, to_batch_folders(f"{base}/counts", S.hourly_counts), f"{base}/checkpoint"))
    return totals(spark, f"{base}/counts", "window_start", ["records", "valid"])


def stream_price_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-feed count of priced listings and their mean predicted price."""
    base = new_work_folder(spark, "feed-prices")
    model = _fit_model(spark, tables_dir)

    def summary(decoded: DataFrame) -> DataFrame:
        return S.price_summary_by_feed(S.priced_listings(decoded, model))

    decoded = S.decoded_stream(_topic_stream(spark, tables_dir))
    await_query(write_new_records(decoded, to_batch_folders(f"{base}/prices", summary), f"{base}/checkpoint"))
    prices = totals(spark, f"{base}/prices", "feed", ["listings", "total_prediction"])
    return prices.select("feed", "listings", (F.col("total_prediction") / F.col("listings")).alias("mean_prediction"))


def flag_unusual_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed listings unusually far from the nearest of six sale-history centres.

    Centres: the features of the six usable sales with the lowest sale_id. The mean
    and standard deviation of the history's distances score each listing.
    """
    base = new_work_folder(spark, "unusual-listings")
    history = read_house_table(spark, table_path(tables_dir, "house_history"))
    sales = materialize(house_features(usable_houses(normalize_houses(history))))
    centres = O.lowest_id_centres(sales, "sale_id", 6)
    point = [F.col("features").getItem(i) for i in range(len(HOUSE_FEATURES))]
    stats = O.distance_stats(O.assign_nearest(sales, point, centres)).first()
    flagged = S.flag_unusual(S.decoded_stream(_topic_stream(spark, tables_dir)), centres, stats["mean"], stats["stddev"])
    await_query(write_new_records(flagged, to_batch_folders(f"{base}/out"), f"{base}/checkpoint"))
    return read_batches(spark, f"{base}/out")
