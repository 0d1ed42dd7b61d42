"""Streaming jobs over the listings topic: decode, price, count and flag."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.functions.stats import beyond_threshold, zscore
from lodestar.operators.listings import DECODED_COLUMNS, decode_fields, feed_name
from lodestar.operators.outliers import assign_nearest
from lodestar.operators.pricing import predict_prices
from lodestar.schemas import HOUSE_FEATURES, MESSAGE_KEY
from lodestar.streaming.runner import write_new_records


def decoded_stream(records: DataFrame, with_payload: bool = False) -> DataFrame:
    """Records of a stream with their decoded columns, feed and ``field``.

    ``field`` is NULL for records that decode and names the first failing field
    otherwise. ``with_payload`` keeps the raw value of the failing records only (for
    a quarantine): payloads can run to kilobytes, and removing redelivered copies shuffles
    what is kept, so records that decode travel without theirs. Copies are still there;
    ``write_new_records`` drops them.
    """
    decoded = decode_fields(records).withColumn("feed", feed_name())
    payload = [F.when(F.col("field").isNotNull(), F.col("value")).alias("value")] if with_payload else []
    return decoded.select(*MESSAGE_KEY, "timestamp", "feed", *payload, *DECODED_COLUMNS, "listingId", "field")


def priced_listings(decoded: DataFrame, model: PipelineModel) -> DataFrame:
    """Price the records that decode; rejected ones never reach the model."""
    valid = decoded.where(F.col("field").isNull())
    return predict_prices(valid, model)


class PriceAndQuarantine:
    """foreachBatch writer: priced listings to one folder, undecodable records to another.

    Each micro-batch is decoded once; the records that decode are priced and the
    rest keep their raw value and failing field. Every batch writes its own
    ``batch_id=N`` folder in both places, replaced if the batch is run again after
    a failure, so both outputs are exactly-once across restarts.
    """

    def __init__(self, model: PipelineModel, predictions: str, quarantine: str, columns: list[str]):
        self.model = model
        self.predictions = predictions
        self.quarantine = quarantine
        self.columns = columns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        priced = priced_listings(batch, self.model).select(*self.columns, "prediction")
        priced.write.mode("overwrite").parquet(f"{self.predictions}/batch_id={batch_id}")
        quarantined_listings(batch).write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")


def price_and_quarantine(
    decoded: DataFrame, model: PipelineModel, predictions: str, quarantine: str, checkpoint: str, columns: list[str], **options
) -> StreamingQuery:
    """Start one stream that prices decodable listings and quarantines the rest, each record once.

    ``decoded`` should come from ``decoded_stream(..., with_payload=True)``; ``options`` are those of ``write_batches``.
    """
    return write_new_records(decoded, PriceAndQuarantine(model, predictions, quarantine, columns), checkpoint, **options)


def quarantined_listings(decoded: DataFrame) -> DataFrame:
    """Records that fail to decode, with their raw value and the failing field."""
    return decoded.where(F.col("field").isNotNull()).select(*MESSAGE_KEY, "timestamp", "feed", "value", "field")


def counts_by_feed(decoded: DataFrame) -> DataFrame:
    """Per feed: distinct records received, records decoded and records rejected."""
    valid = F.col("field").isNull()
    agg = decoded.groupBy("feed").agg(F.count(F.lit(1)).alias("records"), F.count_if(valid).alias("valid"))
    return agg.withColumn("rejected", F.col("records") - F.col("valid"))


def hourly_counts(decoded: DataFrame) -> DataFrame:
    """Per whole UTC hour of the record timestamp: distinct records and decoded records."""
    valid = F.col("field").isNull()
    agg = decoded.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(valid).alias("valid")
    )
    return agg.select(F.col("window.start").alias("window_start"), "records", "valid")


def price_summary_by_feed(priced: DataFrame) -> DataFrame:
    """Per feed: listings priced and the sum of their predicted prices."""
    return priced.groupBy("feed").agg(F.count(F.lit(1)).alias("listings"), F.sum("prediction").alias("total_prediction"))


def flag_unusual(
    decoded: DataFrame,
    centres: Sequence[Sequence[float]],
    mean: float,
    stddev: float | None,
    threshold: float = 2.0,
) -> DataFrame:
    """Decoded listings whose distance to the nearest history centre has |z| beyond the threshold.

    Centres and statistics come from the sale history and are constants of the plan.
    """
    valid = decoded.where(F.col("field").isNull())
    point = [F.col(c).cast("double") for c in HOUSE_FEATURES]
    assigned = assign_nearest(valid, point, centres)
    std = F.lit(stddev).cast("double")
    scored = assigned.withColumn("zscore", zscore(F.col("distance"), F.lit(float(mean)), std))
    return scored.where(beyond_threshold(F.col("zscore"), threshold)).select(
        *MESSAGE_KEY, "cluster", "distance", "zscore"
    )
