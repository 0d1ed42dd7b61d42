"""Refitting the price model on new sales and switching a running listing stream to it.

Fitted models are published to a registry: each version is saved in its own
folder, and a small Parquet table lists the versions (version, path, training
rows, time). The scoring stream looks the newest version up at the start of every
micro-batch and reloads the model only when the version changed, so a refit
takes effect at the next micro-batch without stopping the query.
"""

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators.houses import normalize_houses, usable_houses
from lodestar.operators.pricing import fit_price_model, load_model, predict_prices, save_model
from lodestar.streaming.runner import write_new_records

REGISTRY_SCHEMA = "version BIGINT, path STRING, training_rows BIGINT, published_at TIMESTAMP"


def _versions_table(registry: str) -> str:
    return f"{registry}/versions"


def latest_version(spark: SparkSession, registry: str) -> tuple[int, str] | None:
    """(version, path) of the newest published model, or None before the first publish."""
    try:
        table = spark.read.parquet(_versions_table(registry))
    except AnalysisException:
        # Nothing published yet: the versions table does not exist.
        return None
    row = table.agg(F.max_by(F.struct("version", "path"), "version").alias("v")).first()
    if row is None or row["v"] is None:
        return None
    return int(row["v"]["version"]), row["v"]["path"]


def publish_model(spark: SparkSession, model: PipelineModel, registry: str, training_rows: int) -> int:
    """Save ``model`` as the next version in the registry and return that version."""
    current = latest_version(spark, registry)
    version = 1 if current is None else current[0] + 1
    path = f"{registry}/model-v{version:06d}"
    save_model(model, path)
    entry = spark.createDataFrame(
        [(version, path, training_rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], REGISTRY_SCHEMA
    )
    entry.write.mode("append").parquet(_versions_table(registry))
    return version


def refit_price_model(spark: SparkSession, history: DataFrame, new_sales: DataFrame, registry: str) -> int:
    """Fit the forest on the history plus newly recorded sales and publish it.

    Both inputs are raw sale rows (sale_id and the nine house columns); they are
    normalised and validated the same way, and rejected rows never reach the fit.
    """
    sales = usable_houses(normalize_houses(history.unionByName(new_sales)))
    model = fit_price_model(sales)
    return publish_model(spark, model, registry, sales.count())


class LatestModelScorer:
    """foreachBatch function pricing each micro-batch with the newest published model.

    Output rows carry the model version that priced them; each batch is written to
    its own ``batch_id=N`` folder, replaced if the batch is run again, so the output
    is exactly-once across restarts.
    """

    def __init__(self, registry: str, target: str, columns: list[str]):
        self.registry = registry
        self.target = target
        self.columns = columns
        self._loaded: tuple[int, PipelineModel] | None = None

    def _model(self, spark: SparkSession) -> tuple[int, PipelineModel]:
        newest = latest_version(spark, self.registry)
        if newest is None:
            raise RuntimeError(f"no model published in {self.registry}")
        if self._loaded is None or self._loaded[0] != newest[0]:
            self._loaded = (newest[0], load_model(newest[1]))
        return self._loaded

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version, model = self._model(batch.sparkSession)
        priced = predict_prices(batch, model).select(*self.columns, "prediction")
        priced = priced.withColumn("model_version", F.lit(version).cast("bigint"))
        priced.write.mode("overwrite").parquet(f"{self.target}/batch_id={batch_id}")


def score_with_latest_model(
    listings: DataFrame, registry: str, target: str, checkpoint: str, columns: list[str], available_now: bool = True
) -> StreamingQuery:
    """Start a stream that prices decoded listings with the newest model of the registry, each record once."""
    return write_new_records(listings, LatestModelScorer(registry, target, columns), checkpoint, available_now=available_now)
