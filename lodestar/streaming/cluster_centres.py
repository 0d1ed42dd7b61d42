"""k-means centres that follow a stream of points without reading old points again.

All points so far are kept as a summary: at most ``SUMMARY`` weighted means of points that lie
close together. Each micro-batch is summarized with the summary before it, and the centres are
fitted to the result. The summary has a fixed size, so an update costs the same after the
first batch as after the thousandth, and the centres stay close to those of a fit on all points:
what a mean hides is only the spread of its own small group.

Each batch writes its own version of the summary and of the centres, from the summary of the batch
before it, and replaces them if it is run again after a failure. So every point counts once.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Weighted means that stand for all points so far.
SUMMARY = 200
STARTS = 40

_POINTS = "point ARRAY<DOUBLE>, weight DOUBLE"
_CENTRES = "cluster INT, center ARRAY<DOUBLE>"


def summarize(points: DataFrame, dimensions: int, size: int = SUMMARY) -> DataFrame:
    """At most ``size`` rows of ``point`` and ``weight`` that stand for the given ones.

    Equal points become one. If more than ``size`` different ones are left, k-means puts them into
    groups, and each group's weighted mean stands for it.
    """
    merged = points.groupBy("point").agg(F.sum("weight").alias("weight")).persist()
    try:
        if merged.count() <= size:
            rows = merged.collect()
        else:
            vectors = merged.withColumn("features", array_to_vector("point"))
            groups = KMeans(k=size, seed=1, maxIter=5, weightCol="weight").fit(vectors).transform(vectors)
            axes = [F.col("point")[i] for i in range(dimensions)]
            # Rounding must not carry a mean out of its group.
            means = [F.greatest(F.min(x), F.least(F.max(x), F.sum(x * F.col("weight")) / F.sum("weight"))) for x in axes]
            rows = groups.groupBy("prediction").agg(F.array(*means).alias("point"), F.sum("weight").alias("weight")).select("point", "weight").collect()
    finally:
        merged.unpersist()
    return points.sparkSession.createDataFrame(rows, _POINTS)


def fit_centres(points: np.ndarray, weights: np.ndarray, k: int, starts: int = STARTS, rounds: int = 50) -> np.ndarray:
    """The best centres of several k-means++ starts on a summary's points, in ascending order.

    There are fewer than ``k`` if there are fewer different points.
    """
    random, best, least = np.random.default_rng(1), points[:0], np.inf
    for _ in range(starts if len(points) else 0):
        centres = points[[random.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            far = weights * _squared_distances(points, centres).min(axis=1)
            if not far.any():
                break
            centres = np.vstack([centres, points[random.choice(len(points), p=far / far.sum())]])
        for _ in range(rounds):
            nearest = _squared_distances(points, centres).argmin(axis=1)
            groups = [nearest == j for j in range(len(centres)) if (nearest == j).any()]
            moved = np.array([np.average(points[g], axis=0, weights=weights[g]).clip(points[g].min(axis=0), points[g].max(axis=0)) for g in groups])
            if np.array_equal(moved, centres):
                break
            centres = moved
        cost = weights @ _squared_distances(points, centres).min(axis=1)
        if cost < least:
            best, least = centres, cost
    return np.unique(best, axis=0)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


class UpdateCentres:
    """A writer of micro-batches, each with a column ``point``, that keeps ``k`` centres up to date in a folder.

    Batches must be numbered without gaps from 0. Points hold ``dimensions`` finite numbers.
    """

    def __init__(self, folder: str, k: int, dimensions: int):
        self.folder = folder
        self.k = k
        self.dimensions = dimensions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        points = batch.select("point", F.lit(1.0).alias("weight"))
        if batch_id:
            points = points.unionByName(spark.read.schema(_POINTS).parquet(f"{self.folder}/summary/batch_id={batch_id - 1}"))
        summary = summarize(points, self.dimensions)
        summary.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/summary/batch_id={batch_id}")
        rows = sorted(summary.collect())
        fitted = fit_centres(np.array([r.point for r in rows]).reshape(-1, self.dimensions), np.array([r.weight for r in rows]), self.k)
        centres = spark.createDataFrame(list(enumerate(fitted.tolist())), _CENTRES)
        centres.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/centres/batch_id={batch_id}")


def latest_centres(spark: SparkSession, folder: str) -> DataFrame:
    """``cluster`` and ``center`` as they are after the last micro-batch."""
    versions = spark.read.schema(f"{_CENTRES}, batch_id BIGINT").parquet(f"{folder}/centres")
    newest = versions.agg(F.max("batch_id").alias("batch_id"))
    return versions.join(F.broadcast(newest), "batch_id").select("cluster", "center")
