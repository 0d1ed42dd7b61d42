"""k-means fitting with MLlib; only the fitted centres come back to the driver."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, columns: Sequence[str], output_col: str = "features") -> DataFrame:
    """Pack columns, unscaled and in order, into one ML vector column.

    A NULL or NaN value fails the job, as a feature vector cannot hold it.
    """
    assembler = VectorAssembler(inputCols=list(columns), outputCol=output_col, handleInvalid="error")
    return assembler.transform(df)


def stable_layout(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition by key and sort within partitions.

    An MLlib fit depends on how rows are laid out in partitions, not only on its
    seed; fixing the layout makes repeated fits of the same data agree.
    """
    return df.repartition(partitions, F.col(key)).sortWithinPartitions(key)


def fit_kmeans(
    df: DataFrame,
    columns: Sequence[str],
    k: int = 6,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
    init_steps: int = 2,
    layout: tuple[str, int] | None = None,
) -> list[list[float]]:
    """Fit k-means (k-means|| start, Euclidean distance) and return the centres.

    Fewer than k centres come back when the data has fewer than k distinct points.
    The assembled input is persisted for the iterations and released afterwards.
    ``layout`` = (key column, partitions) fixes the data layout first (see
    ``stable_layout``), so that fits of the same rows agree however they were read.
    """
    return fit_kmeans_counts(df, columns, [k], seed, max_iter, tol, init_steps, layout)[k]


def fit_kmeans_counts(
    df: DataFrame,
    columns: Sequence[str],
    counts: Sequence[int],
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
    init_steps: int = 2,
    layout: tuple[str, int] | None = None,
) -> dict[int, list[list[float]]]:
    """The centres of ``fit_kmeans`` for several numbers of clusters.

    The input is assembled and persisted once. The fits run side by side, as the short jobs of a
    single one leave much of a cluster idle.
    """
    source = stable_layout(df, *layout) if layout else df
    data = assemble(source.select(*columns), columns, "features").select("features")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if data.isEmpty():
            return {k: [] for k in counts}

        def fit(k: int) -> list[list[float]]:
            model = KMeans(
                k=k,
                seed=seed,
                maxIter=max_iter,
                tol=tol,
                initMode="k-means||",
                initSteps=init_steps,
                distanceMeasure="euclidean",
                featuresCol="features",
            ).fit(data)
            return [[float(x) for x in c] for c in model.clusterCenters()]

        with ThreadPoolExecutor(len(counts)) as pool:
            return dict(zip(counts, pool.map(fit, counts)))
    finally:
        data.unpersist()
