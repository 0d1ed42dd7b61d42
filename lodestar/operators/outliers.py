"""Distance-to-centre outlier scoring.

A row's distance is its squared Euclidean distance to the nearest centre. The
distances are z-scored against their mean and sample standard deviation over all
rows (outliers included), and rows with |z| strictly above a threshold are
outliers, on either side: a row unusually close to its centre counts too.

Centres are a handful of coordinate lists held on the driver (fitted by k-means,
or the rows with the lowest ids, picked by a bounded top-k) and embedded in the
plan as constants. Global statistics reach every row through a one-row scalar
subquery, so no rows gather in a single task and no join is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.stats import beyond_threshold, zscore
from lodestar.functions.vectors import squared_distance, vector_text
from lodestar.workspace import materialize

Centres = Sequence[Sequence[float]]


def literal_centres(centres: Centres) -> Column:
    """Centres held on the driver as an array literal, for indexing by cluster."""
    if not centres:
        return F.lit(None).cast("array<array<double>>")
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])


def lowest_id_centres(features: DataFrame, id_col: str, count: int = 6) -> list[list[float]]:
    """The feature arrays of the ``count`` rows with the lowest ids, in ascending id order.

    A per-partition top-k whose size is fixed by ``count`` picks the rows, so at most
    ``count`` small arrays reach the driver, whatever the size of the input.
    """
    rows = features.select(F.col(id_col), F.col("features")).orderBy(F.col(id_col).asc()).limit(count).collect()
    return [[float(x) for x in r["features"]] for r in rows]


def assign_nearest(
    df: DataFrame,
    point: Sequence[Column],
    centres: Centres,
    cluster_col: str = "cluster",
    distance_col: str = "distance",
) -> DataFrame:
    """Add the 0-based index of the nearest centre and the squared distance to it.

    Ties go to the lower index. Centres are constants in the plan, so each distance
    is plain arithmetic that whole-stage code generation compiles.
    """
    if not centres:
        # No centres (no input rows to take them from): nothing is assigned.
        return df.withColumn(cluster_col, F.lit(None).cast("int")).withColumn(distance_col, F.lit(None).cast("double"))
    dist_names = [f"_d{j}" for j in range(len(centres))]
    dists = [squared_distance(list(point), list(c)).alias(n) for c, n in zip(centres, dist_names)]
    staged = df.select("*", *dists)
    best = F.least(*[F.col(n) for n in dist_names]) if len(dist_names) > 1 else F.col(dist_names[0])
    staged = staged.withColumn(distance_col, best)
    index = None
    for j, n in enumerate(dist_names):
        hit = F.col(n) == F.col(distance_col)
        index = F.when(hit, F.lit(j)) if index is None else index.when(hit, F.lit(j))
    return staged.withColumn(cluster_col, index).drop(*dist_names)


def distance_stats(df: DataFrame, distance_col: str = "distance") -> DataFrame:
    """One row: n, mean and sample standard deviation (divisor n - 1) of the distances."""
    return df.agg(
        F.count(F.col(distance_col)).alias("n"),
        F.avg(distance_col).alias("mean"),
        F.stddev_samp(distance_col).alias("stddev"),
    )


def stats_value(df: DataFrame, distance_col: str = "distance") -> Column:
    """The global distance statistics as a struct(n, mean, stddev) scalar subquery."""
    stats = distance_stats(df, distance_col)
    return stats.select(F.struct("n", "mean", "stddev").alias("stats")).scalar()


def attach_stats(df: DataFrame, stats: Column) -> DataFrame:
    """Put the global mean and stddev on every row."""
    staged = df.withColumn("_stats", stats)
    return staged.select(
        "*", F.col("_stats").getField("mean").alias("mean"), F.col("_stats").getField("stddev").alias("stddev")
    ).drop("_stats")


def add_zscore(df: DataFrame, distance_col: str = "distance") -> DataFrame:
    """zscore = (distance - mean) / stddev, NULL when stddev is NULL or 0."""
    return df.withColumn("zscore", zscore(F.col(distance_col), F.col("mean"), F.col("stddev")))


def keep_outliers(df: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Rows whose zscore is not NULL and strictly beyond the threshold on either side."""
    return df.where(beyond_threshold(F.col("zscore"), threshold))


def score_distances(df: DataFrame, distance_col: str = "distance") -> DataFrame:
    """Attach global mean and stddev of the distances and each row's z-score."""
    return add_zscore(attach_stats(df, stats_value(df, distance_col)), distance_col)


def grouped_zscores(
    df: DataFrame, group_cols: Sequence[str], distance_col: str = "distance", few_groups: bool = False
) -> DataFrame:
    """Z-scores against per-group statistics instead of global ones.

    The statistics come from a grouped aggregate (partial aggregation before the
    shuffle, so a hot group costs one row per map task) joined back on the group
    key; the statistics table has one row per group. It is written first, so Spark knows
    its size and sends it to all tasks if it is small, leaving the rows where they are.
    With ``few_groups`` (a fixed number, such as clusters) it is always sent.
    """
    stats = df.groupBy(*group_cols).agg(
        F.avg(distance_col).alias("mean"), F.stddev_samp(distance_col).alias("stddev")
    )
    known = F.broadcast(stats) if few_groups else materialize(stats, "group-stats")
    scored = df.join(known, on=list(group_cols), how="inner")
    return add_zscore(scored, distance_col)


def report_columns(id_col: str, point: Sequence[Column], centres: Column, cluster_col: str = "cluster") -> list[Column]:
    """Report columns: id, features text, distance, centre text (dense), mean, stddev, zscore."""
    size = len(point)
    centre = F.element_at(centres, F.col(cluster_col) + F.lit(1))
    return [
        F.col(id_col),
        vector_text(list(point)).alias("features"),
        F.col("distance"),
        vector_text([centre.getItem(i) for i in range(size)], force_dense=True).alias("center"),
        F.col("mean"),
        F.col("stddev"),
        F.col("zscore"),
    ]


def outlier_report(
    df: DataFrame,
    id_col: str,
    point: Sequence[Column],
    centres: Centres,
    threshold: float = 2.0,
) -> DataFrame:
    """Outlier report of ``df`` against ``centres``.

    Columns: id, features (vector text), distance, center (dense vector text), mean,
    stddev, zscore; one row per input row with |zscore| > threshold.
    """
    scored = score_distances(assign_nearest(df, point, centres))
    return report(keep_outliers(scored, threshold), id_col, point, centres)


def report(kept: DataFrame, id_col: str, point: Sequence[Column], centres: Centres) -> DataFrame:
    """Shape scored rows into the report, rendering features and centre as text."""
    return kept.select(*report_columns(id_col, point, literal_centres(centres)))


def detect_outliers(
    df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    k: int = 6,
    seed: int = 1,
    threshold: float = 2.0,
    layout_partitions: int | None = None,
) -> DataFrame:
    """Rows unusually far from (or close to) their k-means cluster centre.

    Fits k-means on the unscaled feature columns, then reports every row whose
    squared distance to its nearest centre has |z| > threshold against the global
    mean and sample standard deviation of the distances. ``df`` is read by the fit,
    the statistics pass and the report pass; materialize it first when it is
    expensive to compute. With ``layout_partitions`` the fit reads the rows
    hash-partitioned by id into that many sorted partitions, which makes repeated
    runs over the same rows fit the same centres.
    """
    from lodestar.operators.clustering import fit_kmeans

    point = [F.col(c).cast("double") for c in feature_cols]
    named = [p.alias(c) for p, c in zip(point, feature_cols)]
    layout = (id_col, layout_partitions) if layout_partitions else None
    source = df.select(F.col(id_col), *named) if layout else df.select(*named)
    centres = fit_kmeans(source, list(feature_cols), k=k, seed=seed, layout=layout)
    return outlier_report(df, id_col, point, centres, threshold)
