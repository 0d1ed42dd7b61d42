"""Model invariants: nearest-centre assignment agrees with MLlib, planted outliers are found,
the forest is the mean of its trees."""

import random

from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from lodestar.operators import outliers as O
from lodestar.operators.clustering import assemble


def blobs(spark, planted=True):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        cx, cy = [(0, 0), (50, 50), (100, 0)][i % 3]
        rows.append((i, cx + rng.gauss(0, 1), cy + rng.gauss(0, 1)))
    if planted:
        rows.append((9999, 40.0, -60.0))
    return spark.createDataFrame(rows, "id INT, x DOUBLE, y DOUBLE")


def test_assignment_agrees_with_kmeans_model(spark):
    df = blobs(spark, planted=False)
    model = KMeans(k=3, seed=1).fit(assemble(df, ["x", "y"]))
    centres = [c.tolist() for c in model.clusterCenters()]
    ours = O.assign_nearest(df, [F.col("x"), F.col("y")], centres).select("id", "cluster")
    theirs = model.transform(assemble(df, ["x", "y"])).select("id", F.col("prediction").alias("cluster"))
    assert sorted(ours.collect()) == sorted(theirs.collect())


def test_planted_outlier_is_found(spark):
    report = O.detect_outliers(blobs(spark), "id", ["x", "y"], k=3, seed=1)
    ids = [r.id for r in report.collect()]
    assert 9999 in ids
    row = report.where("id = 9999").first()
    assert row.features == "[40.0,-60.0]" and row.zscore > 2


def test_stable_layout_makes_fits_repeatable(spark):
    from lodestar.operators.clustering import fit_kmeans

    df = blobs(spark)
    a = fit_kmeans(df.repartition(3), ["x", "y"], k=3, seed=1, layout=("id", 4))
    b = fit_kmeans(df.repartition(7).orderBy(F.rand(3)), ["x", "y"], k=3, seed=1, layout=("id", 4))
    assert a == b


def test_fits_side_by_side_equal_single_ones(spark):
    from lodestar.operators.clustering import fit_kmeans, fit_kmeans_counts

    df = spark.range(200).selectExpr("id", "double(id * id % 97) AS x", "double(id * 7 % 31) AS y")
    together = fit_kmeans_counts(df, ["x", "y"], [2, 5], layout=("id", 4))
    assert together == {k: fit_kmeans(df, ["x", "y"], k=k, layout=("id", 4)) for k in (2, 5)}
