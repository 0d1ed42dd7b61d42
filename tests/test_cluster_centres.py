"""Centres kept up to date by a stream are about as good as those of one fit on all points."""

import numpy as np
from pyspark.sql import functions as F

from lodestar.operators.clustering import fit_kmeans
from lodestar.operators.projects import complete_rows, feature_coordinates
from lodestar.plans import projects
from lodestar.schemas import PROJECT_FEATURES
from lodestar.streaming.cluster_centres import UpdateCentres, fit_centres, latest_centres


def cost(points: np.ndarray, centres: list[list[float]]) -> float:
    return min_distances(points, np.array(centres)).sum()


def min_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.min([((points - c) ** 2).sum(axis=1) for c in centres], axis=0)


def test_project_centres_cost_about_that_of_a_full_fit(spark, data_root):
    for tables in ("sf0.01", "odd"):
        found = [r.center for r in projects.update_project_clusters(spark, f"{data_root}/{tables}").orderBy("cluster").collect()]
        rows = complete_rows(projects.read_project_exports(spark, f"{data_root}/{tables}"))
        features = rows.select(*[x.alias(n) for x, n in zip(feature_coordinates(), PROJECT_FEATURES)])
        points = features.toPandas().to_numpy()
        assert len({tuple(c) for c in found}) == len(found) == min(6, len(np.unique(points, axis=0)))
        assert (np.array(found) >= points.min(axis=0)).all() and (np.array(found) <= points.max(axis=0)).all()
        assert cost(points, found) <= 1.1 * cost(points, fit_kmeans(features, PROJECT_FEATURES))


def test_batches_run_again_count_once_and_any_order_serves(spark, tmp_path):
    random = np.random.default_rng(5)
    middles = np.array([[0, 0], [50, 0], [0, 900], [2000, 2000]])
    # One group after the other, so that the first batches know nothing of the last groups.
    points = np.concatenate([m + random.normal(0, 3, (700, 2)) for m in middles])

    def update(name, batches, repeated):
        writer = UpdateCentres(str(tmp_path / name), 4, 2)
        for i, batch in enumerate(batches):
            rows = spark.createDataFrame([(p.tolist(),) for p in batch], "point array<double>")
            for _ in range(1 + (i in repeated)):
                writer(rows, i)
        return np.array([r.center for r in latest_centres(spark, writer.folder).orderBy("cluster").collect()])

    ordered = update("ordered", np.split(points, 4), repeated={0, 2})
    assert len(ordered) == 4 and min_distances(middles, ordered).max() < 1
    weight = spark.read.parquet(str(tmp_path / "ordered" / "summary" / "batch_id=3")).agg(F.sum("weight")).first()[0]
    assert weight == len(points)
    turned = update("turned", [points[::-1][:2000], points[:0], points[::-1][2000:]], repeated=set())
    assert cost(points, turned) <= 1.02 * cost(points, ordered)


def test_few_different_points(spark, tmp_path):
    writer = UpdateCentres(str(tmp_path), 6, 1)
    writer(spark.createDataFrame([], "point array<double>"), 0)
    assert latest_centres(spark, writer.folder).count() == 0
    writer(spark.createDataFrame([([0.1],)] * 3 + [([0.7],)], "point array<double>"), 1)
    assert sorted(tuple(r) for r in latest_centres(spark, writer.folder).collect()) == [(0, [0.1]), (1, [0.7])]
    assert fit_centres(np.zeros((0, 3)), np.zeros(0), 6).shape == (0, 3)
