"""Linked vectors against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from lodestar.llm import metric_join


def brute_force(rows) -> list[tuple]:
    """(id, links, component, kept) of each row with a usable vector."""
    units = metric_join.unit_vectors(np.array([v for _, v in rows]))
    linked = units @ units.T >= 0.9
    out = []
    for i, (key, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(np.flatnonzero(linked[todo.pop()]).tolist()) - seen
            seen |= new
            todo += new
        least = min(rows[j][0] for j in seen)
        out.append((key, int(linked[i].sum()) - 1, least, key == least))
    return out


def clustered(random) -> list[tuple[int, list[float]]]:
    """A dense group, loose ones that chain into each other, copies, and vectors without company."""
    dense = random.normal(0, 1, 12) + random.normal(0, 0.05, (150, 12))
    turning = np.zeros((60, 12))
    turning[:, 0], turning[:, 1] = np.cos(np.arange(60) / 20), np.sin(np.arange(60) / 20)
    loose = random.normal(0, 1, 12) + random.normal(0, 0.3, (80, 12))
    alone = random.normal(0, 1, (200, 12))
    every = np.concatenate([dense, turning, loose, alone, alone[:5], 3 * alone[:5]])
    return list(enumerate(every[random.permutation(len(every))].tolist()))


def test_links_match_brute_force_for_any_block_size(spark):
    rows = clustered(np.random.default_rng(3))
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for block in (40, 8192):
        found = metric_join.link_similar_vectors(vectors, block=block)
        assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_a_dense_group_is_counted_without_comparing(spark):
    random = np.random.default_rng(4)
    units = metric_join.unit_vectors(random.normal(0, 1, 8) + random.normal(0, 0.01, (500, 8)))
    cells = metric_join.Cells(metric_join.choose_pivots(units, math.acos(0.9), 1), 1, math.acos(0.9))
    angles, own = cells.place(units)
    assert set(own) == {0}
    cells.nearest, cells.farthest = np.array([0.0, np.inf]), np.array([angles.max(), -np.inf])
    assert not cells.reached(angles, own).any()


def test_unusable_vectors_link_with_nothing(spark):
    one = [1.0, 0.0]
    rows = [
        (1, one), (1, one), (None, one), (2, None), (3, []), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
        (7, [float("inf"), 1.0]), (8, [5.0]), (9, [0.0, 1e-300]), (10, [0.0, 1e300, 0.0]), (None, None),
    ]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id bigint, embedding array<double>, node string")
    found = sorted(map(tuple, metric_join.link_similar_vectors(vectors).collect()), key=str)
    linked = [(1, 3, 1, True), (1, 3, 1, True), (None, 3, 1, False), (8, 3, 1, False), (9, 1, 9, True), (10, 1, 9, False)]
    single = [(i, 0, i, True) for i in (2, 3, 4, 5, 6, 7, None)]
    assert found == sorted(linked + single, key=str)
    assert metric_join.link_similar_vectors(vectors.limit(0)).count() == 0
    assert metric_join.link_similar_vectors(vectors.where("vec_id = 2")).count() == 1
    short = vectors.where("vec_id = 1").select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    assert metric_join.link_similar_vectors(short).select("n_links").distinct().collect()[0][0] == 1
