"""Density outliers, price ranges and ranges of received offsets against brute force and their laws."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodestar.operators import density
from lodestar.operators.offset_ranges import received_ranges


def brute_force_factors(points: np.ndarray, k: int) -> dict[tuple, float]:
    away = density.distances(points, points)
    np.fill_diagonal(away, np.inf)
    k = min(k, len(points) - 1)
    reach = np.partition(away, k - 1, axis=1)[:, k - 1]
    near = away <= reach[:, None]
    dense = np.array([1 / np.maximum(reach[own], away[i][own]).mean() for i, own in enumerate(near)])
    return {tuple(p): dense[own].mean() / dense[i] for i, (p, own) in enumerate(zip(points.tolist(), near))}


@pytest.mark.parametrize("box", [16, 1024])
def test_factors_match_brute_force(spark, box):
    """Grid points with many equal distances, a dense cloud, and a far pair; small boxes are searched in parts."""
    random_ = np.random.default_rng(7)
    grid = np.stack(np.meshgrid(range(12), range(12)), -1).reshape(-1, 2).astype(float)
    points = np.concatenate([grid, random_.normal(50, 1, (150, 2)), [[1e6, 0.0], [1e6, 1.0]]])
    rows = [(i, p) for i, p in enumerate(points.tolist())] + [(1000, points[0].tolist())]
    frame = spark.createDataFrame(rows, "id bigint, features array<double>")
    found = {tuple(r.features): r.factor for r in density.outlier_factors(frame, 5, box).collect()}
    wanted = brute_force_factors(points, 5)
    assert found.keys() == wanted.keys()
    assert all(found[p] == pytest.approx(wanted[p], rel=1e-9) for p in wanted)


def test_tasks_hold_few_points_and_no_links(spark, monkeypatch):
    """The search gives one row per point, and points beyond a task's share make more tasks instead of fuller ones."""
    points = np.random.default_rng(3).normal(size=(400, 2))
    table = pa.table({"point": range(400), "features": points.tolist(), "bound": [np.inf] * 400})
    found = density._search(5)((), table, table)
    assert found["point"].to_pylist() == list(range(400)) and {len(near) for near in found["near"]} == {5}
    assert density._search(5)((), table, table.slice(0, 0)).num_rows == density._search(5)((), table.slice(0, 1), table.slice(0, 1)).num_rows == 0

    monkeypatch.setattr(density, "TASK_POINTS", 20)
    frame = spark.createDataFrame([(p,) for p in points.tolist()], "features array<double>")
    factors = density.outlier_factors(frame, 5, 16)
    plan = factors._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [other" in plan and plan.count("REPARTITION_BY_NUM") == plan.count(", 20), REPARTITION_BY_NUM") == 2
    wanted = brute_force_factors(points, 5)
    assert {tuple(r.features): r.factor for r in factors.collect()} == pytest.approx(wanted, rel=1e-9)


def test_boxes_within_reach_are_found_through_the_tree():
    rng = np.random.default_rng(5)
    points, bounds = rng.normal(size=(300, 3)), rng.uniform(0, 0.6, 300)
    boxes = density.Boxes.around(points, 32)
    of = boxes.of(points)
    low = np.array([points[of == b].min(axis=0) for b in range(32)])
    high = np.array([points[of == b].max(axis=0) for b in range(32)])
    away = np.linalg.norm(np.maximum(np.maximum(low - points[:, None], points[:, None] - high), 0), axis=2)
    row, box = density.reached(points, bounds, density._corners(low, np.minimum), density._corners(high, np.maximum))
    assert sorted(zip(row, box)) == sorted(zip(*np.nonzero(away <= bounds[:, None])))


def test_few_points_have_each_other_as_neighbours(spark):
    frame = spark.createDataFrame([([0.0],), ([1.0],), ([9.0],), ([9.0],)], "features array<double>")
    assert {tuple(r.features): r.factor for r in density.outlier_factors(frame).collect()} == pytest.approx(brute_force_factors(np.array([[0.0], [1.0], [9.0]]), 20))
    assert density.outlier_factors(frame.where("features[0] = 9")).count() == 0
    assert density.outlier_factors(frame.limit(0)).count() == 0


def test_a_lone_extreme_project_is_found(spark):
    """Its own k-means cluster would hide it: there its distance is 0."""
    random_ = np.random.default_rng(1)
    rows = [(i, p) for i, p in enumerate([*random_.normal(0, 1, (300, 3)).tolist(), [1e7, 1e7, 1e7]])]
    factors = density.outlier_factors(spark.createDataFrame(rows, "id bigint, features array<double>"))
    assert factors.orderBy(F.desc("factor")).first()["features"][0] == 1e7


def test_offset_ranges_match_brute_force(spark):
    random_, start = random.Random(3), dt.datetime(2026, 3, 2)
    rows = []
    for topic, partition, share in [("a", 0, 0.5), ("A", 0, 0.95), ("a", 1, 0.1), ("a", 2, 1.0)]:
        rows += [(topic, partition, i, start + dt.timedelta(seconds=random_.randrange(999))) for i in range(5, 200) if random_.random() < share]
    rows.append(("b", 0, 10**12, start))
    wanted, runs = set(), {}
    for topic, partition, offset, at in sorted(rows):
        own = runs.setdefault((topic, partition), [])
        if own and own[-1][1] == offset - 1:
            own[-1][1], own[-1][3] = offset, at
        else:
            own.append([offset, offset, at, at, offset - own[-1][1] - 1 if own else None])
    wanted = {(*key, *run) for key, own in runs.items() for run in own}
    copies = rows + rows[::3]
    random_.shuffle(copies)
    frame = spark.createDataFrame(copies, "topic string, partition int, offset bigint, timestamp timestamp")
    for block in (8, 1 << 20):
        found = received_ranges(frame, block).collect()
        assert len(found) == len(wanted) and set(map(tuple, found)) == wanted
    assert received_ranges(frame.limit(0)).count() == 0
