"""Outliers by local density: points whose neighbours lie much closer together than they do.

A point's *reach* is its distance to its k-th nearest other point. Its density is the inverse of the
mean distance to the points within reach, where none counts as nearer than its own reach.
The outlier factor is the mean density of these neighbours over the point's own (Breunig and
others, 2000). It also finds extreme points that form a cluster of their own and so lie at its centre.

Neighbours are found exactly. A bounded sample cuts space into boxes of about equal numbers of
points. Each point's k-th nearest within its own box bounds its reach, and only boxes that come that
near are searched. Boxes are searched in separate tasks with numpy.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.workspace import materialize

# Points in a box, about, and boxes at most; fuller boxes are searched in several parts.
BOX = 1024
MOST_BOXES = 32_768
# Points of the sample, or a dozen for each box if that is more.
SAMPLE = 50_000
# Rows of distances computed at a time, so that they stay in the processor's cache.
ROWS = 64
# Points whose neighbours one task merges or looks up, at most; more points make more tasks.
TASK_POINTS = 1 << 16

_POINT = "point bigint, features array<double>"
_NEAR = "array<struct<distance:double,other:bigint>>"


def _features(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table["features"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(table), -1) if len(table) else np.zeros((0, 1))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` to each of ``b``; the same in both directions to the last bit."""
    total, step = np.zeros((len(a), len(b))), np.empty((len(a), len(b)))
    for i in range(a.shape[1]):
        np.subtract(a[:, i, None], b[None, :, i], out=step)
        np.multiply(step, step, out=step)
        total += step
    return np.sqrt(total, out=total)


@dataclass
class Boxes:
    """A tree of cuts, each across the axis along which its points are spread most, as arrays in breadth-first order."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, count: int) -> "Boxes":
        depth = max(math.ceil(math.log2(max(count, 1))), 0)
        axes, cuts, groups = [], [], [sample]
        for _ in range(depth):
            below = []
            for group in groups:
                axis = int(group.var(axis=0).argmax()) if len(group) else 0
                cut = float(np.median(group[:, axis])) if len(group) else 0.0
                axes.append(axis)
                cuts.append(cut)
                below += [group[group[:, axis] <= cut], group[group[:, axis] > cut]]
            groups = below
        return cls(depth, np.array(axes, int), np.array(cuts))

    def of(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's box."""
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
        return node - (2**self.depth - 1)


def _place(boxes: Boxes):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch["point"], batch["features"], pa.array(boxes.of(_features(batch)))], ["point", "features", "box"]
                )

    return place


def _bound(k: int):
    """Add the distance to the k-th nearest other point of the group, infinite if there are fewer."""

    def bound(table: pa.Table) -> pa.Table:
        points, bounds = _features(table), np.full(len(table), np.inf)
        if len(points) > k:
            for at in range(0, len(points), ROWS):
                # The nearest of all is the point itself.
                bounds[at : at + ROWS] = np.partition(distances(points[at : at + ROWS], points), k, axis=1)[:, k]
        return table.append_column("bound", pa.array(bounds))

    return bound


def reached(points: np.ndarray, bounds: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a point and a box within its bound, as rows and numbers of boxes.

    ``low`` and ``high`` are the corners around the points of each node of the tree, in breadth-first order. A box
    is only looked at if the point reaches all nodes above it, so the work hardly grows with the number of boxes.
    """
    row, node = np.arange(len(points)), np.zeros(len(points), int)
    first_box = len(low) // 2
    while True:
        away = np.zeros(len(row))
        for i in range(points.shape[1]):
            at = points[row, i]
            away += np.maximum(np.maximum(low[node, i] - at, at - high[node, i]), 0) ** 2
        # Roundings must not hide a box.
        near = np.sqrt(away) <= bounds[row] * (1 + 1e-9)
        row, node = row[near], node[near]
        if not len(node) or node[0] >= first_box:
            return row, node - first_box
        row, node = np.repeat(row, 2), np.repeat(2 * node + 1, 2)
        node[1::2] += 1


def _corners(boxes: np.ndarray, least: np.ufunc) -> np.ndarray:
    """The corners of all nodes of the tree, from those of its boxes."""
    levels = [boxes]
    while len(levels[0]) > 1:
        levels.insert(0, least(levels[0][::2], levels[0][1::2]))
    return np.concatenate(levels)


def _spread(low: np.ndarray, high: np.ndarray, parts: np.ndarray):
    """Send each point to all parts of the boxes that its bound reaches."""
    low, high = _corners(low, np.minimum), _corners(high, np.maximum)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                row, box = reached(_features(rows), rows["bound"].to_numpy(), low, high)
                count = parts[box]
                part = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                row, box = np.repeat(row, count), np.repeat(box, count)
                for first in range(0, len(row), 65_536):
                    own = slice(first, first + 65_536)
                    taken = [rows[name].take(pa.array(row[own])) for name in ("point", "features", "bound")]
                    yield pa.RecordBatch.from_arrays(
                        [*taken, pa.array(box[own]), pa.array(part[own])], ["point", "features", "bound", "box", "part"]
                    )

    return spread


def _search(k: int):
    """The k nearest points of a part of a box to each point sent there, and those as near as the last: a row for each point that has any."""

    def search(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        points, others, names = _features(asked), _features(held), held["point"].to_numpy()
        own, bounds = asked["point"].to_numpy(), asked["bound"].to_numpy()
        counts, found = np.zeros(len(own), int), [(np.zeros(0), np.zeros(0, np.int64))]
        for at in range(0, len(points) if len(others) else 0, ROWS):
            away = distances(points[at : at + ROWS], others)
            away[own[at : at + ROWS, None] == names] = np.inf
            limit = bounds[at : at + ROWS]
            if len(others) > k:
                limit = np.minimum(limit, np.partition(away, k - 1, axis=1)[:, k - 1])
            row, other = np.nonzero((away <= limit[:, None]) & np.isfinite(away))
            counts[at : at + ROWS] = np.bincount(row, minlength=len(away))
            found.append((away[row, other], names[other]))
        links = pa.StructArray.from_arrays([np.concatenate(x) for x in zip(*found, strict=True)], ["distance", "other"])
        ends = pa.array(np.concatenate([[0], np.cumsum(counts[counts > 0])]), pa.int32())
        return pa.table([own[counts > 0], pa.ListArray.from_arrays(ends, links)], ["point", "near"])

    return search


def _dealt(rows: DataFrame, key: str, points: int) -> DataFrame:
    """Deal rows out by a point's number to more tasks than Spark would, if there are many points."""
    tasks = math.ceil(points / TASK_POINTS)
    return rows.repartition(tasks, key) if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def nearest_points(points: DataFrame, k: int, box: int = BOX) -> DataFrame:
    """``point``, its ``reach`` and ``near``: an array of ``distance`` and ``other`` of all points within reach.

    ``points`` is a written table with distinct ``features`` and their number, ``point``. With fewer than ``k`` other points the reach is the
    distance to the farthest; a point without others is left out.
    """
    total = points.count()
    size = points.select(F.size("features")).first()
    if size is None:
        return points.select("point", F.lit(None).cast("double").alias("reach"), F.array().cast(_NEAR).alias("near"))
    count = min(total // box, MOST_BOXES)
    share = min(max(SAMPLE, 12 * count) / total, 1.0)
    sample = points.where(F.pmod(F.xxhash64("features"), F.lit(1 << 30)) < int(share * (1 << 30))).select("features").toArrow()
    cuts = Boxes.around(_features(sample), count)
    placed = materialize(points.mapInArrow(_place(cuts), f"{_POINT}, box bigint"), "boxed-points")
    sides = [F.min(F.col("features")[i]) for i in range(size[0])] + [F.max(F.col("features")[i]) for i in range(size[0])]
    boxes = placed.groupBy("box").agg(F.count("*").alias("size"), F.array(*sides).alias("sides")).toPandas().set_index("box")
    parts = np.zeros(2**cuts.depth, int)
    parts[boxes.index] = np.ceil(boxes["size"] / (2 * box)).astype(int)
    low, high = np.full((len(parts), size[0]), np.inf), np.full((len(parts), size[0]), -np.inf)
    both = np.array(boxes["sides"].tolist()).reshape(-1, 2 * size[0])
    low[boxes.index], high[boxes.index] = both[:, : size[0]], both[:, size[0] :]
    several = [(int(i), int(parts[i])) for i in np.flatnonzero(parts > 1)]
    counts = F.broadcast(points.sparkSession.createDataFrame(several, "box bigint, parts int"))
    part = F.pmod(F.xxhash64("point"), F.coalesce("parts", F.lit(1))).cast("bigint")
    held = placed.join(counts, "box", "left").select("point", "features", "box", part.alias("part"))
    asked = (
        held.groupBy("box", "part").applyInArrow(_bound(k), f"{_POINT}, box bigint, part bigint, bound double")
        .mapInArrow(_spread(low, high, parts), f"{_POINT}, bound double, box bigint, part bigint")
    )
    found = asked.groupBy("box", "part").cogroup(held.groupBy("box", "part")).applyInArrow(_search(k), f"point bigint, near {_NEAR}")
    near = _dealt(found, "point", total).groupBy("point").agg(F.sort_array(F.flatten(F.collect_list("near"))).alias("near"))
    return near.withColumn("reach", F.element_at("near", F.least(F.lit(k), F.size("near")))["distance"]).select(
        "point", "reach", F.filter("near", lambda x: x["distance"] <= F.col("reach")).alias("near")
    )


def outlier_factors(rows: DataFrame, k: int = 20, box: int = BOX) -> DataFrame:
    """``features`` and the outlier ``factor`` of each distinct array of features in ``rows``.

    There are no rows if all features are equal.
    """
    distinct = rows.select("features").distinct().select(F.monotonically_increasing_id().alias("point"), "features")
    points = materialize(distinct, "distinct-points")
    near = materialize(nearest_points(points, k, box), "nearest-points")
    links = near.select("point", F.explode("near").alias("link")).select("point", "link.*")
    total = points.count()

    def with_other(values: DataFrame) -> DataFrame:
        """The links with a value of their other point. Tasks hold one value for each point, and the many links pass by unsorted."""
        return _dealt(links, "other", total).join(_dealt(values, "other", total).hint("shuffle_hash"), "other")

    reach = near.select(F.col("point").alias("other"), F.col("reach").alias("other_reach"))
    density = materialize(
        with_other(reach).groupBy("point").agg((1 / F.avg(F.greatest("distance", "other_reach"))).alias("density")), "point-densities"
    )
    around = density.select(F.col("point").alias("other"), F.col("density").alias("other_density"))
    factors = with_other(around).groupBy("point").agg(F.avg("other_density").alias("around")).join(density, "point")
    return factors.join(points, "point").select("features", (F.col("around") / F.col("density")).alias("factor"))
