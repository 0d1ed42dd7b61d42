"""Link all vectors whose cosine reaches a limit: an exact range join in a metric space.

The angle between vectors is a metric, and a cosine of 0.9 or more is an angle of at most
``reach``. Pivots, picked where a bounded sample is densest, partition the vectors into cells:

* A *core* holds the vectors within half of ``reach`` of a pivot. By the triangle inequality they are all
  linked to each other, so they are counted and never compared, however many they are.
* All other vectors go to the *shell* of the nearest of the first few pivots.

A vector can have partners in a cell only if its angle to the cell's pivot lies within ``reach`` of
the angles found there, and, for a shell, exceeds that to its own nearest pivot by no more than twice
``reach``. Only then is it copied to the cell. Cells are cut into blocks of bounded size, and
each pair of blocks is compared in a task of its own: in single precision first, and in double where that
leaves a chance. A task reports numbers of links and one group per connected part, never pairs.

Where vectors have no structure at all (independent random directions in many dimensions), no exact join can
rule out much: nearly every shell reaches every other, and work grows with the square of their number.

Vectors that are null or zero, or that hold a null or a component that is not finite, link with nothing.
A shorter vector counts as if zeros followed. Equal vectors are joined as one.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.training_sample import bounded_sample
from lodestar.workspace import materialize

# Vectors in a block at most, about; two blocks are compared in one task.
BLOCK = 8192
SAMPLE = 4096
PIVOTS = 256
# Angles are rounded; copies may be a little too many, but never too few.
SLACK = 1e-6


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """The rows in double precision, scaled to length 1."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _units(column: pa.Array, kind: str) -> np.ndarray:
    return unit_vectors(np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1))


def _name_vectors(kind: str, dimensions: int):
    """Give each usable vector its bytes and a digest of them as ``node``; others get nulls."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            rows = np.zeros((len(lists), dimensions), kind)
            rows[np.arange(dimensions) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            usable = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
            own = [row.tobytes() if good else None for row, good in zip(rows + 0, usable, strict=True)]
            nodes = [vector and hashlib.sha256(vector).digest() for vector in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(nodes, pa.binary()), pa.array(own, pa.binary())], ["id", "node", "vector"]
            )

    return name


def choose_pivots(sample: np.ndarray, reach: float, shells: int, most: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample with the most others within half of ``reach``, each group served once.

    At least ``shells`` are chosen if the sample has as many; beyond that, only those that
    have company.
    """
    near = sample.astype(np.float32) @ sample.astype(np.float32).T >= math.cos(reach / 2)
    np.fill_diagonal(near, True)
    company, free, chosen = near.sum(axis=1), np.ones(len(sample), bool), []
    while free.any() and len(chosen) < most:
        best = int(np.where(free, company, 0).argmax())
        if company[best] < 2 and len(chosen) >= shells:
            break
        chosen.append(best)
        served = near[best] & free
        company = company - near[:, served].sum(axis=1)
        free &= ~served
    return sample[chosen]


@dataclass
class Cells:
    """Cores (one per pivot) and then shells; ``nearest`` and ``farthest`` are angles to the pivot.

    Arrays have one entry per cell; a cell without vectors has no blocks.
    """

    pivots: np.ndarray
    shells: int
    reach: float
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None
    blocks: np.ndarray | None = None

    def place(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Angles to the pivots, and the cell of each vector."""
        angles = np.arccos(np.clip(units @ self.pivots.T, -1, 1))
        closest = angles.argmin(axis=1)
        inside = angles[np.arange(len(units)), closest] <= self.reach / 2 - SLACK
        return angles, np.where(inside, closest, len(self.pivots) + angles[:, : self.shells].argmin(axis=1))

    def pivot_of(self, cells: np.ndarray) -> np.ndarray:
        return np.where(cells < len(self.pivots), cells, cells - len(self.pivots))

    def reached(self, angles: np.ndarray, own: np.ndarray) -> np.ndarray:
        """For each vector and cell, whether the cell may hold partners to compare with."""
        cores = len(self.pivots)
        every = np.concatenate([angles, angles[:, : self.shells]], axis=1)
        found = (every >= self.nearest - self.reach - SLACK) & (every <= self.farthest + self.reach + SLACK)
        closest = angles[:, : self.shells].min(axis=1, keepdims=True)
        found[:, cores:] &= every[:, cores:] <= closest + 2 * self.reach + SLACK
        inside = np.flatnonzero(own < cores)
        found[inside, own[inside]] = False
        return found


def _measure(cells: Cells, kind: str):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                angles, own = cells.place(_units(batch.column("vector"), kind))
                angle = angles[np.arange(len(own)), cells.pivot_of(own)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.astype(np.int32)), pa.array(angle), batch.column("node"), batch.column("copies")],
                    ["cell", "angle", "node", "copies"],
                )

    return measure


def _spread(cells: Cells, kind: str):
    """Copy each vector to every pair of blocks in which it may have a partner."""
    first = np.concatenate([[0], np.cumsum(cells.blocks)])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                rows = batch.slice(at, 1024)
                angles, own = cells.place(_units(rows.column("vector"), kind))
                digests = np.array([int.from_bytes(node[:4]) for node in rows.column("node").to_pylist()])
                block = first[own] + digests % cells.blocks[own]
                row, cell = np.nonzero(cells.reached(angles, own))
                count = cells.blocks[cell]
                row = np.repeat(row, count)
                other = np.repeat(first[cell] + count - np.cumsum(count), count) + np.arange(count.sum())
                pair = np.sort(np.stack([block[row], other]), axis=0).astype(np.int64)
                taken = [rows.column(name).take(pa.array(row)) for name in ("node", "copies", "vector")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair[0]), pa.array(pair[1]), pa.array(block[row].astype(np.int64)), *taken],
                    ["one", "other", "block", "node", "copies", "vector"],
                )

    return spread


def linked_parts(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each connected part of a matrix of links between rows and columns."""
    open_rows, open_columns = linked.any(axis=1), linked.any(axis=0)
    for start in np.flatnonzero(open_rows):
        if not open_rows[start]:
            continue
        rows, columns, front = [], [], np.array([start])
        while len(front):
            open_rows[front] = False
            rows.append(front)
            met = np.flatnonzero(linked[front].any(axis=0) & open_columns)
            open_columns[met] = False
            columns.append(met)
            front = np.flatnonzero(linked[:, met].any(axis=1) & open_rows)
        yield np.concatenate(rows), np.concatenate(columns)


def _compare(similarity: float, kind: str):
    """Links between two blocks: for each linked vector their number, and the least node of its part."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block = table["block"].to_numpy()
        left = np.flatnonzero(block == table["one"][0].as_py())
        right = np.flatnonzero(block == table["other"][0].as_py())
        same = table["one"][0] == table["other"][0]
        nodes, links, parts = [], [], []
        if len(left) and len(right):
            units = _units(table["vector"].combine_chunks(), kind)
            short = units.astype(np.float32)
            linked = np.zeros((len(left), len(right)), bool)
            for at in range(0, len(left), 1024):
                rows = left[at : at + 1024]
                likely = short[rows] @ short[right].T >= similarity - 1e-4
                if same:
                    likely[np.arange(len(rows)), at + np.arange(len(rows))] = False
                some, others = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
                exact = units[rows[some]] @ units[right[others]].T >= similarity
                linked[np.ix_(at + some, others)] = exact & likely[np.ix_(some, others)]
            names, copies = table["node"].to_pylist(), table["copies"].to_numpy()
            for rows, columns in linked_parts(linked):
                least = min(names[i] for i in (*left[rows], *right[columns]))
                between = linked[np.ix_(rows, columns)]
                sides = [(left[rows], between @ copies[right[columns]])]
                if not same:
                    sides.append((right[columns], between.T @ copies[left[rows]]))
                for members, counts in sides:
                    nodes += [names[i] for i in members]
                    links += counts.tolist()
                    parts += [least] * len(members)
        return pa.table([pa.array(nodes, pa.binary()), pa.array(links, pa.int64()), pa.array(parts, pa.binary())], ["u", "links", "v"])

    return compare


def _links(vectors: DataFrame, kind: str, similarity: float, block: int) -> DataFrame:
    """``u``, a number of ``links`` and a node ``v`` of the same component, for linked vectors.

    ``vectors`` has ``node``, ``vector`` and ``copies``, each vector once.
    """
    reach = math.acos(similarity)
    sample = bounded_sample(vectors, SAMPLE, ["node"]).select("vector").orderBy("vector").toPandas()["vector"]
    if not len(sample):
        return vectors.select(F.col("node").alias("u"), F.col("copies").alias("links"), F.col("node").alias("v"))
    shells = min(math.ceil(vectors.count() / block), PIVOTS)
    pivots = choose_pivots(_units(pa.array(sample, pa.binary()), kind), reach, shells)
    cells = Cells(pivots, min(shells, len(pivots)), reach)
    placed = vectors.mapInArrow(_measure(cells, kind), "cell int, angle double, node binary, copies bigint")
    # At most two rows per pivot.
    found = placed.groupBy("cell").agg(
        F.count("*").alias("size"), F.min("angle").alias("near"), F.max("angle").alias("far"), F.sum("copies").alias("copies"), F.min("node").alias("least")
    )
    found = found.toPandas().set_index("cell").reindex(range(len(pivots) + cells.shells))
    # No angle is in reach of a cell without vectors.
    cells.nearest, cells.farthest = found["near"].fillna(np.inf).to_numpy(), found["far"].fillna(-np.inf).to_numpy()
    cells.blocks = np.ceil(found["size"].fillna(0).to_numpy() / block).astype(np.int64)
    compared = (
        vectors.mapInArrow(_spread(cells, kind), "one bigint, other bigint, block bigint, node binary, copies bigint, vector binary")
        .groupBy("one", "other")
        .applyInArrow(_compare(similarity, kind), "u binary, links bigint, v binary")
    )
    cores = [(int(i), int(row["copies"]), bytes(row["least"])) for i, row in found.iloc[: len(pivots)].dropna().iterrows()]
    if not cores:
        return compared
    core = F.broadcast(vectors.sparkSession.createDataFrame(cores, "cell int, all bigint, v binary"))
    within = placed.join(core, "cell").select(F.col("node").alias("u"), (F.col("all") - F.col("copies")).alias("links"), "v")
    return compared.unionByName(within.where("links > 0"))


def link_similar_vectors(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", similarity: float = 0.9, block: int = BLOCK
) -> DataFrame:
    """One row per row of ``vectors``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with a cosine of at least ``similarity`` (above 0), and
    ``component_id`` is the smallest id that links lead to, the row's own included; null ids count as larger
    than any other. ``kept`` marks the rows that have that id.
    """
    kind = "f4" if vectors.schema[vector].dataType.elementType.simpleString() == "float" else "f8"
    lists = vectors.select(F.col(key).alias("id"), F.col(vector).cast(f"array<{'float' if kind == 'f4' else 'double'}>").alias("vector"))
    dimensions = lists.agg(F.max(F.size("vector"))).first()[0] or 0
    id_type = vectors.schema[key].dataType.simpleString()
    rows = materialize(
        lists.mapInArrow(_name_vectors(kind, max(dimensions, 1)), f"id {id_type}, node binary, vector binary"), "named-vectors"
    )
    distinct = materialize(
        rows.where("node IS NOT NULL").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("least_id")),
        "distinct-vectors",
    )
    links = materialize(_links(distinct.select("node", "vector", "copies"), kind, similarity, block), "vector-links")
    near = links.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("near"))
    components = connected_components(links.select("u", "v"))
    labelled = materialize(
        distinct.select("node", "copies", "least_id")
        .join(near, "node", "left")
        .join(components, "node", "left")
        .select("node", "least_id", F.coalesce("component", "node").alias("component"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links")),
        "vector-components",
    )
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = labelled.join(least, "component").select("node", "links", "component_id")
    component_id = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(key),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )
