"""How much each feature of a house adds to the price that the model gives it.

On a house's way through a tree, each split changes the mean price of the sales that are left.
The change is put down to the feature that the split tests (Saabas, 2014). All houses in a leaf
came the same way, so the changes are added up once per leaf, and a house only looks up its leaves.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.price_ranges import add_leaves
from lodestar.schemas import HOUSE_FEATURES


def leaf_changes(model: PipelineModel) -> tuple[float, list[list[list[float]]]]:
    """The mean price at the trees' roots, and ``changes[tree][leaf][feature]``."""
    roots, changes = [], []
    for tree in model.stages[-1].trees:
        root = tree._call_java("rootNode")
        roots.append(root.prediction())
        leaves, waiting = [], [(root, [0.0] * len(HOUSE_FEATURES))]
        while waiting:  # leaves are numbered from left to right
            node, so_far = waiting.pop()
            if node.subtreeDepth() == 0:
                leaves.append(so_far)
                continue
            feature = node.split().featureIndex()
            for child in (node.rightChild(), node.leftChild()):
                own = list(so_far)
                own[feature] += child.prediction() - node.prediction()
                waiting.append((child, own))
        changes.append(leaves)
    return sum(roots) / len(roots), changes


def explain_prices(houses: DataFrame, model: PipelineModel, carried: list[str]) -> DataFrame:
    """One row per house and feature: the columns ``carried``, ``feature``, ``value``, ``contribution``, ``base`` and ``prediction``.

    ``base`` and the contributions of a house add up to its ``prediction``. A feature that no split on
    the house's way tests contributes 0.
    """
    base, changes = leaf_changes(model)
    known = F.lit(changes).cast("array<array<array<double>>>")
    placed = add_leaves(houses, model, keep_prediction=True).withColumn(
        "_changes", F.transform("_leaves", lambda leaf, tree: F.get(F.get(known, tree), leaf))
    )

    def contribution(feature: int):
        return F.aggregate("_changes", F.lit(0.0), lambda total, own: total + own[feature]) / len(changes)

    reasons = [
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"), contribution(i).alias("contribution"))
        for i, name in enumerate(HOUSE_FEATURES)
    ]
    return placed.select(*carried, F.inline(F.array(*reasons)), F.lit(base).alias("base"), "prediction")
