"""Connected components of a large graph, by rounds of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.workspace import materialize


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the least node among u and all its neighbours as ``least``."""
    least = links.groupBy("u").agg(F.min("v").alias("found")).select("u", F.least("u", "found").alias("least"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for all nodes of the links ``u``, ``v``.

    Each round links nodes to the least neighbour of their neighbours, once looking
    at larger and once at smaller nodes, until every component is a star around its least
    node (Kiveris and others, 2014). This takes about as many rounds as the logarithm of
    the longest path. Nodes are never gathered in one task: a node with very many links
    contributes one minimum and a join. Each round's links are written to the shared
    folder, so a lost executor does not repeat earlier rounds.
    """
    now = materialize(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        smaller = _least_neighbour(larger)
        now = materialize(
            smaller.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(smaller.select("u", F.col("least").alias("v")))
            .where("u <> v")
            .distinct(),
            "links",
        )
