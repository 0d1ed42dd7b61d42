"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments, and an index maps the value of each segment to the
codes that hold it. A search looks up all values that differ from the query's in r bits,
in every segment, for r = 0, 1, 2 and so on. Two codes at distance d agree in some segment
up to d / segments bits, so after radius r every code nearer than segments * (r + 1) has
been seen. A query is done when its k-th neighbour is that near; only the others go on
(Norouzi, Punjani and Fleet, 2014).

Equal codes are searched once, and only the k + 1 smallest ids of a code can matter, so a
code held by a third of all rows costs no more than any other. Ties in distance go to the
smaller id. Rows without a vector or an id are neither found nor searched.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.workspace import materialize

CODE_BITS = 64


def sign_code(vector: Column) -> Column:
    """A 64-bit code of a vector: the signs of its components, taken together every 64th."""
    signs = F.transform(
        F.sequence(F.lit(0), F.lit(CODE_BITS - 1)),
        lambda bit: F.aggregate(
            F.filter(vector, lambda _, i: i % CODE_BITS == bit), F.lit(0.0), lambda total, x: total + F.coalesce(x.cast("double"), F.lit(0.0))
        )
        > 0,
    )
    return F.when(
        vector.isNotNull(),
        F.aggregate(signs, F.lit(0).cast("bigint"), lambda code, sign: F.shiftleft(code, 1).bitwiseOR(sign.cast("bigint"))),
    )


def _segments(code: Column, width: int) -> list[Column]:
    mask = F.lit((1 << width) - 1).cast("bigint")
    return [F.shiftrightunsigned(code, low).bitwiseAND(mask) for low in range(0, CODE_BITS, width)]


def _nearest(found: DataFrame, by: str, size: int, order: list[str]) -> DataFrame:
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
    return ranked.where(F.col("rank") <= size)


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``neighbour_id`` and ``distance`` of the k nearest other rows.

    ``rows`` and ``queries`` have ``id`` and ``code``. A query that is among the rows is not
    its own neighbour. With k other rows or fewer, all are returned.
    """
    known = rows.where("id IS NOT NULL AND code IS NOT NULL").select("id", "code").distinct()
    ids = materialize(_nearest(known, "code", k + 1, ["id"]).select("code", "id"), "code-ids")
    codes = ids.groupBy("code").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    asked = materialize(queries.where("id IS NOT NULL AND code IS NOT NULL").select("id", "code").distinct(), "queries")
    total = codes.count()
    # Segments about as wide as the logarithm of the number of codes keep the buckets short.
    width = min(max(round(math.log2(max(total, 2))), 8), 16)
    count = math.ceil(CODE_BITS / width)
    index = materialize(
        codes.select("*", F.posexplode(F.array(*_segments(F.col("code"), width))).alias("segment", "value")), "segment-index"
    )
    flips = codes.sparkSession.range(1 << width).select(F.col("id").alias("flip"), F.bit_count("id").alias("radius"))
    active = asked.select(F.col("code").alias("query")).distinct()
    best, done = None, None
    for radius in range(width + 1):
        probes = (
            active.select("query", F.posexplode(F.array(*_segments(F.col("query"), width))).alias("segment", "own"))
            .withColumn("radius", F.lit(radius))
            .join(F.broadcast(flips.where(F.col("radius") == radius)), "radius")
            .select("query", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
        )
        apart = F.col("query").bitwiseXOR(F.col("code"))
        # A pair counts where its segments differ least, the first such segment, so it is met once.
        place = F.array_min(F.array(*[F.struct(F.bit_count(x), F.lit(i)) for i, x in enumerate(_segments(apart, width))]))
        met = (
            probes.join(index, ["segment", "value"])
            .where(place == F.struct(F.lit(radius), F.col("segment")))
            .select("query", "code", F.bit_count(apart).alias("distance"), "first_id", "copies")
        )
        if best is not None:
            met = met.unionByName(best.join(active, "query", "left_semi"))
        best = materialize(_nearest(met, "query", k + 1, ["distance", "first_id"]).drop("rank"), "nearest-codes")
        seen = count * (radius + 1) - 1
        covered = best.where(F.col("distance") <= seen).groupBy("query").agg(F.sum("copies").alias("near")).where(F.col("near") > k)
        finished = best.join(covered, "query", "left_semi")
        done = finished if done is None else done.unionByName(finished)
        active = materialize(active.join(covered, "query", "left_anti"), "open-queries")
        if active.isEmpty():
            break
    else:
        done = done.unionByName(best.join(active, "query", "left_semi"))
    found = _nearest(
        done.select("query", "code", "distance").join(ids, "code").select("query", "distance", F.col("id").alias("neighbour_id")),
        "query", k + 1, ["distance", "neighbour_id"],
    ).drop("rank")
    answers = asked.withColumnRenamed("id", "query_id").join(found.withColumnRenamed("query", "code"), "code").where("query_id <> neighbour_id")
    return _nearest(answers, "query_id", k, ["distance", "neighbour_id"]).select("query_id", "rank", "neighbour_id", "distance")
