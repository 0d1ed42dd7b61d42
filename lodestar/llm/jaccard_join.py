"""Join documents whose sets of word n-grams are similar, by chosen paths.

A document is the set of its runs of five words (shingles); two documents are linked if
the Jaccard similarity of their sets is at least ``similarity``. Documents with equal sets
are one class from the start and are joined as one.

A run sorts sets into buckets along chosen paths (Christiani and Pagh, 2017). Each set
picks a few of its shingles by a random function that all sets share, so similar sets
tend to pick the same one and meet in its bucket. Buckets that are still large, such as
those of a widespread passage, are split again by further shingles picked in the same
way. Near copies of each other would mostly stay together, so their buckets are left whole.
Runs are repeated until a linked pair meets at least once with the wanted ``recall``.

In the final buckets, short sketches of the sets rule out most pairs, and the remaining
ones are compared shingle by shingle. Large buckets are compared block against block in
separate tasks. Each pair counts in one bucket only, the largest that both sets are in, so
``links`` is exact for the pairs found. Pairs are never written
out: a bucket reports the number of links of each set and a star of links per group.

Null and empty texts have the empty set, and are copies of each other. A text of fewer
than five words is one shingle. Words are runs of letters and digits; ASCII capitals count as small letters.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.text_hashing import hash_shingles, hash_words, mix, text_blocks
from lodestar.workspace import materialize

# A bucket with more sets than this is split along the path, as long as that at least halves its pairs.
BUCKET = 256
# Buckets that stay larger than this are compared in blocks of about so many sets.
BLOCK = 1024
# Shingles on a path at most.
DEPTH = 3
SKETCH = 128


def runs_needed(recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair just similar enough has met with probability ``recall``.

    At every split such a pair shares one picked shingle on average; the numbers of
    shared ones follow a Poisson law.
    """
    meeting = 1.0
    for _ in range(depth):
        meeting = 1 - math.exp(-meeting)
    return math.ceil(math.log(1 - recall) / math.log(1 - meeting))


def first_ends(runs: int) -> np.ndarray:
    """Where the path of each run begins."""
    return mix(np.arange(1, runs + 1, dtype=np.uint64))


def extend_paths(shingles: np.ndarray, ends: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that one set reaches by one more shingle from ``ends``, and the index of the end before each."""
    if not len(shingles):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    limit = np.uint64(min(2.0**64 / (similarity * len(shingles)), 2.0**64 - 2048))
    path, shingle = np.nonzero(mix(shingles[None, :] ^ ends[:, None]) <= limit)
    return path, mix(ends[path] * np.uint64(3) + shingles[shingle])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One byte for each of 128 parts of the hash range: the least shingle there, 0 if none."""
    parts = (shingles >> np.uint64(57)).astype(np.int64)  # shingles are sorted
    used, first = np.unique(parts, return_index=True)
    out = np.zeros(SKETCH, np.uint8)
    out[used] = 1 + (mix(shingles[first]) % np.uint64(255)).astype(np.uint8)
    return out


def _describe(similarity: float, runs: int, words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        described = set()  # only the first of equal sets in a task brings their content
        starts = first_ends(runs)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                found = hash_shingles(hash_words(data, offsets), words)
                prints, sets, sketches, buckets = [], [], [], []
                for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True):
                    own = np.unique(found.hashes[a:b])
                    name = np.array([own.sum(), mix(own).sum()], np.uint64).tobytes()
                    prints.append(name)
                    new = name not in described
                    described.add(name)
                    # Comparing needs no more than 32 bits of a shingle's hash.
                    sets.append(np.unique((own >> np.uint64(20)).astype(np.uint32)).tobytes() if new else None)
                    sketches.append(sketch(own).tobytes() if new else None)
                    buckets.append(np.unique(extend_paths(own, starts, similarity)[1]).view(np.int64) if new else None)
                size = len(prints)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, size),
                        batch.column("text_hash").slice(first, size),
                        pa.array(prints, pa.binary()),
                        pa.array(sets, pa.binary()),
                        pa.array(sketches, pa.binary()),
                        pa.array(buckets, pa.list_(pa.int64())),
                    ],
                    ["id", "text_hash", "set", "shingles", "sketch", "buckets"],
                )

    return describe


def _follow(similarity: float):
    """The rest of each set's paths from the buckets ``ends``: ``level``, ``parent`` and ``bucket``."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, levels, parents, buckets = ([np.zeros(0, kind)] for kind in (np.int64, np.int32, np.uint64, np.uint64))
            for row in range(len(batch)):
                shingles = np.frombuffer(batch.column("shingles")[row].as_buffer(), np.uint32).astype(np.uint64)
                ends = batch.column("ends")[row].values.to_numpy().view(np.uint64)
                for level in range(2, DEPTH + 1):
                    path, found = extend_paths(shingles, ends, similarity)
                    rows.append(np.full(len(found), row))
                    levels.append(np.full(len(found), level, np.int32))
                    parents.append(ends[path])
                    buckets.append(found)
                    ends = found
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("set").take(pa.array(np.concatenate(rows))),
                    pa.array(np.concatenate(levels)),
                    pa.array(np.concatenate(parents).view(np.int64)),
                    pa.array(np.concatenate(buckets).view(np.int64)),
                ],
                ["set", "level", "parent", "bucket"],
            )

    return follow


def _final_buckets(described: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``set``, ``bucket`` and its ``size`` for the buckets in which sets are compared."""
    inside = sets.select("set", F.explode("buckets").alias("bucket"))
    sizes = materialize(inside.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    final = inside.join(sizes.where(F.col("size") <= BUCKET), "bucket").select("set", "bucket", "size")
    # Large buckets are few. As a table of their own they have a known size, by which Spark
    # chooses whether to send them to all tasks.
    large = materialize(sizes.where(F.col("size") > BUCKET), "large-buckets")
    if large.isEmpty():
        return final
    inside = materialize(inside.join(large, "bucket").select("set", "bucket", "size"), "large-bucket-sets")
    # Only sets in large buckets leave their task with their shingles.
    paths = materialize(
        described.where("shingles IS NOT NULL").select("set", "shingles", F.explode("buckets").alias("bucket"))
        .join(large.select("bucket"), "bucket")
        .groupBy("set").agg(F.first("shingles").alias("shingles"), F.collect_set("bucket").alias("ends"))
        .mapInArrow(_follow(similarity), "set binary, level int, parent bigint, bucket bigint"),
        "longer-paths",
    )
    for level in range(2, DEPTH + 1):
        parts = paths.where(F.col("level") == level)
        sizes = materialize(parts.groupBy("parent", "bucket").agg(F.count("*").alias("part")).where("part > 1"), "buckets")
        left = sizes.groupBy(F.col("parent").alias("bucket")).agg(F.sum(F.col("part") * F.col("part")).alias("pairs"))
        splits = F.coalesce("pairs", F.lit(0)) * 2 <= F.col("size") * F.col("size")
        large = materialize(large.join(left, "bucket", "left").select("bucket", splits.alias("splits")), "large-buckets")
        final = final.unionByName(inside.join(large.where("NOT splits").select("bucket"), "bucket"))
        sizes = materialize(
            sizes.join(large.where("splits").select(F.col("bucket").alias("parent")), "parent").select("bucket", F.col("part").alias("size")), "buckets"
        )
        done = sizes if level == DEPTH else sizes.where(F.col("size") <= BUCKET)
        final = final.unionByName(parts.join(done, "bucket").select("set", "bucket", "size"))
        large = materialize(sizes.where(F.col("size") > BUCKET), "large-buckets")
        if level == DEPTH or large.isEmpty():
            return final
        inside = parts.join(large, "bucket").select("set", "bucket", "size")
    return final


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every two sets."""
    if len(sets) == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), common], [common, len(sets[1])]])
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows, columns = rows[shared], np.unique(columns[shared], return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        a, b = np.searchsorted(columns, [first, first + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[rows[a:b], columns[a:b] - first] = 1
        total += held @ held.T
    return total


def _joined(values: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(len(values), width)


def _likely_links(members: pa.StructArray, bucket: int, one_block: bool, similarity: float) -> np.ndarray:
    """Which members may be linked to which later ones by their sketches, and are judged in this bucket."""
    sketches = _joined(members.field("sketch"), "u1", SKETCH)
    side = members.field("side").to_numpy()
    lists = members.field("buckets").to_pylist()  # all in the same order
    buckets = np.full((len(lists), max(map(len, lists))), bucket)
    for row, own in enumerate(lists):
        buckets[row, : len(own)] = own
    home = buckets[:, 0]
    pairs = np.zeros((len(members), len(members)), bool)
    for left in range(len(members) - 1):
        wanted = np.ones(len(members) - left - 1, bool) if one_block else side[left + 1 :] != side[left]
        if home[left] != bucket:
            wanted &= home[left + 1 :] != home[left]
        others = left + 1 + np.flatnonzero(wanted)
        theirs = sketches[others]
        used = ((theirs | sketches[left]) != 0).sum(axis=1)
        equal = ((theirs == sketches[left]) & (sketches[left] != 0)).sum(axis=1)
        # Five standard deviations below the wanted similarity no linked pair is to be expected.
        least = similarity - 5 * np.sqrt(similarity * (1 - similarity) / np.maximum(used, 1))
        likely = others[equal >= least * used]
        # Pairs that also share an earlier bucket are judged there.
        earlier = lists[left][: lists[left].index(bucket)]
        pairs[left, likely[~np.isin(buckets[likely], earlier).any(axis=1)]] = True
    return pairs


def _sift(similarity: float):
    """Reduce each bucket to the sets that have a likely partner in it."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row in range(len(batch)):
                members = batch.column("members")[row].values
                one_block = batch.column("one")[row].as_py() == batch.column("other")[row].as_py()
                pairs = _likely_links(members, batch.column("bucket")[row].as_py(), one_block, similarity)
                chosen = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
                if len(chosen):
                    rows.append(np.full(len(chosen), row))
                    found.append(members.take(pa.array(chosen)))
            if rows:
                at = pa.array(np.concatenate(rows))
                names = ["bucket", "one", "other"]
                columns = [batch.column(name).take(at) for name in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.concat_arrays(found)], [*names, "member"])

    return sift


def _judge(similarity: float):
    """Compare the sets of each bucket; give each linked set its number of links and its group's least set."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, links, groups = [], [], []
            for row in range(len(batch)):
                members = batch.column("members")[row].values
                one_block = batch.column("one")[row].as_py() == batch.column("other")[row].as_py()
                linked = _likely_links(members, batch.column("bucket")[row].as_py(), one_block, similarity)
                if not linked.any():
                    continue
                sets = [np.frombuffer(s.as_buffer(), np.uint32) for s in members.field("shingles")]
                sizes = np.array([len(s) for s in sets])
                for i, common in enumerate(_overlaps(sets)):
                    linked[i] &= common >= similarity * (sizes[i] + sizes - common) - 1e-6
                linked |= linked.T
                weights = members.field("copies").to_numpy()
                count = [int(weights[others].sum()) for others in linked]
                own = members.field("set").to_pylist()
                by_rank = sorted(range(len(own)), key=own.__getitem__)
                group, before = np.argsort(by_rank), None
                while before is None or (group != before).any():  # spread the least name along the links
                    before = group
                    group = np.array([group[others].min(initial=group[i]) for i, others in enumerate(linked)])
                for i in np.flatnonzero(count):
                    names.append(own[i])
                    links.append(count[i])
                    groups.append(own[by_rank[group[i]]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), pa.array(links, pa.int64()), pa.array(groups, pa.binary())], ["u", "links", "v"]
            )

    return judge


def _links(described: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``u``, its number of ``links`` in a bucket and the least set ``v`` of its group there."""
    buckets = _final_buckets(described, sets, similarity)
    # The largest bucket comes first: most pairs of near copies are judged there, and passed over in all others.
    order = F.struct((-F.col("size")).alias("order"), "bucket", "size")
    own = buckets.groupBy("set").agg(F.array_sort(F.collect_list(order)).alias("found"))
    blocks = F.ceil(F.col("at.size") / F.lit(BLOCK)).cast("int")
    side = F.when(blocks > 1, F.pmod(F.xxhash64("set"), blocks).cast("int")).otherwise(0)
    placed = (
        own.join(sets.select("set", "sketch", "copies"), "set")
        .select("*", F.col("found.bucket").alias("buckets"), F.explode("found").alias("at"))
        .withColumn("side", side)
        .select(
            F.col("at.bucket").alias("bucket"),
            F.struct("set", "copies", "sketch", "side", "buckets").alias("member"),
            F.explode(F.sequence(F.lit(0), blocks - 1)).alias("facing"),
        )
        .select(
            "bucket", F.least("member.side", "facing").alias("one"), F.greatest("member.side", "facing").alias("other"), "member"
        )
    )
    kind = placed.schema["member"].dataType.simpleString()
    likely = (
        placed.groupBy("bucket", "one", "other")
        .agg(F.collect_list("member").alias("members"))
        .where(F.size("members") > 1)
        .mapInArrow(_sift(similarity), f"bucket bigint, one int, other int, member {kind}")
    )
    likely = materialize(likely, "likely-links")
    shingles = described.groupBy("set").agg(F.first("shingles", ignorenulls=True).alias("shingles"))
    full = likely.select("bucket", "one", "other", "member.*").join(shingles, "set")
    return (
        full.groupBy("bucket", "one", "other")
        .agg(F.collect_list(F.struct("set", "copies", "sketch", "side", "buckets", "shingles")).alias("members"))
        .mapInArrow(_judge(similarity), "u binary, links bigint, v binary")
    )


def _classes(docs: DataFrame, text: str, key: str, similarity: float, recall: float, words: int) -> DataFrame:
    """``id``, ``text_hash``, ``class_id``, ``links`` and the class's kept row of each document."""
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    described = materialize(
        texts.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
            _describe(similarity, runs_needed(recall), words),
            f"id {kind}, text_hash bigint, set binary, shingles binary, sketch binary, buckets array<bigint>",
        ),
        "shingle-sets",
    )
    # A null id counts as larger than any other.
    first = F.min(F.struct(F.col("id").isNull().alias("blank"), "id", "text_hash"))
    content = [F.first(name, ignorenulls=True).alias(name) for name in ("sketch", "buckets")]
    sets = materialize(described.groupBy("set").agg(F.count("*").alias("copies"), first.alias("first"), *content), "sets")
    links = materialize(_links(described, sets, similarity), "set-links")
    components = connected_components(links.select("u", "v"))
    near = links.groupBy(F.col("u").alias("set")).agg(F.sum("links").alias("near"))
    labelled = materialize(
        sets.join(components.withColumnRenamed("node", "set"), "set", "left").join(near, "set", "left")
        .select(
            "set", "first", F.coalesce("component", "set").alias("class"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links")
        ),
        "set-classes",
    )
    kept = labelled.groupBy("class").agg(F.min("first").alias("kept"))
    return described.select("id", "text_hash", "set").join(labelled.join(kept, "class").select("set", "links", "kept"), "set")


def near_duplicate_classes(
    docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = 0.8, recall: float = 0.99, words: int = 5
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``class_id`` and ``links``.

    ``class_id`` is the smallest id of all documents linked directly or through others, and
    ``links`` the number of other documents that are similar to this one, copies included.
    """
    classes = _classes(docs, text, key, similarity, recall, words)
    return classes.select(F.col("id").alias(key), F.col("kept.id").alias("class_id"), "links")


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = 0.8, recall: float = 0.99, words: int = 5
) -> DataFrame:
    """One row of ``docs`` per class, that with the smallest id, with all columns as they are."""
    classes = _classes(docs, text, key, similarity, recall, words)
    keepers = materialize(
        classes.where(F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("text_hash") == F.col("kept.text_hash")))
        .groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_keep"))
        .agg(F.count("*").alias("rows")),
        "kept-documents",
    )
    marked = docs.withColumn("_hash", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    kept = marked.join(keepers, marked[key].eqNullSafe(keepers["_id"]) & (marked["_hash"] == keepers["_keep"]), "left_semi")
    if not keepers.where("rows > 1").isEmpty():
        # Only rows that repeat both id and text are left to thin out.
        kept = kept.dropDuplicates([key, "_hash"])
    return kept.select(*docs.columns)
