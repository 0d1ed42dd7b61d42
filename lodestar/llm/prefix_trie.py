r"""The trie of conversations: which beginnings they share, and what storing those once would save.

A node stands for a sequence of turns with which at least one conversation begins; its digest is a
hash chained over the turns. Tasks read whole conversations in order, a bounded number of turns
at a time. For each such shard the distinct digests get slots of flat arrays by a minimal perfect
hash, checked against the stored digests, since the hash of an unknown digest is some other's slot.

1. Members are scattered into the slots and counted, and equal nodes of different shards are added up.
2. What a node adds to all nodes above it (itself, if it is a leaf, and saved words) is scattered into
   the slots of the conversation with the smallest id in it. Passing sums from slots to
   parents' slots, deepest first, gives each shard's share of all subtrees, and the shares are added up.

So a beginning that a third of all conversations share is one row per shard, and the number of rounds
doesn't depend on the length of conversations.

Turns are put in order by number, those without one first, and by content where numbers are equal. A null
role or text is empty. Turns without a conversation are left out.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.text_hashing import mix
from lodestar.workspace import materialize

# Turns in a shard, about; a longer conversation is cut.
SHARD = 200_000
ROOT = bytes(16)

_WORD = r"[^\x20\x09-\x0D]+"


class SlotTable:
    """A minimal perfect hash of distinct 16-byte digests, with the digests stored at their slots.

    Digests that are alone at their place in a table of bits are settled; the others try
    again in the next, smaller table. A digest's slot is its rank among all settled ones.
    """

    def __init__(self, digests: np.ndarray):
        """``digests`` has two 64-bit numbers per row; repeated rows share a slot."""
        order = np.lexsort(digests.T)
        new = np.ones(len(digests), bool)
        new[1:] = (digests[order[1:]] != digests[order[:-1]]).any(axis=1)
        left = digests[order[new]]
        self.stored = np.empty_like(left)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        settled = 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = settled + np.cumsum(alone) - 1
            done = alone[place]
            self.stored[slots[place[done]]] = left[done]
            self.levels.append((alone, slots))
            settled += int(done.sum())
            left = left[~done]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] + mix(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.stored)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that are not stored."""
        found = np.full(len(digests), -1)
        left = np.arange(len(digests))
        for level, (alone, slots) in enumerate(self.levels):
            place = self._place(digests[left], level, len(alone))
            hit = alone[place]
            found[left[hit]] = slots[place[hit]]
            left = left[~hit]
        known = found >= 0
        known[known] = (self.stored[found[known]] == digests[known]).all(axis=1)
        return np.where(known, found, -1)


def _digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _binary(digests: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in digests], pa.binary())


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The root and the node after each turn; turns arrive by conversation and in order.

    A row without a turn's digest only names a conversation.
    """
    conversation, node, depth = None, ROOT, 0
    for batch in batches:
        rows = []
        for own, turn, words in zip(*[batch.column(name).to_pylist() for name in ("conv", "turn_digest", "words")], strict=True):
            if own != conversation:
                conversation, node, depth = own, ROOT, 0
                rows.append((own, 0, ROOT, None, 0))
            if turn is not None:
                parent, depth = node, depth + 1
                node = hashlib.blake2b(parent + turn, digest_size=16).digest()
                rows.append((own, depth, node, parent, words))
        columns = zip(*rows) if rows else [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], ["conv", "depth", "node", "parent", "words"]
        )


def _count_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node and shard: members and the smallest of them."""
    for batch in batches:
        if not len(batch):
            continue
        digests = _digests(batch.column("node"))
        table = SlotTable(digests)
        slots = table.slots(digests)
        members = np.bincount(slots, minlength=len(table))
        conversations = batch.column("conv").to_numpy()
        least = np.full(len(table), np.iinfo(np.int64).max)
        np.minimum.at(least, slots, conversations)
        sample = np.zeros(len(table), np.int64)  # any row of the node: they agree on the rest
        sample[slots] = np.arange(len(slots))
        rest = [batch.column(name).take(pa.array(sample)) for name in ("depth", "parent", "words")]
        yield pa.RecordBatch.from_arrays(
            [_binary(table.stored), pa.array(members), pa.array(least), *rest], ["node", "members", "first", "depth", "parent", "words"]
        )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Groups of whole conversations, each with what their rows add to the nodes above.

    Rows arrive by conversation, deepest first. One that is longer than a shard is cut, and the sums of its
    deeper part go to the next row.
    """
    waiting, size = [], 0
    cut, carried = None, np.zeros(2, np.int64)

    def shard(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        added = np.stack([rows["leaf"].to_numpy(), rows["saved"].to_numpy()], axis=1).astype(np.int64)
        if rows["conv"][0].as_py() == cut:
            added[0] += carried
        return rows, added

    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        size += len(batch)
        if size < SHARD:
            continue
        rows = pa.Table.from_batches(waiting)
        others = np.flatnonzero(rows["conv"].to_numpy() != rows["conv"][-1].as_py())
        whole = int(others[-1]) + 1 if len(others) else len(rows)
        own, added = shard(rows.slice(0, whole))
        yield own, added
        cut, carried = (None, carried) if len(others) else (rows["conv"][-1].as_py(), added.sum(axis=0))
        waiting, size = rows.slice(whole).to_batches(), len(rows) - whole
    if size:
        yield shard(pa.Table.from_batches(waiting))


def _sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node and shard with the shard's share of the sums over the node's subtree."""
    for rows, added in _shards(batches):
        digests = _digests(rows["node"])
        table = SlotTable(digests)
        slots = table.slots(digests)
        sums = np.zeros((len(table), 2), np.int64)
        np.add.at(sums, slots, added)
        depth = np.zeros(len(table), np.int64)
        depth[slots] = rows["depth"].to_numpy()
        parents = np.full(len(table), -1)
        parents[slots] = table.slots(_digests(rows["parent"].combine_chunks().fill_null(ROOT)))
        parents[depth == 0] = -1
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            inner = level[parents[level] >= 0]
            np.add.at(sums, parents[inner], sums[inner])
        yield pa.RecordBatch.from_arrays([_binary(table.stored), pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["node", "leaves", "saved"])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids at each node; rows arrive by node and id, and none are gathered."""
    node, digest = None, None
    for batch in batches:
        nodes, hashes = [], []
        for own, conversation in zip(batch.column("node").to_pylist(), batch.column("conv").to_pylist(), strict=True):
            if own == node:
                digest.update(b",%d" % conversation)
                continue
            if node is not None:
                nodes.append(node)
                hashes.append(digest.hexdigest())
            node, digest = own, hashlib.sha256(b"%d" % conversation)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], ["node", "ends"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends"])


def _turn_digest(role: Column, text: Column) -> Column:
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))


def prefix_trie(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    conversations: DataFrame | None = None,
) -> DataFrame:
    """One row per node of the trie of conversations; no rows if there are none.

    ``conversation`` is the smallest id among the node's ``n_convs`` members, ``depth`` its number of turns and
    ``parent_`` + ``conversation`` the smallest id in its parent. ``n_children`` and ``n_leaves`` count the nodes right below it
    and the childless ones in its subtree. ``saved_tokens`` is the number of words that the subtree repeats: for
    each node those of its last text, once for each member but one. ``ends_sha256`` identifies the
    conversations that end at the node: the hash of their ids in ascending order, joined by commas.

    ``conversations`` names, in its first column, conversations to include even without turns. Ids are whole numbers.
    """
    # Written, so that texts are read once and conversations are dealt anew whatever the order of the input.
    own = materialize(
        turns.where(F.col(conversation).isNotNull()).select(
            F.col(conversation).cast("bigint").alias("conv"),
            F.col(turn).alias("turn"),
            _turn_digest(F.col(role), F.col(text)).alias("turn_digest"),
            F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(_WORD)).cast("bigint").alias("words"),
        ),
        "turn-digests",
    )
    if conversations is not None:
        named = conversations.select(F.col(conversations.columns[0]).cast("bigint").alias("conv")).where("conv IS NOT NULL").distinct()
        own = own.unionByName(materialize(named.join(own, "conv", "left_anti"), "without-turns"), allowMissingColumns=True)
    ordered = own.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "turn_digest")
    prefixes = materialize(ordered.mapInArrow(_chain, "conv bigint, depth bigint, node binary, parent binary, words bigint"), "prefixes")

    nodes = materialize(
        prefixes.mapInArrow(_count_members, "node binary, members bigint, first bigint, depth bigint, parent binary, words bigint")
        .groupBy("node")
        .agg(F.sum("members").alias("members"), F.min("first").alias("first"), *[F.first(c).alias(c) for c in ("depth", "parent", "words")]),
        "trie-nodes",
    )
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    counted = materialize(nodes.join(children, "node", "left").withColumn("children", F.coalesce("children", F.lit(0))), "trie-children")

    # A conversation is the first member of the nodes from some depth on, and passes on what they add.
    added = counted.select(
        F.col("first").alias("conv"), "depth", (F.col("children") == 0).cast("bigint").alias("leaf"), ((F.col("members") - 1) * F.col("words")).alias("saved")
    )
    sums = (
        prefixes.drop("words").join(added, ["conv", "depth"], "left")
        .select("conv", "depth", "node", "parent", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("saved", F.lit(0)).alias("saved"))
        .repartition("conv")
        .sortWithinPartitions("conv", F.desc("depth"))
        .mapInArrow(_sum_subtrees, "node binary, leaves bigint, saved bigint")
        .groupBy("node")
        .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    )
    ends = (
        prefixes.groupBy("conv").agg(F.max_by("node", "depth").alias("node"))
        .repartition("node")
        .sortWithinPartitions("node", "conv")
        .mapInArrow(_hash_ends, "node binary, ends string")
    )
    above = nodes.select(F.col("node").alias("parent"), F.col("first").alias("above"))
    return (
        counted.join(sums, "node").join(ends, "node", "left").join(above, "parent", "left")
        .select(
            F.col("first").alias(conversation),
            "depth",
            F.col("above").alias(f"parent_{conversation}"),
            F.col("members").alias("n_convs"),
            F.col("children").alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
