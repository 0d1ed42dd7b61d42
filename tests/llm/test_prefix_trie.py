"""The prefix trie against nested dictionaries of whole turns."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from lodestar.llm import prefix_trie


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for key, turns in conversations.items():
        ends[tuple(turns)].append(key)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(own) - 1) * words
    return sorted(
        (
            min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children.get(node, ())), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, ())))).encode()).hexdigest(),
        )
        for node, own in members.items()
    )


def test_trie_matches_brute_force(spark):
    """Made-up chats with few different turns; rows come in any order, and some are odd."""
    random_, turns = random.Random(2), [("user", "hello there"), ("assistant", "hello"), ("", ""), ("user", " a\tb\nc "), ("use", "rhello there")]
    conversations = {i * 7: random_.choices(turns[: 2 + i % 4], k=random_.randint(1, 6)) for i in range(120)}
    conversations |= {5: [turns[0]] * 40, 11: []}
    rows = [(key, place, role or None, text or None, "x") for key, own in conversations.items() for place, (role, text) in enumerate(own)]
    # A turn without a number comes first, and one without a conversation doesn't count.
    conversations[3] = [turns[0], turns[1]]
    rows += [(3, 0, *turns[1], "x"), (3, None, *turns[0], "x"), (None, 0, *turns[0], "x")]
    random_.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, node string")
    named = spark.createDataFrame([(11,), (3,), (None,)], "id bigint")
    found = prefix_trie.prefix_trie(frame, conversations=named).fillna(-1, ["parent_conv_id"])
    assert sorted(map(tuple, found.collect())) == brute_force(conversations)
    assert prefix_trie.prefix_trie(frame.limit(0)).count() == 0
    repeated = prefix_trie.prefix_trie(frame.where("conv_id = 0").unionByName(frame.where("conv_id = 0")))
    assert repeated.count() == 2 * len(conversations[0]) + 1


def test_shards_may_end_within_a_conversation(monkeypatch):
    conversations = {1: 30, 2: 4, 3: 25, 4: 1}
    nodes = {key: [b"%016d" % (0 if depth < 3 else key * 100 + depth) for depth in range(length + 1)] for key, length in conversations.items()}
    for key in nodes:  # the first three nodes are common to all
        nodes[key][:3] = [prefix_trie.ROOT, b"%016d" % 1, b"%016d" % 2][: len(nodes[key])]
    rows = [
        {"conv": key, "depth": depth, "node": own[depth], "parent": own[depth - 1] if depth else None, "leaf": depth % 2, "saved": key}
        for key, own in nodes.items() for depth in range(len(own) - 1, -1, -1)
    ]
    kinds = pa.schema([("conv", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("leaf", pa.int64()), ("saved", pa.int64())])
    batches = [pa.RecordBatch.from_pylist(rows[i : i + 3], kinds) for i in range(0, len(rows), 3)]
    totals = []
    for size in (7, 1000):
        monkeypatch.setattr(prefix_trie, "SHARD", size)
        sums = Counter()
        for batch in prefix_trie._sum_subtrees(iter(batches)):
            for row in batch.to_pylist():
                sums[row["node"], "leaves"] += row["leaves"]
                sums[row["node"], "saved"] += row["saved"]
        totals.append(sums)
    assert totals[0] == totals[1]
    assert totals[0][prefix_trie.ROOT, "saved"] == sum(row["saved"] for row in rows)


def test_slots_are_distinct_and_strangers_have_none():
    digests = np.random.default_rng(1).integers(0, 1 << 62, (5000, 2)).astype(np.uint64)
    table = prefix_trie.SlotTable(np.concatenate([digests, digests[:100]]))
    assert sorted(table.slots(digests)) == list(range(5000))
    assert (table.slots(digests + np.uint64(1)) == -1).all()
    assert len(prefix_trie.SlotTable(digests[:0])) == 0 and (prefix_trie.SlotTable(digests[:0]).slots(digests[:3]) == -1).all()
