"""Pack tokenised documents into training sequences, neighbours in content together.

Each document becomes a vector: its hashed tokens, projected to a few dimensions. A
Hilbert curve through that space gives one sort key in which near vectors mostly have
near keys. Documents are range-sorted by this key, and each range is packed along the
curve: its tokens form one stream, cut every ``length`` tokens. Only the last sequence
of a range can be short, so padding is about half a sequence per range.

A null text counts as empty; every document, also an empty one, ends with the end token.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.text_hashing import mix
from lodestar.workspace import materialize

DIMENSIONS = 3
CURVE_BITS = 16
# Tokens of one range of the curve, packed by one task; a range pads one sequence at most.
RANGE_TOKENS = 8_000_000

# How byte-level vocabularies split a text before merging bytes to tokens.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# tiktoken's split fails on about a million white-space characters in a row; this is well below.
LONG_BLANK = 100_000
_LONG_BLANK = re.compile(rf"(?<!\s)\s{{{LONG_BLANK}}}")


class ByteTokenizer:
    """The tokenizer of a byte-level BPE vocabulary given as the text of its JSON file.

    tiktoken merges bytes by the same ranks several times as fast as the library the
    file was written for, and with the same ids. Texts that it does not cover go to that
    library: those with an added token such as an end mark, or with endless white space.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        # The file spells the bytes that have no visible character as characters from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(visible)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        model = json.loads(vocabulary)
        added = {token["content"]: token["id"] for token in model.get("added_tokens", [])}
        ranks = {
            bytes(byte_of[c] for c in token): rank for token, rank in model["model"]["vocab"].items() if token not in added
        }
        self.highest_id = max(*ranks.values(), *added.values())
        self._added = list(added)
        self._vocabulary = vocabulary
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self._vocabulary)

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self._added) or len(text) >= LONG_BLANK and _LONG_BLANK.search(text):
            return self._library.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


@lru_cache(maxsize=1)
def byte_tokenizer(vocabulary: str) -> ByteTokenizer:
    return ByteTokenizer(vocabulary)


def hilbert_key(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place of each point (a row of integers of ``bits`` bits) along a Hilbert curve."""
    axes = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    # Undo the turns of the curve from the coarsest cell to the finest (Skilling 2004).
    for bit in range(bits - 1, 0, -1):
        q = np.uint64(1 << bit)
        low = q - one
        for axis in axes:
            turned = (axis & q) != 0
            swap = np.where(turned, np.uint64(0), (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] & np.uint64(1 << bit)) != 0, np.uint64((1 << bit) - 1), np.uint64(0))
    axes ^= flips
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << one | (axis >> np.uint64(bit)) & one
    return key.astype(np.int64)


@lru_cache(maxsize=1)
def _projection(tokens: int) -> np.ndarray:
    """A direction in the small space for each hashed token, the same in every process."""
    hashes = mix(np.arange(tokens * DIMENSIONS, dtype=np.uint64) + np.uint64(1)).reshape(tokens, DIMENSIONS)
    return (hashes.astype(np.float64) / 2.0**63 - 1).astype(np.float32)


def _curve_places(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hilbert key of each document's vector; ``ends`` are its bounds in ``tokens``."""
    sums = np.zeros((len(tokens) + 1, DIMENSIONS))
    np.cumsum(_projection(1 << 16)[tokens & 0xFFFF], axis=0, out=sums[1:])
    vectors = sums[ends[1:]] - sums[ends[:-1]]
    vectors /= np.maximum(np.diff(ends), 1)[:, None]
    # Means of many tokens lie close to the middle; the root spreads them over the space.
    spread = np.sign(vectors) * np.sqrt(np.abs(vectors))
    cells = np.clip((spread + 1) / 2 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
    return hilbert_key(cells.astype(np.int64))


def tokenize(docs: DataFrame, vocabulary_path: str, text: str = "text", key: str = "doc_id", end_token: int = 1) -> DataFrame:
    """``id``, ``place`` on the curve, ``count`` and ``tokens`` of each document.

    Ids take two bytes each if the vocabulary allows it, else four, little-endian.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(vocabulary.value)
        stored = "<u2" if max(tokenizer.highest_id, end_token) < 1 << 16 else "<u4"
        for batch in batches:
            for first in range(0, len(batch), 64):
                part = batch.slice(first, 64)
                ids = [
                    np.array([*tokenizer.encode(value), end_token], np.uint32) for value in part.column("text").to_pylist()
                ]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                places = _curve_places(np.concatenate(ids), ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(places),
                        pa.array(np.diff(ends)),
                        pa.array([x.astype(stored).tobytes() for x in ids], pa.binary()),
                    ],
                    ["id", "place", "count", "tokens"],
                )

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.mapInArrow(encode, f"id {kind}, place bigint, count bigint, tokens binary")


def _cut(length: int):
    """Cut each range's stream of tokens into pieces that lie in one sequence each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers of sequences are unique over all ranges, and rise along the curve.
        first_sequence = TaskContext.get().partitionId() << 40
        at = 0
        for batch in (whole.slice(first, 512) for whole in batches for first in range(0, len(whole), 512)):
            rows, starts, sizes, sequences, offsets, pieces = [], [], [], [], [], []
            for row, (count, tokens) in enumerate(zip(batch.column("count").to_pylist(), batch.column("tokens"), strict=True)):
                stored = np.frombuffer(tokens.as_buffer(), np.uint8)
                ids, start = stored.view(f"<u{len(stored) // count}").astype("<u4"), 0
                while start < count:
                    size = min(length - at % length, count - start)
                    rows.append(row)
                    starts.append(start)
                    sizes.append(size)
                    sequences.append(first_sequence + at // length)
                    offsets.append(at % length)
                    pieces.append(ids[start : start + size].tobytes())
                    start += size
                    at += size
            taken = batch.select(["id", "count"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    taken.column("id"),
                    pa.array(starts, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    taken.column("count"),
                    pa.array(sequences, pa.int64()),
                    pa.array(offsets, pa.int64()),
                    pa.array(pieces, pa.binary()),
                ],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"],
            )

    return cut


def pack(
    docs: DataFrame, vocabulary_path: str, length: int = 2048, text: str = "text", key: str = "doc_id", end_token: int = 1
) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``length`` tokens.

    Columns: ``key``, ``start`` and ``length`` of the piece in its document, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and the piece's ``tokens`` as 32-bit
    little-endian ids. A sequence is its pieces in the order of ``offset``, padded at the end.
    """
    tokenized = materialize(tokenize(docs, vocabulary_path, text, key, end_token), "tokens")
    total = tokenized.agg(F.sum("count")).first()[0] or 0
    ranges = max(1, -(-total // RANGE_TOKENS))
    along = tokenized.repartitionByRange(ranges, "place", F.xxhash64("id")).sortWithinPartitions("place", "id")
    kind = tokenized.schema["id"].dataType.simpleString()
    pieces = along.mapInArrow(
        _cut(length),
        f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary",
    )
    return pieces.withColumnRenamed("id", key)
