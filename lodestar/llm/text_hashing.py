"""Hash the words of many texts at once with numpy.

Spark hands a task its texts as Arrow batches, whose strings lie back to back in
one byte buffer. Working on that buffer hashes every word of a batch in a few
array operations, without a Python object per word. Texts are UTF-8; ASCII capitals
count as small letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in blocks of about this many bytes, which bounds the memory of the
# intermediate arrays; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 18

SPACE, WORD, MARK = 0, 1, 2

_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)


def _byte_classes() -> np.ndarray:
    """Letters, digits and all bytes beyond ASCII are words; other visible bytes are marks."""
    classes = np.full(256, MARK, np.uint8)
    classes[:33] = SPACE
    classes[127] = SPACE
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        classes[ord(first) : ord(last) + 1] = WORD
    classes[128:] = WORD
    return classes


def _small_letters() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


CLASSES = _byte_classes()
SMALL = _small_letters()
_powers = {base: np.ones(1, np.uint64) for base in (_PRIME, _INVERSE)}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < count:
        size = max(count, BLOCK_BYTES + 1)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, text offsets into the bytes) of each block of texts."""
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        block = offsets[first : last + 1]
        yield first, data[block[0] : block[-1]], block - block[0]
        first = last


@dataclass
class Words:
    """Words of a block of texts: ``hashes[offsets[i]:offsets[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    offsets: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray, marks: bool = False, stems: tuple[int, ...] = ()) -> Words:
    """Hash each run of word bytes, and each run of marks too where ``marks`` is set.

    For each length in ``stems``, a word is followed by the hash of its first so many bytes.
    """
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    classes = CLASSES[data]
    edge = np.empty(len(data), bool)
    edge[0] = True
    np.not_equal(classes[1:], classes[:-1], out=edge[1:])
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins = np.flatnonzero(edge)
    ends = np.append(begins[1:], len(data))
    kinds = classes[begins]
    wanted = kinds != SPACE if marks else kinds == WORD
    begins, ends = begins[wanted], ends[wanted]
    # A word's hash is a polynomial in its bytes, taken as a difference of prefix sums.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((SMALL[data].astype(np.uint64) + np.uint64(1)) * _powers_of(_PRIME, len(data)), out=sums[1:])
    shift = _powers_of(_INVERSE, len(data))[begins]
    hashes = np.empty((len(begins), 1 + len(stems)), np.uint64)
    hashes[:, 0] = mix((sums[ends] - sums[begins]) * shift)
    for k, length in enumerate(stems, 1):
        hashes[:, k] = mix((sums[np.minimum(begins + length, ends)] - sums[begins]) * shift + np.uint64(k))
    return Words(hashes.ravel(), hashes.shape[1] * np.searchsorted(begins, offsets))


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each given span of bytes; spans don't overlap, and are in order."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((SMALL[data].astype(np.uint64) + np.uint64(1)) * _powers_of(_PRIME, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _powers_of(_INVERSE, len(data))[begins])


def hash_shingles(words: Words, size: int) -> Words:
    """Hash each run of ``size`` successive words; a shorter text is one shingle of all its words."""
    counts = np.diff(words.offsets)
    total = len(words.hashes)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    left = np.repeat(words.offsets[1:], counts) - np.arange(total)
    rolled = np.zeros(total, np.uint64)
    for k in range(size):
        # Words past the end of their text count as nothing.
        rolled = rolled * np.uint64(_PRIME) + np.where(left > k, padded[k : k + total], np.uint64(0))
    starts_shingle = (left >= size) | (np.arange(total) == np.repeat(words.offsets[:-1], counts))
    made = np.concatenate([[0], np.cumsum(starts_shingle)])
    return Words(mix(rolled[starts_shingle]), made[words.offsets])
