"""Encode texts with a SentencePiece BPE vocabulary, and decode them, where their rows are.

Texts are split into words that no piece crosses. The lattice of a word has an edge for
each of its substrings that is a piece. The edges are folded, best score first: every edge
joins the two neighbouring symbols that spell it. The ids equal those of the sentencepiece
library for the same vocabulary. (Taking the path with the highest sum of scores instead
is right for unigram vocabularies; a BPE vocabulary's scores are ranks of merges.)

A text has far more edges than characters, so no edge or word leaves the task that reads the text:
encoding shuffles and writes nothing. Each task remembers the ids of a bounded number of words.

A null or empty text has no ids. Characters without a piece are spelt in bytes.
"""

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Control characters, but for the carriage return, which pieces of program code hold.
_CONTROL = r"\x00-\x0C\x0E-\x1F\x7F"
# A word with the spaces before it, the spaces at the end, or one control character.
_WORDS = re.compile(rf"{SPACE}*[^{SPACE}{_CONTROL}]+|{SPACE}+|[{_CONTROL}]")
# Words that a task remembers at most, and the longest of them; longer ones rarely come again.
REMEMBERED = 200_000
LONGEST_REMEMBERED = 40


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, with scores; ``first_byte`` is the id of the piece for byte 0."""

    pieces: list[str]
    scores: list[float]
    first_byte: int
    special: frozenset[int]

    @cached_property
    def spelled(self) -> list[bytes]:
        """The bytes that each id stands for."""
        own = [b"" if i in self.special else piece.encode() for i, piece in enumerate(self.pieces)]
        own[self.first_byte : self.first_byte + 256] = [bytes([b]) for b in range(256)]
        return own

    @cached_property
    def spelling(self) -> dict[str, int]:
        """The id of each piece that text can spell."""
        bytes_ = range(self.first_byte, self.first_byte + 256)
        return {piece: i for i, piece in enumerate(self.pieces) if i not in self.special and i not in bytes_}

    @cached_property
    def ranks(self) -> dict[str, float | None]:
        """The rank (best first) of each piece that joins symbols, and None for other beginnings of such pieces."""
        joining = {piece: -self.scores[i] for piece, i in self.spelling.items() if len(piece) > 1}
        return {piece[:size]: None for piece in joining for size in range(2, len(piece))} | joining


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i))
    first_byte = next((i for i in ids if model.is_byte(i)), None)
    if first_byte is None:
        raise ValueError("the vocabulary has no pieces for bytes")
    pieces = [model.id_to_piece(i) for i in ids]
    crossing = [p for p in pieces if SPACE in p.lstrip(SPACE) or (len(p) > 1 and re.search(f"[{_CONTROL}]", p))]
    if crossing:
        raise ValueError(f"pieces that go beyond a word cannot be used: {crossing[:3]}")
    return Vocabulary(pieces, [model.get_score(i) for i in ids], first_byte, special)


def split_words(text: str) -> list[str]:
    """The words of a text, in order, with spaces written as in pieces."""
    return _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []


def lattice(word: str, ranks: dict[str, float | None]) -> list[tuple[float, int, int]]:
    """Rank, start and end of all substrings that are pieces, best first and then from the left."""
    edges = []
    for start in range(len(word) - 1):
        for end in range(start + 2, len(word) + 1):
            piece = word[start:end]
            if piece not in ranks:
                break
            if (rank := ranks[piece]) is not None:
                edges.append((rank, start, end))
    return sorted(edges)


def encode_word(word: str, vocabulary: Vocabulary) -> list[int]:
    """The ids of a word, by folding its lattice."""
    # Where the symbol that starts at each place ends; 0 where none starts.
    ends = [*range(1, len(word) + 1), 0]
    for _, start, end in lattice(word, vocabulary.ranks):
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle] = end, 0
    ids, start = [], 0
    while start < len(word):
        symbol = word[start : ends[start]]
        known = vocabulary.spelling.get(symbol)
        ids += [vocabulary.first_byte + b for b in symbol.encode()] if known is None else [known]
        start = ends[start]
    return ids


class _Words(dict):
    """The ids of words as bytes, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        ids = array("i", encode_word(word, self.vocabulary)).tobytes()
        if len(self) < REMEMBERED and len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and the ``ids`` of each row's text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Words(shared.value)
        for texts in batches:
            found = [b"".join([known[word] for word in split_words(t.as_py() or "")]) for t in texts]
            ends = np.cumsum([0, *map(len, found)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return docs.select(key, ids(F.col(text)).alias("ids"))


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that ``ids`` spell; bytes that are no UTF-8 become replacement characters."""
    spelled = encoded.sparkSession.sparkContext.broadcast(vocabulary.spelled)

    @F.arrow_udf("string")
    def spell(rows: pa.Array) -> pa.Array:
        known = spelled.value
        texts = [None if row is None else b"".join([known[i] for i in row]).decode(errors="replace") for row in rows.to_pylist()]
        return pa.array([t if t is None else t.replace(SPACE, " ").removeprefix(" ") for t in texts], pa.string())

    return encoded.withColumn(text, spell(F.col(ids)))
