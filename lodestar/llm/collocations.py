r"""Mine collocations: phrases whose words follow each other far more often than chance would have it.

Texts are put in small letters (A-Z), cut into pieces at ``[.,;:!?\x0A-\x0D]`` and into words of any characters but
blanks and tabs. All phrases within pieces up to a length are counted, for each language by itself.

Counts are held in weighted acyclic automata: a path of words leads from the root to the state of a
phrase, and the state's weight is the phrase's number of occurrences. Tasks build one from the sorted
phrases of each shard of text, length by length. The order of phrases is cut into ranges of about
equal load, measured on a bounded sample, so even a single word's or pair's continuations can lie in
several. Each automaton is cut at the ranges' ends, and the parts of one range are united, adding up
weights. Only phrases that are frequent enough leave this step.

What is left is a relation of phrases and counts, which is composed with itself by joins to look up the parts of
each phrase.

Words are known by 64-bit hashes until the end. A null text is empty, and a null language is ``und``.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.text_hashing import SMALL, hash_spans
from lodestar.llm.training_sample import bounded_sample
from lodestar.workspace import materialize

# Bytes of text that are counted at a time, and bytes that are split into words at a time.
SHARD_BYTES = 1 << 22
SLICE_BYTES = 1 << 20
# Occurrences of phrases in a range, about.
RANGE = 1 << 20
MOST_RANGES = 1 << 16
SAMPLE = 1000

_WORD, _BLANK, _BREAK = 0, 1, 2
_KINDS = np.full(256, _WORD, np.uint8)
_KINDS[[0x20, 0x09]] = _BLANK
_KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = _BREAK
_BREAKS = re.compile(rb"[.,;:!?\x0A-\x0D]")

_PARTS = "lang string, part int, states array<int>, labels binary, sources binary, weights binary, words binary"


@dataclass
class PhraseCounts:
    """An acyclic automaton over words whose states carry counts, as flat arrays by length of phrase.

    State ``i`` of length ``d`` continues state ``sources[d][i]`` of the length before by the word ``labels[d][i]``.
    States of a length are in the order of their phrases. ``words`` spells the labels of the first length.
    """

    labels: list[np.ndarray]
    sources: list[np.ndarray]
    weights: list[np.ndarray]
    words: list[bytes]

    def before(self, end: np.ndarray) -> list[int]:
        """The number of states of each length whose phrases come before ``end``, which zeros fill up."""
        found, first, last = [], 0, len(self.labels[0])
        for depth, labels in enumerate(self.labels):
            at = first + int(np.searchsorted(labels[first:last], end[depth]))
            met = at < last and labels[at] == end[depth]
            found.append(at + int(met and end[depth + 1 :].any()))
            if depth + 1 < len(self.labels):
                first, last = np.searchsorted(self.sources[depth + 1], [at, at + int(met)]).tolist()
        return found

    def phrases(self, depth: int, states: np.ndarray) -> np.ndarray:
        """The words' hashes of some states of a length, one row each."""
        out = np.empty((len(states), depth + 1), np.uint64)
        for level in range(depth, -1, -1):
            out[:, level] = self.labels[level][states]
            states = self.sources[level][states]
        return out

    def cut(self, ends: np.ndarray) -> Iterator[tuple[int, "PhraseCounts"]]:
        """The part of each range that holds phrases; ``ends`` are the first phrases behind all ranges but the last.

        A part repeats the states that lead to its first phrases, with weight 0 and without spelling.
        """
        borders = [[0] * len(self.labels), *[self.before(end) for end in ends], [len(labels) for labels in self.labels]]
        for part, bounds in enumerate(zip(borders, borders[1:], strict=False)):
            bounds = list(zip(*bounds, strict=True))
            if all(begin == end for begin, end in bounds):
                continue
            begins = [begin for begin, _ in bounds]
            for depth in range(len(bounds) - 1, 0, -1):
                if begins[depth] < bounds[depth][1]:
                    begins[depth - 1] = min(begins[depth - 1], int(self.sources[depth][begins[depth]]))
            labels, sources, weights = [], [], []
            for depth, (own, end) in enumerate(bounds):
                begin = begins[depth]
                labels.append(self.labels[depth][begin:end])
                sources.append(self.sources[depth][begin:end] - (begins[depth - 1] if depth else 0))
                weights.append(np.where(np.arange(begin, end) < own, 0, self.weights[depth][begin:end]))
            yield part, PhraseCounts(labels, sources, weights, self.words[bounds[0][0] : bounds[0][1]])


def count_phrases(words: np.ndarray, pieces: np.ndarray, longest: int) -> tuple[PhraseCounts, np.ndarray]:
    """The automaton of all phrases of a sequence of hashed words, and where each different word occurs first.

    ``pieces`` numbers the piece of each word. Sorting the phrases of a length by state and next
    word gives the states of the next length.
    """
    labels, first, at = np.unique(words, return_index=True, return_inverse=True)
    counts = PhraseCounts([labels], [np.zeros(len(labels), np.int64)], [np.bincount(at, minlength=len(labels))], [])
    state, begins = at, np.arange(len(words))
    for length in range(2, longest + 1):
        going_on = begins < len(words) - length + 1
        begins, state = begins[going_on], state[going_on]
        inside = pieces[begins] == pieces[begins + length - 1]
        begins, state = begins[inside], state[inside]
        found, state, weights = np.unique(state * len(labels) + at[begins + length - 1], return_inverse=True, return_counts=True)
        counts.labels.append(labels[found % max(len(labels), 1)])
        counts.sources.append(found // max(len(labels), 1))
        counts.weights.append(weights)
    return counts, first


def unite(parts: list[PhraseCounts]) -> PhraseCounts:
    """The automaton with all phrases of the given ones, and the sums of their weights."""
    words = np.unique(np.concatenate([labels for part in parts for labels in part.labels]))
    joined = PhraseCounts([], [], [], [])
    states = [np.zeros(len(part.labels[0]), np.int64) for part in parts]
    for depth in range(len(parts[0].labels)):
        if depth:
            states = [own[part.sources[depth]] for own, part in zip(states, parts, strict=True)]
        keys = np.concatenate(states) * len(words) + np.searchsorted(words, np.concatenate([part.labels[depth] for part in parts]))
        found, at = np.unique(keys, return_inverse=True)
        weights = np.zeros(len(found), np.int64)
        np.add.at(weights, at, np.concatenate([part.weights[depth] for part in parts]))
        joined.labels.append(words[found % max(len(words), 1)])
        joined.sources.append(found // max(len(words), 1))
        joined.weights.append(weights)
        states = np.split(at, np.cumsum([len(part.labels[depth]) for part in parts])[:-1])
    spelled = [b""] * len(joined.labels[0])
    for part, own in zip(parts, _first_states(parts, joined), strict=True):
        for state, word in zip(own[len(own) - len(part.words) :].tolist(), part.words, strict=True):
            spelled[state] = word
    joined.words = spelled
    return joined


def _first_states(parts: list[PhraseCounts], joined: PhraseCounts) -> list[np.ndarray]:
    return [np.searchsorted(joined.labels[0], part.labels[0]) for part in parts]


def _slices(text: bytes) -> Iterator[bytes]:
    """A long text in slices that end at a break."""
    begin = 0
    while len(text) - begin > SLICE_BYTES and (end := _BREAKS.search(text, begin + SLICE_BYTES)):
        yield text[begin : end.end()]
        begin = end.end()
    yield text[begin:]


def _blocks(slices: list[bytes]) -> Iterator[bytes]:
    """Slices joined to blocks of about ``SLICE_BYTES``, with a break after each that keeps texts apart."""
    waiting, size = [], 0
    for piece in slices:
        waiting.append(piece)
        size += len(piece)
        if size >= SLICE_BYTES:
            yield b"\n".join([*waiting, b""])
            waiting, size = [], 0
    if waiting:
        yield b"\n".join([*waiting, b""])


def _split_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and piece of each word."""
    kinds = _KINDS[data]
    word = np.concatenate([[False], kinds == _WORD, [False]])
    begins, ends = np.flatnonzero(word[1:-1] & ~word[:-2]), np.flatnonzero(word[1:-1] & ~word[2:]) + 1
    return begins, ends, np.cumsum(kinds == _BREAK)[begins] if len(begins) else begins


def _count_shard(slices: list[bytes], longest: int) -> PhraseCounts:
    hashes, pieces, begins, ends, offset, piece = [], [], [], [], 0, 0
    joined = []
    for block in _blocks(slices):
        data = np.frombuffer(block, np.uint8)
        own_begins, own_ends, own_pieces = _split_words(data)
        hashes.append(hash_spans(data, own_begins, own_ends))
        begins.append(own_begins + offset)
        ends.append(own_ends + offset)
        pieces.append(own_pieces + piece)
        offset, piece = offset + len(block), piece + int((_KINDS[data] == _BREAK).sum())
        joined.append(data)
    counts, first = count_phrases(np.concatenate(hashes), np.concatenate(pieces), longest)
    small = SMALL[np.concatenate(joined)].tobytes()
    counts.words = [small[a:b] for a, b in zip(np.concatenate(begins)[first].tolist(), np.concatenate(ends)[first].tolist(), strict=True)]
    return counts


def _shards(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[str, PhraseCounts]]:
    """Language and counts of each shard; all languages end a shard together, so memory is bounded for any number."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            for piece in _slices(text.as_py()):
                waiting[lang].append(piece)
                size += len(piece) + 1
                if size >= SHARD_BYTES:
                    yield from ((lang, _count_shard(slices, longest)) for lang, slices in waiting.items())
                    waiting, size = defaultdict(list), 0
    yield from ((lang, _count_shard(slices, longest)) for lang, slices in waiting.items())


def _range_ends(texts: DataFrame, longest: int) -> np.ndarray:
    """Phrases that cut the order of all phrases into ranges of about equal load, from a bounded sample of texts."""
    thin = 64
    names = [f"word{i}" for i in range(longest)]

    def thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, counts in _shards(batches, longest):
            for depth, weights in enumerate(counts.weights):
                chosen = np.repeat(np.arange(len(weights)), weights)[thin // 2 :: thin]
                phrases = np.zeros((len(chosen), longest), np.uint64)
                phrases[:, : depth + 1] = counts.phrases(depth, chosen)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in phrases.view(np.int64).T.copy()], names)

    total = texts.count()
    sample = bounded_sample(texts, SAMPLE).mapInArrow(thinned, ", ".join(f"{name} bigint" for name in names)).toPandas()
    phrases = sample.to_numpy(np.int64).view(np.uint64).reshape(-1, longest)
    phrases = phrases[np.lexsort(phrases.T[::-1])]
    load = len(phrases) * thin * max(total / SAMPLE, 1)
    ranges = int(min(max(load / RANGE, 1), MOST_RANGES, max(len(phrases), 1)))
    return np.unique(phrases[np.arange(1, ranges) * len(phrases) // ranges], axis=0)


def _parts(longest: int, ends: np.ndarray):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int32(), pa.list_(pa.int32()), *[pa.binary()] * 4]
        for lang, counts in _shards(batches, longest):
            for part, own in counts.cut(ends):
                columns = [np.concatenate(own.labels), np.concatenate(own.sources).astype(np.int32), np.concatenate(own.weights).astype(np.int32)]
                row = (lang, part, [len(level) for level in own.labels], *[c.tobytes() for c in columns], b" ".join(own.words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)],
                    ["lang", "part", "states", "labels", "sources", "weights", "words"],
                )

    return parts


def _unite_range(least: int):
    """Unite the parts of one range; give its frequent phrases, and the number of words under the empty phrase."""

    def unite_range(table: pa.Table) -> pa.Table:
        parts = []
        for row in table.to_pylist():
            cuts = np.cumsum(row["states"])[:-1]
            arrays = [np.split(np.frombuffer(row[name], kind), cuts) for name, kind in (("labels", "u8"), ("sources", "i4"), ("weights", "i4"))]
            parts.append(PhraseCounts(*arrays, row["words"].split(b" ") if row["words"] else []))
        joined = unite(parts)
        phrases, counts, words = [[]], [int(joined.weights[0].sum())], [None]
        for depth, weights in enumerate(joined.weights):
            frequent = np.flatnonzero(weights >= least)
            phrases += joined.phrases(depth, frequent).view(np.int64).tolist()
            counts += weights[frequent].tolist()
            words += [joined.words[i].decode(errors="replace") for i in frequent] if depth == 0 else [None] * len(frequent)
        return pa.table(
            [pa.array([table["lang"][0].as_py()] * len(counts)), pa.array(phrases, pa.list_(pa.int64())), pa.array(counts, pa.int64()), pa.array(words, pa.string())],
            ["lang", "phrase", "count", "word"],
        )

    return unite_range


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``phrase`` (hashes of its words), ``count`` and, for single words, the ``word``.

    All phrases of up to ``longest`` words that occur ``least`` times or more are there. Rows with the empty phrase add up
    to the number of words of the language.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return (
        texts.mapInArrow(_parts(longest, _range_ends(texts, longest)), _PARTS)
        .groupBy("lang", "part")
        .applyInArrow(_unite_range(least), "lang string, phrase array<bigint>, count bigint, word string")
    )


def _first_of_each(rows: DataFrame, size: int, ties: bool, *order: Column) -> DataFrame:
    """The first ``size`` rows of each language; each language is ranked in many parts before the best of them meet."""
    rank = F.rank if ties else F.row_number
    for by in ([F.col("lang"), F.pmod(F.xxhash64("phrase"), F.lit(64))], [F.col("lang")]):
        rows = rows.withColumn("rank", rank().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= size)
    return rows


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10, contained: int = 50, size: int = 2000
) -> DataFrame:
    """The ``size`` strongest collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase of 2 to ``longest`` words with ``a`` occurrences, ``least`` or more, is scored
    ``floor(1000000 * a * a / (l * r))``, where ``l`` and ``r`` are the occurrences of its two parts when it is cut after some word. The cut
    with the lowest score counts, and of equal ones the first. ``n`` is the language's number of words. A phrase is left out if a longer one that
    contains it has at least ``contained`` per cent of its occurrences. Equal scores are ranked by ``a`` and then by the phrase.
    """
    counts = materialize(phrase_counts(docs, text, lang, longest, least), "phrase-counts")
    known = counts.where(F.size("phrase") > 0).select("lang", "phrase", "count")
    phrases = known.where(F.size("phrase") > 1).withColumnRenamed("count", "a")
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("slice(phrase, 1, k)").alias("first"), F.expr("slice(phrase, k + 1, size(phrase) - k)").alias("rest")
    )
    firsts = known.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    rests = known.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    # Products of three counts need more than 64 bits.
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    scored = (
        cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"])
        .select("lang", "phrase", "a", "k", "l", "r", (a * a * F.lit(1_000_000).cast("decimal(7,0)")).alias("over"), (l * r).alias("under"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("best"))
    )
    inner = F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), d -> transform(sequence(1, size(phrase) - d + 1), i -> slice(phrase, i, d))))"
    )
    longer = (
        phrases.where(F.size("phrase") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("within"))
        .groupBy("lang", "phrase")
        .agg(F.max("within").alias("within"))
    )
    left = (
        scored.join(longer, ["lang", "phrase"], "left")
        .where(F.col("within").isNull() | (100 * F.col("within") < contained * F.col("a")))
        .select("lang", "phrase", "a", "best.score", "best.l", "best.r")
    )
    best = _first_of_each(left, size, True, F.desc("score"), F.desc("a")).drop("rank")
    words = counts.where(F.size("phrase") == 1).select("lang", F.col("phrase")[0].alias("hash"), "word")
    spelled = (
        best.select("*", F.posexplode("phrase").alias("place", "hash")).join(words, ["lang", "hash"])
        .groupBy("lang", "phrase", "a", "score", "l", "r")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("spelled"))
    )
    totals = counts.where(F.size("phrase") == 0).groupBy("lang").agg(F.sum("count").alias("n"))
    return (
        _first_of_each(spelled, size, False, F.desc("score"), F.desc("a"), F.col("spelled"))
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("bigint").alias("rank"), F.col("spelled").alias("phrase"), "a", "l", "r", "n", "score")
    )
