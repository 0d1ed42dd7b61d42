"""Collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lodestar.llm import collocations


def brute_force(rows, least: int, size: int) -> list[tuple]:
    total, counts, out = Counter(), defaultdict(Counter), []
    for lang, text in rows:
        lang = lang or "und"
        counts[lang], total[lang]  # a language stays even without words
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for length in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        held = {part for p, a in phrases.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * count[part]}
        ranked = []
        for phrase in phrases.keys() - held:
            a = phrases[phrase]
            score, cut = min((1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:size], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, some of which like each other's company."""
    random_ = random.Random(11)
    words = ["new", "York", "city", "É", "été", "\x00", "the", "of", "a-b", "\U0001f600", "x" * 300]
    rows = [(None, None), ("en", None), ("en", ""), ("de", " \t\n.,;"), ("empty", "...")]
    for _ in range(300):
        text = ""
        for _ in range(random_.randint(1, 60)):
            text += random_.choice(["new York ", "New york city ", *[w + random_.choice([" ", "  ", "\t", ", ", ".", "\n"]) for w in words]])
        rows.append((random_.choice(["en", "en", "de", None]), text))
    return rows


def test_collocations_match_plain_counting(spark, texts):
    docs = spark.createDataFrame([(*row, "x") for row in texts], "lang string, text string, phrase string")
    for size in (5, 2000):
        found = collocations.collocations(docs, size=size)
        assert sorted(map(tuple, found.collect())) == brute_force(texts, 10, size)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_counts_stay_the_same_when_cut_and_united(monkeypatch):
    """Ranges may end anywhere: inside a word's or a pair's continuations, or where there is nothing."""
    random_ = np.random.default_rng(5)
    shards = [random_.integers(1, 9, 400).astype(np.uint64) for _ in range(3)]
    ends = np.unique(np.concatenate([random_.integers(0, 10, (12, 3)), [[4, 0, 0], [4, 4, 0]]]).astype(np.uint64), axis=0)
    parts, want = defaultdict(list), Counter()
    for words in shards:
        pieces = np.cumsum(random_.random(len(words)) < 0.1)
        counts, first = collocations.count_phrases(words, pieces, 3)
        counts.words = [b"%d" % words[i] for i in first]
        for part, own in counts.cut(ends):
            parts[part].append(own)
        for length in (1, 2, 3):
            want.update(tuple(words[i : i + length].tolist()) for i in range(len(words) - length + 1) if pieces[i] == pieces[i + length - 1])
    found = Counter()
    for own in parts.values():
        joined = collocations.unite(own)
        for depth, weights in enumerate(joined.weights):
            for state in np.flatnonzero(weights):
                phrase = tuple(joined.phrases(depth, np.array([state]))[0].tolist())
                assert phrase not in found  # each phrase is counted in one range
                found[phrase] = int(weights[state])
                assert depth or joined.words[state] == b"%d" % phrase[0]
    assert found == want


def test_long_texts_are_sliced_at_breaks(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 10)
    text = b"one two three four. five six seven eight nine ten, eleven"
    slices = list(collocations._slices(text))
    assert b"".join(slices) == text and len(slices) == 3 and all(s[-1:] in b".," for s in slices[:-1])
