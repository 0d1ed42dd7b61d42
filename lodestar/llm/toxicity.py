"""Expected toxicity of a text by cumulative-link ordinal regression on its words.

Severity comes in ordered grades 0 (harmless) to K. The model has one weight per hashed
word, shared by all grades, and K rising thresholds: the odds that a text is worse
than grade k are those of its weighted words against threshold k. The expected
severity is the sum of these probabilities, a number from 0 to K.

Labels that only say toxic or not are graded first: see :func:`grade_by_density`.
A null or empty text has no words and gets the expectation of the thresholds alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.text_hashing import hash_words, text_blocks
from lodestar.llm.training_sample import collect_features, labelled_sample

BUCKETS = 1 << 20
# Abuse is often inflected, so words also count by their first bytes.
STEMS = (4, 5)


@dataclass(frozen=True)
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(data, offsets, stems=STEMS)
    return (words.hashes % np.uint64(BUCKETS)).astype(np.int32), words.offsets


def _strength(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """How much a word weighs by its share of the text: rising, but ever more slowly."""
    return np.log1p(200.0 * counts / np.maximum(totals, 1))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def grade_by_density(features: list[np.ndarray], toxic: np.ndarray, ratio: float = 20.0, least: int = 5) -> np.ndarray:
    """Turn 0/1 labels into grades 0, 1 and 2 by how much of a toxic text is made of telling words.

    A word is telling if at least ``least`` toxic texts hold it, and a toxic text is
    ``ratio`` times as likely to hold it as a harmless one. Toxic texts whose share of
    telling words is above the median are grade 2, the others grade 1.
    """
    holding = np.zeros((2, BUCKETS))
    for buckets, label in zip(features, toxic, strict=True):
        holding[int(label), np.unique(buckets)] += 1
    bad, good = max(int(toxic.sum()), 1), max(int((1 - toxic).sum()), 1)
    telling = (holding[1] >= least) & (holding[1] / bad >= ratio * (holding[0] + 0.5) / good)
    share = np.array([telling[b].mean() if len(b) else 0.0 for b in features])
    grades = toxic.astype(int)
    if grades.any():
        grades[(grades == 1) & (share > np.median(share[grades == 1]))] = 2
    return grades


def train(
    features: list[np.ndarray], grades: np.ndarray, epochs: int = 8, rate: float = 0.5, penalty: float = 2e-3, least: int = 5,
    seed: int = 7,
) -> SeverityModel:
    """Fit shared weights and rising thresholds by gradient steps with a rate per weight.

    Words found in fewer than ``least`` texts get no weight: they would only be learned by heart.
    """
    top = max(int(grades.max(initial=0)), 1)
    random = np.random.default_rng(seed)
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-2)
    # The first threshold and the logarithms of the gaps between thresholds keep them in order.
    first, gaps = 1.0, np.zeros(top - 1)
    texts, holding = [], np.zeros(BUCKETS, np.int32)
    for buckets in features:
        own, counts = np.unique(buckets, return_counts=True)
        holding[own] += 1
        texts.append((own, _strength(counts, len(buckets))))
    texts = [(own[kept], values[kept]) for own, values in texts for kept in [holding[own] >= least]]
    for epoch in range(epochs):
        pace = 0.05 * (1 - epoch / epochs)
        for i in random.permutation(len(texts)):
            own, values = texts[i]
            thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
            # The chance of each grade is the difference of neighbouring cumulative chances.
            above = np.concatenate([[1.0], _logistic(weights[own] @ values - thresholds), [0.0]])
            slopes = above * (1 - above)
            grade = grades[i]
            chance = max(above[grade] - above[grade + 1], 1e-9)
            slope = (slopes[grade + 1] - slopes[grade]) / chance
            step = slope * values
            squares[own] += step**2
            moved = weights[own] - rate * step / np.sqrt(squares[own])
            # Words that tell nothing are drawn back to zero.
            weights[own] = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty / np.sqrt(squares[own]), 0)
            towards = np.zeros(top + 2)
            towards[grade] += slopes[grade] / chance
            towards[grade + 1] -= slopes[grade + 1] / chance
            towards = towards[1:-1]
            first -= pace * towards.sum()
            for k in range(top - 1):
                gaps[k] -= pace * np.exp(gaps[k]) * towards[k + 1 :].sum()
    thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
    return SeverityModel(weights.astype(np.float32), thresholds)


def fit_severity_model(
    docs: DataFrame, labels: DataFrame, label: str = "severity", key: str = "doc_id", text: str = "text",
    sample: int = 8000, binary: bool = False,
) -> SeverityModel:
    """Train on about ``sample`` labelled documents, graded 0 to K (0 or 1 where ``binary`` is set)."""
    features, grades = collect_features(labelled_sample(labels, docs, sample, label, key, text), _words)
    grades = grades.astype(int)
    return train(features, grade_by_density(features, grades) if binary else grades)


def severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> Column:
    """A struct for rows of ``docs``: ``expected`` severity and the most likely ``grade``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("expected double, grade int")
    def expect(texts: pa.Array) -> pa.Array:
        known = shared.value
        expected, grades = [np.zeros(0)], [np.zeros(0, np.int32)]
        for _, data, offsets in text_blocks(texts):
            buckets, ends = _words(data, offsets)
            weighing = np.flatnonzero(known.weights[buckets])
            text_of = np.searchsorted(ends, weighing, side="right") - 1
            own, counts = np.unique(text_of * BUCKETS + buckets[weighing], return_counts=True)
            text_of = own // BUCKETS
            strength = _strength(counts, np.diff(ends)[text_of])
            product = np.bincount(text_of, known.weights[own % BUCKETS] * strength, len(offsets) - 1)
            worse = _logistic(product[:, None] - known.thresholds)
            bounded = np.hstack([np.ones((len(worse), 1)), worse, np.zeros((len(worse), 1))])
            expected.append(worse.sum(axis=1))
            grades.append((bounded[:, :-1] - bounded[:, 1:]).argmax(axis=1).astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(expected)), pa.array(np.concatenate(grades))], ["expected", "grade"]
        )

    return expect(F.coalesce(F.col(text), F.lit("")))
