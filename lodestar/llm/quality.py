"""Text quality by logistic regression on hashed word n-grams.

A text is the shares that its hashed single words and word pairs take of it. Runs of
marks count as words, and a word that repeats the one before it counts as a repeat,
so that patterns of layout and repetition are learned as well as vocabulary. The model
is trained with follow-the-regularised-leader updates, whose penalty leaves most
weights at exactly zero; a score is a sparse dot product under the logistic function.

A null or empty text has no n-grams and gets the score of the model's bias alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.text_hashing import hash_words, mix, text_blocks
from lodestar.llm.training_sample import collect_features, labelled_sample, row_sums

BUCKETS = 1 << 18
# Shares are small numbers; on this scale a usual n-gram weighs about one.
SCALE = 30.0
_REPEAT = np.uint64(0x5EED)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and word pairs; text i has the two kinds at every other place."""
    words = hash_words(data, offsets, marks=True)
    hashes = words.hashes
    if not len(hashes):
        return np.zeros(0, np.int32), words.offsets
    first = np.zeros(len(hashes), bool)
    first[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    before = np.concatenate([hashes[:1], hashes[:-1]])
    named = np.where((hashes == before) & ~first, _REPEAT, hashes)
    previous = np.where(first, np.uint64(1), np.concatenate([named[:1], named[:-1]]))
    both = np.empty(2 * len(named), np.uint64)
    both[0::2] = mix(named)
    both[1::2] = mix(previous * _PAIR + named)
    return (both % np.uint64(BUCKETS)).astype(np.int32), 2 * words.offsets


def train(
    features: list[np.ndarray], labels: np.ndarray, epochs: int = 4, alpha: float = 0.5, beta: float = 1.0,
    l1: float = 0.5, l2: float = 1.0, seed: int = 7,
) -> QualityModel:
    """Follow the regularised leader: one update per text, each weight with a rate of its own."""
    random = np.random.default_rng(seed)
    total, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last place is the bias
    texts = []
    for buckets in features:
        own, counts = np.unique(buckets, return_counts=True)
        texts.append((np.append(own, BUCKETS), np.append(SCALE * counts / max(len(buckets), 1), 1.0)))
    penalty = np.append(np.full(BUCKETS, l1), 0.0)

    def weights(places: np.ndarray | slice) -> np.ndarray:
        z = total[places]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - penalty[places], 0)
        return -shrunk / ((beta + np.sqrt(squares[places])) / alpha + l2)

    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            places, values = texts[i]
            now = weights(places)
            error = 1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - labels[i]
            slopes = error * values
            step = (np.sqrt(squares[places] + slopes**2) - np.sqrt(squares[places])) / alpha
            total[places] += slopes - step * now
            squares[places] += slopes**2
    final = weights(slice(None))
    return QualityModel(final[:BUCKETS].astype(np.float32), float(final[BUCKETS]))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", sample: int = 6000
) -> QualityModel:
    """Train on about ``sample`` labelled documents (1 good, 0 bad)."""
    features, grades = collect_features(labelled_sample(labels, docs, sample, label, key, text), _ngrams)
    return train(features, grades.astype(float))


def quality_score(spark_docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The probability, 0 to 1, that a text is good, as a column for ``spark_docs``."""
    shared = spark_docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known, parts = shared.value, [np.zeros(0)]
        for _, data, offsets in text_blocks(texts):
            buckets, ends = _ngrams(data, offsets)
            product = SCALE * row_sums(known.weights[buckets], ends) / np.maximum(np.diff(ends), 1) + known.bias
            parts.append(1 / (1 + np.exp(-np.clip(product, -30, 30))))
        return pa.array(np.concatenate(parts))

    return score(F.coalesce(F.col(text), F.lit("")))
