"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords (runs of three and four bytes
inside a word, word ends included), each found by hashing; a linear softmax turns the
average into a probability per language. Training is stochastic gradient descent in
numpy on a bounded sample of labelled texts. Part of that sample calibrates the
softmax: a temperature fits the probabilities to the observed accuracy.

A softmax is sure of itself on texts of languages that it never saw, so rejection has a
measure of its own: how common a text's subwords are in the language that uses each of them
most. Texts that mix learned languages stay familiar by it. The threshold comes from leaving
out each learned language in turn, which shows how unfamiliar an unknown one looks.

A text that is null or has no letter is in language ``und`` with score 0, and rejected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.text_hashing import mix, text_blocks
from lodestar.llm.training_sample import bounded_sample, collect_features, row_sums

UNDETERMINED = "und"
BUCKETS = 1 << 15
_LETTER = r"\p{L}"
_NOT_LETTERS = r"[^\p{L}\p{M}]+"


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` holds the product of each bucket's embedding and the softmax weights.

    ``familiar`` is the logarithm of each bucket's share in the language where it is largest. A text
    is rejected if its mean is below ``threshold``.
    """

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    familiar: np.ndarray
    threshold: float

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return softmax(logits / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each subword of a block, and the text offsets into them.

    The texts hold words of small letters between single spaces. A subword starts at a
    word's first byte or the space before it and ends no later than the space behind it.
    """
    size = len(data)
    wide = np.concatenate([data, np.full(4, 32, np.uint8)]).astype(np.uint64)
    space = wide == 32
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    inner = space[1 : size + 1] | space[2 : size + 2]
    three = wide[:size] | wide[1 : size + 1] << np.uint64(8) | wide[2 : size + 2] << np.uint64(16)
    four = three | wide[3 : size + 3] << np.uint64(24) | np.uint64(1 << 32)
    keep_three = ~space[1 : size + 1] & (left >= 3)
    keep_four = ~inner & (left >= 4)
    buckets = np.concatenate([three[keep_three], four[keep_four]])
    places = np.concatenate([np.flatnonzero(keep_three), np.flatnonzero(keep_four)])
    order = np.argsort(places, kind="stable")
    return (mix(buckets[order]) % np.uint64(BUCKETS)).astype(np.int32), np.searchsorted(places[order], offsets)


def _familiarity(counts: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's largest share; ``counts`` has a row per language."""
    smooth = counts + 0.5
    return np.log((smooth / smooth.sum(axis=1, keepdims=True)).max(axis=0)).astype(np.float32)


def _means(familiar: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    return np.array([familiar[t].mean() for t in texts if len(t)])


def learn_familiar(
    fitted: list[np.ndarray], classes: np.ndarray, held: list[np.ndarray], rejected_share: float
) -> tuple[np.ndarray, float]:
    """How familiar each bucket is, and the mean below which a text is rejected.

    The threshold lies two thirds of the way from the texts held back to those of the left-out
    language that looks least foreign, but never so high that more than ``rejected_share`` of
    the texts held back are rejected. With a single language only the latter counts.
    """
    languages = int(classes.max()) + 1
    counts = np.zeros((languages, BUCKETS))
    for text, language in zip(fitted, classes, strict=True):
        counts[language] += np.bincount(text, minlength=BUCKETS)
    familiar = _familiarity(counts)
    known = _means(familiar, held)
    if not len(known):
        return familiar, -np.inf
    threshold = np.quantile(known, rejected_share)
    foreign = []
    for language in range(languages if languages > 1 else 0):
        others = _familiarity(np.delete(counts, language, axis=0))
        left_out = _means(others, [t for t, c in zip(fitted, classes, strict=True) if c == language])
        if len(left_out):
            foreign.append(np.median(left_out))
    if foreign:
        threshold = min(threshold, (np.median(known) + 2 * max(foreign)) / 3)
    return familiar, float(threshold)


def train(
    features: list[np.ndarray], labels: list[str], dimensions: int = 8, epochs: int = 4, seed: int = 7,
    rejected_share: float = 0.001,
) -> LanguageModel:
    """Fit the embeddings and the softmax on texts given as arrays of subword buckets.

    A fifth of the texts only calibrates. ``rejected_share`` is the largest share of
    them that the rejection threshold may turn away.
    """
    languages = sorted(set(labels))
    classes = np.searchsorted(languages, labels)
    random = np.random.default_rng(seed)
    order = random.permutation(len(features))
    held, fitted = order[: len(order) // 5], order[len(order) // 5 :]
    table = random.normal(0, 0.1, (BUCKETS, dimensions))
    weights = np.zeros((dimensions, len(languages)))
    weights[:, :] = random.normal(0, 0.1, weights.shape)
    bias = np.zeros(len(languages))
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        fitted = random.permutation(fitted)
        for begin in range(0, len(fitted), 16):
            batch = fitted[begin : begin + 16]
            sizes = np.array([len(features[i]) for i in batch])
            buckets = np.concatenate([features[i] for i in batch])
            rows = np.repeat(np.arange(len(batch)), sizes)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            means = row_sums(table[buckets], ends) / np.maximum(sizes, 1)[:, None]
            slope = softmax(means @ weights + bias)
            slope[np.arange(len(batch)), classes[batch]] -= 1
            back = slope @ weights.T / np.maximum(sizes, 1)[:, None]
            weights -= rate * means.T @ slope / len(batch)
            bias -= 0.1 * rate * slope.mean(axis=0)
            # Embeddings move by their own share of the text, so they take longer steps.
            np.subtract.at(table, buckets, 20 * rate * back[rows])
    scores = (table @ weights).astype(np.float32)
    calibrating = held if len(held) else fitted
    sizes = [max(len(features[i]), 1) for i in calibrating]
    logits = np.array([scores[features[i]].sum(axis=0) / n for i, n in zip(calibrating, sizes)]) + bias
    truth = classes[calibrating]
    temperatures = np.geomspace(0.05, 20, 61)
    losses = [
        -np.log(np.maximum(softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean() for t in temperatures
    ]
    temperature = float(temperatures[int(np.argmin(losses))])
    familiar, threshold = learn_familiar(
        [features[i] for i in fitted], classes[fitted], [features[i] for i in calibrating], rejected_share
    )
    return LanguageModel(languages, scores, bias, temperature, familiar, threshold)


def _letters(text: str) -> F.Column:
    """The text's words in small letters between single spaces; empty without any letter."""
    words = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), _NOT_LETTERS, " ")
    return F.when(words.rlike(_LETTER), F.concat(F.lit(" "), F.trim(words), F.lit(" "))).otherwise("")


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = 2500) -> LanguageModel:
    """Train on about ``sample`` of the rows that have a text with letters and a language.

    The sampled texts reach Spark's driver as arrays of hashed subwords.
    """
    usable = labelled.where(F.col(lang).isNotNull())
    chosen = bounded_sample(usable, sample, [c for c in usable.columns if c != text] if len(usable.columns) > 2 else None)
    letters = chosen.select(F.col(lang).cast("string").alias("label"), _letters(text).alias("text")).where("text <> ''")
    features, labels = collect_features(letters, _subwords)
    if not features:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, np.zeros(BUCKETS, np.float32), 0.0)
    return train(features, [str(label) for label in labels])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its probability ``lang_score`` and ``lang_accepted`` to each row.

    Columns of these names are replaced. A text without letters gets ``und``, 0.0 and false.
    """
    added = ["lang_pred", "lang_score", "lang_accepted"]
    kept = [c for c in docs.columns if c not in added]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, lang_score double, lang_accepted boolean")
    def predict(letters: pa.Array) -> pa.Array:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        best, score, familiar = [], [], []
        for _, data, offsets in text_blocks(letters):
            buckets, ends = _subwords(data, offsets)
            sizes = np.diff(ends)
            logits = row_sums(known.scores[buckets], ends) / np.maximum(sizes, 1)[:, None] + known.bias
            probable = known.probabilities(logits)
            blank = np.diff(offsets) == 0
            best.append(np.where(blank, len(known.languages), probable.argmax(axis=1)))
            score.append(np.where(blank, 0.0, probable.max(axis=1)))
            familiar.append(row_sums(known.familiar[buckets], ends) / np.maximum(sizes, 1) >= known.threshold)
        chosen = np.concatenate(best) if best else np.zeros(0, int)
        sure = np.concatenate(score) if score else np.zeros(0)
        accepted = (chosen < len(known.languages)) & (np.concatenate(familiar) if familiar else np.zeros(0, bool))
        return pa.StructArray.from_arrays(
            [pa.array(names[chosen], pa.string()), pa.array(sure), pa.array(accepted)], added
        )

    return docs.select(*[docs[c] for c in kept], predict(_letters(text)).alias("_language")).select(*kept, "_language.*")
