"""Document quality from learned subword embeddings.

Every word and every character 3- and 4-gram of a word owns a hashed vector.
A word is the mean of its vectors, a document the mean of its words, and a
softmax layer turns that into a probability. Both layers are trained together
by stochastic gradient descent in numpy. A word that repeats the word before
it adds one more "word", so stuttering text is visible to an average.
"""

from __future__ import annotations

import operator
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgraph.llm.labelled import train_on_sample
from mailgraph.llm.memo import Memo

BUCKETS = 1 << 17
REPEAT = "\x00repeat"
MEMO_BYTES = 64 << 20


def subwords(word: str) -> list[str]:
    """The word itself and its character 3- and 4-grams, with word ends marked."""
    if word == REPEAT:
        return [REPEAT]
    w = f"<{word}>"
    return [f" {w}", *(w[i : i + n] for n in (3, 4) for i in range(len(w) - n + 1))]


def bucket(gram: str) -> int:
    return zlib.crc32(gram.encode("utf-8", "surrogatepass")) & (BUCKETS - 1)


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a document and the weight of each in the document's mean."""
    words = text.split()
    counts = Counter(words)
    repeats = sum(map(operator.eq, words, words[1:]))
    if repeats:
        counts[REPEAT] = repeats
    total = len(words) + repeats
    weights: Counter = Counter()
    for word, n in counts.items():
        grams = subwords(word)
        share = n / total / len(grams)
        for g in grams:
            weights[bucket(g)] += share
    return np.fromiter(weights.keys(), np.int64, len(weights)), np.fromiter(weights.values(), np.float32, len(weights))


@dataclass
class QualityModel:
    """``vectors``: one row per bucket. ``output``: one row per label. ``bias``: one value per label."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def bucket_logits(self) -> np.ndarray:
        """What each bucket adds to the log odds of label 1; the model is linear after the mean."""
        return self.vectors @ (self.output[1] - self.output[0])


def fit_quality(
    texts: list[str], labels: list[int], dims: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 7
) -> QualityModel:
    """Train vectors and softmax layer by adaptive stochastic gradient descent, one document at a time.

    Without documents of both labels the vectors stay zero and the bias gives
    the smoothed share of label 1 (one half without any document).
    """
    ones = sum(labels)
    share = (ones + 1) / (len(labels) + 2)
    bias = np.log([1 - share, share])
    output = np.zeros((2, dims))
    if not 0 < ones < len(labels):
        return QualityModel(np.zeros((BUCKETS, dims), np.float32), output, bias)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    output = rng.normal(0, 0.1, (2, dims))
    seen_v, seen_o, seen_b = np.full(BUCKETS, 1e-6, np.float32), 1e-6, 1e-6
    bags = [bag(t) for t in texts]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            ids, weights = bags[i]
            hidden = weights @ vectors[ids] if len(ids) else np.zeros(dims)
            logits = output @ hidden + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = error @ output
            seen_b += float(error @ error)
            bias -= step * error / seen_b**0.5
            if not len(ids):
                continue
            grad_o = np.outer(error, hidden)
            seen_o += float((grad_o**2).sum())
            output -= step * grad_o / seen_o**0.5
            seen_v[ids] += weights**2 * float(back @ back)
            vectors[ids] -= (step * weights / np.sqrt(seen_v[ids]))[:, None] * back.astype(np.float32)
    return QualityModel(vectors, output, bias)


@lru_cache(maxsize=1)
def _word_logits(logits: bytes) -> Memo:
    """word -> its share of a document's log odds; one memory serves all tasks of a worker process."""
    of_bucket = np.frombuffer(logits, np.float32).tolist()

    def compute(word: str) -> float:
        grams = subwords(word)
        return sum(of_bucket[bucket(g)] for g in grams) / len(grams)

    return Memo(compute, MEMO_BYTES)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a document has label 1; null text scores as empty text. Whole texts are read."""
    logits, bias = model.bucket_logits().astype(np.float32).tobytes(), float(model.bias[1] - model.bias[0])

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        known = _word_logits(logits)
        out = np.full(len(column), bias)
        for i, value in enumerate(column):
            words = (value.as_py() or "").split()
            if words:
                repeats = sum(map(operator.eq, words, words[1:]))
                total = sum(map(known.__getitem__, words)) + repeats * known[REPEAT]
                out[i] += total / (len(words) + repeats)
        return pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))))

    return score(text)


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each label; see ``train_on_sample``."""
    return train_on_sample(docs, labels, "quality", per_class, fit_quality)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score ``threshold`` or more, all their columns unchanged."""
    return docs.where(quality_score(F.col("text"), train_quality(docs, labels)) >= threshold)
