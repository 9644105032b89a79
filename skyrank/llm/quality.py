"""A quality classifier of supervised subword embeddings.

Every word, character n-gram and immediate repetition of a word has a learned vector, found
by its hash. A document is the average of its vectors, and a softmax over two classes
reads its quality. The vectors are fitted by stochastic gradient descent in numpy. Because
the softmax is linear in the average, a fitted model keeps one number per hash bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.llm.batches import slices
from skyrank.llm.labelled import sample
from skyrank.llm.words import SPACE, lookup, spans, text_bytes


def features(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The text number and hash bucket of each word, 4-byte n-gram and repeated word; ``buckets`` is a power of two."""
    data, texts = text_bytes(column)
    words = spans(data, texts, lookup(SPACE))
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1]))
    owner = np.repeat(np.arange(len(column)), np.diff(texts))
    grams = np.zeros(max(0, len(data) - 3), np.uint32)
    for i in range(4):
        grams = (grams << np.uint32(8)) | data[i:i + len(grams)]
    same = owner[:len(grams)] == owner[3:]
    grams = (grams[same] * np.uint32(0x9E3779B1)) >> np.uint32(33 - buckets.bit_length())
    keys = np.concatenate([words.hash, np.full(len(again), 0x5EED, np.uint64)]) & np.uint64(buckets - 1)
    return (np.concatenate([words.text, words.text[again], owner[:len(same)][same]]),
            np.concatenate([keys.astype(np.int64), grams.astype(np.int64)]))


@dataclass
class Model:
    """What each hash bucket adds to the log odds of good quality, averaged over a text; and the constant."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability of good quality of each text; a text without features has the constant's."""
        text, bucket = features(column, len(self.weights))
        total = np.bincount(text, self.weights[bucket], len(column))
        odds = total / np.maximum(1, np.bincount(text, minlength=len(column))) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit(column: pa.Array, labels: np.ndarray, buckets: int = 1 << 16, dims: int = 8, steps: int = 300,
        rate: float = 40.0, batch: int = 32, seed: int = 7) -> Model:
    """Fit vectors and softmax by gradient descent, about ``steps`` mini-batches; both classes weigh the same."""
    counts = np.bincount(labels, minlength=2)
    if not counts.all():  # one class only: its share is all there is to learn
        return Model(np.zeros(buckets), 0.0 if not len(labels) else 3.0 * (1 if counts[1] else -1))
    rng = np.random.default_rng(seed)
    text, bucket = features(column, buckets)
    keys, n = np.unique(text * buckets + bucket, return_counts=True)
    text, bucket = keys // buckets, keys % buckets
    share = n / np.bincount(text, n, len(column))[text]
    first = np.searchsorted(text, np.arange(len(column) + 1))
    vectors = rng.normal(0, 0.1, (buckets, dims))
    out, bias = rng.normal(0, 0.5, (dims, 2)), np.zeros(2)
    weight = len(labels) / (2 * counts[labels])
    filled = np.flatnonzero(np.diff(first))
    epochs = max(2, -(-steps * batch // max(1, len(filled))))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(filled)
        for at in range(0, len(order), batch):
            docs = order[at:at + batch]
            sizes = first[docs + 1] - first[docs]
            rows = np.repeat(first[docs] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
            mean = np.add.reduceat(vectors[bucket[rows]] * share[rows, None], np.concatenate([[0], np.cumsum(sizes)[:-1]]))
            logits = mean @ out + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(docs)), labels[docs]] -= 1
            p *= weight[docs, None] / len(docs)
            back = p @ out.T
            out -= step / rate * 0.5 * mean.T @ p
            bias -= step / rate * 0.05 * p.sum(axis=0)
            np.add.at(vectors, bucket[rows], -step * share[rows, None] * np.repeat(back, sizes, axis=0))
    return Model(vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0]))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (probability of good quality) of every whole text; null counts as empty.

    Repeated rows get equal scores, other columns are ignored, an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.score(b.column("text")))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def classify(docs: DataFrame, labels: DataFrame, per_class: int = 1000, **columns) -> DataFrame:
    """Fit on a sample of ``labels`` (``doc_id``, ``quality`` 0 or 1), at most ``per_class`` a class, and score all ``docs``."""
    return score(docs, fit(*sample(docs, labels, "quality", per_class)), **columns)
