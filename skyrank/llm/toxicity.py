"""Toxicity by a bidirectional recurrent network with attention pooling, written in numpy.

Every word enters as a learned vector of its own, if several training texts had it, and the
mean of its character trigrams' vectors. Gated recurrent units read a window of words in both directions, attention weighs
the words' states, and their weighted mean gives the window's odds. A text is as toxic as the
worst of its overlapping windows, so a short insult in a long text counts in full.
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

BREAKS = SPACE + b".,;:!?\"'()[]{}|<>*#$%&_/\\-"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
CHAR_BUCKETS = 1 << 12


@dataclass
class Words:
    """The words of some texts: the type and text of each, and each type's hash and trigram buckets."""

    kind: np.ndarray
    text: np.ndarray
    word: np.ndarray
    chars: np.ndarray
    first: np.ndarray  # where each type's trigrams begin in ``chars``

    def subset(self, kinds: np.ndarray) -> "Words":
        """The same types only, without their places in texts."""
        sizes = np.diff(np.append(self.first, len(self.chars)))[kinds]
        first = np.cumsum(sizes) - sizes
        rows = np.repeat(self.first[kinds] - first, sizes) + np.arange(sizes.sum())
        return Words(self.kind[:0], self.text[:0], self.word[kinds], self.chars[rows], first)


def read_words(column: pa.Array) -> Words:
    """Lower-case words without punctuation."""
    data, texts = text_bytes(column)
    data = LOWER[data]
    found = spans(data, texts, lookup(BREAKS))
    _, example, kind = np.unique(found.hash, return_index=True, return_inverse=True)
    sizes = found.end[example] - found.start[example]
    first = np.cumsum(sizes) - sizes
    at = np.repeat(found.start[example] - first, sizes) + np.arange(sizes.sum())
    # One trigram around every byte, with a blank beyond both ends of the word.
    start, end = np.repeat(found.start[example], sizes), np.repeat(found.end[example], sizes)
    wide = data.astype(np.uint32)
    before = np.where(at > start, wide[np.maximum(at - 1, 0)], 32)
    after = np.where(at + 1 < end, wide[np.minimum(at + 1, len(data) - 1)], 32) if len(at) else before
    key = ((before << 16) | (wide[at] << 8) | after).astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(20)
    return Words(kind, found.text, found.hash[example], key.astype(np.int64), first)


def windows(text: np.ndarray, n_texts: int, length: int, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over each text's words: where they begin and end, and their text. None without words."""
    sizes = np.bincount(text, minlength=n_texts)
    number = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - length) // step)), 0)
    owner = np.repeat(np.arange(n_texts), number)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    begin = np.cumsum(sizes) - sizes
    start = begin[owner] + nth * step
    return start, np.minimum(start + length, begin[owner] + sizes[owner]), owner


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The parameters by name, the forward pass and its gradient."""

    def __init__(self, vocabulary: np.ndarray, dims: int = 8, hidden: int = 8, length: int = 32, step: int = 24, seed: int = 3):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.hidden, self.length, self.step = hidden, length, step
        self.vocabulary = vocabulary  # sorted hashes of the words with a vector of their own
        self.p = {"word": np.zeros((len(vocabulary) + 1, dims), np.float32), "char": normal(CHAR_BUCKETS, dims, scale=0.3)}
        for side in "fb":
            self.p |= {f"in_{side}": normal(2 * dims, 3 * hidden, scale=0.4), f"bias_{side}": np.zeros(3 * hidden, np.float32),
                       f"state_{side}": normal(hidden, 3 * hidden, scale=0.3)}
        self.p |= {"attend": normal(2 * hidden, scale=0.3), "out": normal(2 * hidden, scale=0.3), "const": np.zeros(1, np.float32)}
        self.scale, self.shift = 1.0, 0.0  # of a text's worst window, in log odds

    def own(self, words: Words) -> np.ndarray:
        """The row of each type's own vector; the last row, zero, for unknown words."""
        if not len(self.vocabulary):
            return np.zeros(len(words.word), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words.word), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words.word, at, len(self.vocabulary))

    def inputs(self, words: Words) -> np.ndarray:
        """One row per word type: its own vector and the mean of its trigrams' vectors."""
        if not len(words.word):
            return np.zeros((0, 2 * self.p["word"].shape[1]), np.float32)
        n = np.diff(np.append(words.first, len(words.chars)))[:, None]
        return np.concatenate([self.p["word"][self.own(words)], np.add.reduceat(self.p["char"][words.chars], words.first) / n], axis=1).astype(np.float32)

    def forward(self, inputs: np.ndarray, kind: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Log odds of windows given as word types (time by window); ``keep`` returns what the gradient needs."""
        steps, n = kind.shape
        h = self.hidden
        states = np.zeros((steps, n, 2 * h), np.float32)
        kept = {}
        for side, order, at in (("f", range(steps), slice(0, h)), ("b", range(steps - 1, -1, -1), slice(h, 2 * h))):
            given = inputs @ self.p[f"in_{side}"] + self.p[f"bias_{side}"]
            u, state, trail = self.p[f"state_{side}"], np.zeros((n, h), np.float32), {}
            for t in order:
                x, r = given[kind[t]], state @ u
                gates = sigmoid(x[:, :2 * h] + r[:, :2 * h])
                new = np.tanh(x[:, 2 * h:] + gates[:, h:] * r[:, 2 * h:])
                if keep:
                    trail[t] = state, gates, new, r[:, 2 * h:]
                state = (new + gates[:, :h] * (state - new)) * mask[t][:, None]
                states[t, :, at] = state
            kept[side] = trail
        weight = np.where(mask, states @ self.p["attend"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        odds = pooled @ self.p["out"] + self.p["const"]
        return (odds, states, weight, pooled, kept) if keep else odds

    def gradient(self, words: Words, kind: np.ndarray, mask: np.ndarray, y: np.ndarray, importance: np.ndarray) -> dict:
        """The gradient of the weighted log loss; ``kind`` must hold every type of ``words``."""
        inputs = self.inputs(words)
        odds, states, weight, pooled, kept = self.forward(inputs, kind, mask, keep=True)
        h, g = self.hidden, {}
        error = ((sigmoid(odds) - y) * importance / len(y)).astype(np.float32)
        g["out"], g["const"] = error @ pooled, error.sum(keepdims=True)
        back = error[:, None] * self.p["out"]
        pull = np.einsum("tnh,nh->tn", states, back)
        pull = weight * (pull - (weight * pull).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", pull, states)
        into = weight[:, :, None] * back + pull[:, :, None] * self.p["attend"]
        d_inputs = np.zeros_like(inputs)
        by_type = np.argsort(kind, axis=None, kind="stable")
        begins = np.searchsorted(kind.ravel()[by_type], np.arange(len(inputs)))
        for side, order, at in (("f", range(len(kind) - 1, -1, -1), slice(0, h)), ("b", range(len(kind)), slice(h, 2 * h))):
            u, d_state = self.p[f"state_{side}"], np.zeros((kind.shape[1], h), np.float32)
            d_u, d_steps = np.zeros_like(u), np.zeros((*kind.shape, 3 * h), np.float32)
            for t in order:
                state, gates, new, r = kept[side][t]
                d = (d_state + into[t, :, at]) * mask[t][:, None]
                keep, reset = gates[:, :h], gates[:, h:]
                d_new = d * (1 - keep) * (1 - new ** 2)
                d_gates = np.concatenate([d * (state - new), d_new * r], axis=1) * gates * (1 - gates)
                d_r = np.concatenate([d_gates, d_new * reset], axis=1)
                d_u += state.T @ d_r
                d_state = d * keep + d_r @ u.T
                d_steps[t] = np.concatenate([d_gates, d_new], axis=1)
            d_given = np.add.reduceat(d_steps.reshape(-1, 3 * h)[by_type], begins)
            g[f"state_{side}"], g[f"bias_{side}"], g[f"in_{side}"] = d_u, d_given.sum(axis=0), inputs.T @ d_given
            d_inputs += d_given @ self.p[f"in_{side}"].T
        dims = self.p["word"].shape[1]
        n = np.diff(np.append(words.first, len(words.chars)))
        sums = lambda at, rows, size: np.stack([np.bincount(at, column, size) for column in rows.T], axis=1).astype(np.float32)
        g["word"] = sums(self.own(words), d_inputs[:, :dims], len(self.p["word"]))
        g["word"][-1] = 0
        g["char"] = sums(words.chars, np.repeat(d_inputs[:, dims:] / n[:, None], n, axis=0), CHAR_BUCKETS)
        return g

    def window_odds(self, words: Words, start: np.ndarray, end: np.ndarray, at_once: int = 4096) -> np.ndarray:
        """Log odds of every window, shorter ones padded."""
        inputs, out = self.inputs(words), np.zeros(len(start), np.float32)
        for a in range(0, len(start), at_once):
            kind, mask = self.laid_out(words, start[a:a + at_once], end[a:a + at_once])
            out[a:a + at_once] = self.forward(inputs, kind, mask)
        return out

    def laid_out(self, words: Words, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = start + np.arange(self.length)[:, None]
        return words.kind[np.minimum(place, len(words.kind) - 1)], place < end

    def worst(self, column: pa.Array) -> np.ndarray:
        """The log odds of each text's worst window; minus infinity without words."""
        words = read_words(column)
        start, end, text = windows(words.text, len(column), self.length, self.step)
        out = np.full(len(column), -np.inf)
        np.maximum.at(out, text, self.window_odds(words, start, end))
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; 0 for texts without words."""
        worst = self.worst(column)
        known = np.isfinite(worst)
        out = np.zeros(len(worst))
        out[known] = sigmoid(self.scale * worst[known] + self.shift)
        return out


def fit(column: pa.Array, labels: np.ndarray, least_steps: int = 500, least_texts: int = 8, batch: int = 256, rate: float = 0.01,
        start_texts: int = 16, seed: int = 5) -> Network:
    """Fit a network to texts labelled 0 or 1.

    Only texts are labelled, not windows. In the first fifth of the epochs every window of a toxic text
    counts as toxic; after that only the worst ones of each toxic text do, and its others are
    left out. Words of fewer than ``least_texts`` texts are known by their characters alone. Last, a line through the worst
    windows' log odds is fitted to the texts' labels. With one class only, the network gives
    every text that class.

    The words' own vectors start from how much more often toxic texts have the word. That
    start counts less the more toxic texts there are to learn from: half with ``start_texts``.
    """
    words, rng = read_words(column), np.random.default_rng(seed)
    texts, kinds = np.divmod(np.unique(words.text * len(words.word) + words.kind), max(1, len(words.word)))
    spread = np.bincount(kinds, minlength=len(words.word))
    network = Network(np.sort(words.word[spread >= least_texts]), seed=seed)
    if len(np.unique(labels)) < 2 or not len(words.word):
        network.scale, network.shift = 0.0, 3.0 if labels.any() else -3.0
        return network
    toxic = np.bincount(kinds[labels[texts] == 1], minlength=len(words.word))
    excess = np.log((toxic + 1) / (labels.sum() + 2)) - np.log((spread - toxic + 1) / ((labels == 0).sum() + 2))
    network.p["word"][network.own(words), 0] = excess * start_texts / (start_texts + labels.sum())
    network.p["word"][-1] = 0
    start, end, text = windows(words.text, len(column), network.length, network.step)
    y = labels[text].astype(np.float32)
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.p.items()}
    used, n = np.arange(len(y)), 0
    fifth = max(1, round(least_steps * batch / (5 * len(y))))
    for epoch in range(5 * fifth):
        if epoch >= fifth:
            odds = network.window_odds(words, start, end)
            best = np.full(len(column), -np.inf)
            np.maximum.at(best, text, odds)
            used = np.flatnonzero((y == 0) | (odds >= best[text] - 1.0))
        importance = np.where(y == 1, (y[used] == 0).sum() / max(1, (y[used] == 1).sum()), 1.0).astype(np.float32)
        order = rng.permutation(used)
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            kind, mask = network.laid_out(words, start[rows], end[rows])
            types, kind = np.unique(kind, return_inverse=True)
            g = network.gradient(words.subset(types), kind.reshape(mask.shape), mask, y[rows], importance[rows])
            n += 1
            for k, (first, second) in moment.items():
                first += 0.1 * (g[k] - first)
                second += 0.01 * (g[k] ** 2 - second)
                network.p[k] -= rate * (first / (1 - 0.9 ** n)) / (np.sqrt(second / (1 - 0.99 ** n)) + 1e-6)
    worst = network.worst(column)
    known = np.isfinite(worst)
    network.scale, network.shift = line(worst[known], labels[known])
    return network


def line(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Slope and constant of a logistic regression on one variable, slightly held back."""
    w, rows = np.array([1.0, 0.0]), np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(rounds):
        p = sigmoid(rows @ w)
        slope = rows.T @ (p - y) + 0.1 * (w - [1.0, 0.0])
        w -= np.linalg.solve((rows.T * (p * (1 - p) + 1e-6)) @ rows + 0.1 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def score(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (probability of toxicity) of every whole text; 0 for null and texts without words.

    Repeated rows get equal scores, other columns are ignored, an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(network.score(b.column("text")), pa.float64())],
                                             ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def accepted(docs: DataFrame, network: Network, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``threshold``; null and empty texts stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, text_col, 1 << 20):
            yield b.filter(pa.array(network.score(b.column(text_col)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def fitted(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> Network:
    """A network fitted to a sample of ``labels`` (``doc_id``, ``toxic`` 0 or 1) of at most ``per_class`` a class."""
    return fit(*sample(docs, labels, "toxic", per_class))
