"""Quality rules: hard limits on document statistics, and boosted trees over the same statistics.

The trees are fitted in numpy to labelled documents and may only move the way that their
constraints allow: more symbols, repeated lines or repeated words never make a document
better. All trees are complete and of one depth, so a fitted model is three arrays, and
scoring a batch is one step down all trees at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.llm.batches import slices
from skyrank.llm.labelled import sample
from skyrank.llm.words import BASE, SPACE, lookup, mixed, per_text, powers, spans, text_bytes

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct")
#: Features of the trees, and whether more of each may only help (1), only harm (-1) or either (0).
DIRECTION = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1, "upper": -1, "marks": -1,
             "distinct": 1}


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` per text; null is an empty text.

    ``word_chars`` are the code points in words. ``n_symbols`` counts ``#*$%&|<>``. ``n_dup_lines``
    counts lines with a word that equal an earlier line. ``n_repeat_words`` counts the words in
    8-word windows that the text has twice or more, the first one included. ``n_upper`` and
    ``n_marks`` count ASCII capitals and exclamation marks, ``n_distinct`` the different words.
    """
    data, texts = text_bytes(column)
    space = lookup(SPACE)
    words = spans(data, texts, space)
    n = len(column)
    lines = spans(data, texts, lookup(b"\n"))
    worded = np.concatenate([[0], np.cumsum(~space[data])])
    full = worded[lines.end] > worded[lines.start]
    same_line = repeats(lines.text[full], lines.hash[full])
    # A window's key is a polynomial over the hashes of its words.
    size = max(0, len(words.hash) - WINDOW + 1)
    window = np.zeros(size, np.uint64)
    for i, p in enumerate(powers(BASE, WINDOW)):
        window += words.hash[i:i + size] * p
    inside = np.flatnonzero(words.text[:size] == words.text[WINDOW - 1:]) if size else np.zeros(0, np.int64)
    twice = inside[repeats(words.text[inside], window[inside], first=True)]
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0
    return np.stack([
        np.bincount(words.text, minlength=n),
        per_text(~space[data] & ((data & 0xC0) != 0x80), texts),
        per_text(lookup(SYMBOLS)[data], texts),
        np.bincount(lines.text[full][same_line], minlength=n),
        np.bincount(words.text[covered], minlength=n),
        per_text((data >= 65) & (data <= 90), texts),
        per_text(data == 33, texts),
        np.bincount(words.text[~repeats(words.text, words.hash)], minlength=n),
    ], axis=1).astype(np.int64)


def repeats(text: np.ndarray, key: np.ndarray, first: bool = False) -> np.ndarray:
    """Which entries have the text and key of an earlier one; with ``first``, of any other one."""
    both = mixed(key ^ (text.astype(np.uint64) * np.uint64(BASE)))
    order = np.argsort(both, kind="stable")
    equal = both[order][1:] == both[order][:-1]
    out = np.zeros(len(both), bool)
    out[order[1:][equal]] = True
    if first:
        out[order[:-1][equal]] = True
    return out


def shares(counts: np.ndarray) -> np.ndarray:
    """The trees' features (``DIRECTION``) from the counts."""
    words, chars, symbols, lines, repeat, upper, marks, distinct = counts.T.astype(float)
    some = np.maximum(words, 1)
    return np.stack([np.log1p(words), chars / some, symbols / some, lines / some, repeat / some, upper / np.maximum(chars, 1),
                     marks / some, distinct / some], axis=1)


@dataclass
class Trees:
    """Complete binary trees: the feature and threshold of every inner node, the value of every leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of features."""
        depth = int(np.log2(self.leaf.shape[1]))
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def boost(x: np.ndarray, y: np.ndarray, direction: tuple[int, ...], trees: int = 60, depth: int = 3, rate: float = 0.2,
          bins: int = 48, least: float = 2.0) -> Trees:
    """Fit trees to 0/1 labels by second-order boosting on binned features.

    A split on a constrained feature must order its two values the right way, and everything
    below keeps to its side of their middle, so the whole model is monotone. With one class
    only, or no rows, the model is a constant.
    """
    mean = np.clip(y.mean() if len(y) else 0.5, 0.02, 0.98)
    start = float(np.log(mean / (1 - mean)))
    inner = 2 ** depth - 1
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    if len(np.unique(y)) < 2:
        return out
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    total = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        stack = [(0, np.arange(len(y)), -np.inf, np.inf)]
        while stack:
            node, rows, low, high = stack.pop()
            value = np.clip(slope[rows].sum() / (curve[rows].sum() + 1.0), low, high)
            if node >= inner:
                out.leaf[t, node - inner] = rate * value
                total[rows] += rate * value
                continue
            split = best_split(binned[rows], slope[rows], curve[rows], edges, direction, low, high, least)
            if split is None:  # nothing to gain: all rows go left, and both sides have the same value
                stack += [(2 * node + 1, rows, value, value), (2 * node + 2, rows[:0], value, value)]
                continue
            f, cut, left, right = split
            out.feature[t, node], out.threshold[t, node] = f, edges[f][cut]
            middle, over = (left + right) / 2, binned[rows, f] > cut
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            stack += [(2 * node + 1, rows[~over], *bounds[direction[f]][0]), (2 * node + 2, rows[over], *bounds[direction[f]][1])]
    return out


def best_split(binned, slope, curve, edges, direction, low, high, least):
    """The feature, cut and two values with the largest gain, or None."""
    best, found = 1e-6, None
    whole = slope.sum() ** 2 / (curve.sum() + 1.0)
    for f, sign in enumerate(direction):
        n = len(edges[f]) + 1
        g, h = (np.cumsum(np.bincount(binned[:, f], w, n))[:-1] for w in (slope, curve))
        n_left = np.cumsum(np.bincount(binned[:, f], minlength=n))[:-1]
        rest_g, rest_h = slope.sum() - g, curve.sum() - h
        left, right = np.clip(g / (h + 1.0), low, high), np.clip(rest_g / (rest_h + 1.0), low, high)
        gain = g ** 2 / (h + 1.0) + rest_g ** 2 / (rest_h + 1.0) - whole
        gain[(n_left < least) | (len(binned) - n_left < least) | (sign * (right - left) < 0)] = 0
        if len(gain) and gain.max() > best:
            cut = int(gain.argmax())
            best, found = gain[cut], (f, cut, left[cut], right[cut])
    return found


def judge(docs: DataFrame, model: Trees, id_col: str = "doc_id", text_col: str = "text", least_words: int = 20,
          most_repeated: int = 30, threshold: float = 0.5) -> DataFrame:
    """Statistics and verdict for every whole text.

    ``base_failed`` means fewer than ``least_words`` words or more than ``most_repeated`` percent of
    repeated words; ``kept`` means neither, and a score of at least ``threshold`` from the trees.
    A null or empty text has no words and fails. Repeated rows get equal verdicts, other
    columns are ignored, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1 << 20):
            counts = statistics(b.column("text"))
            failed = (counts[:, 0] < least_words) | (100 * counts[:, 4] > most_repeated * counts[:, 0])
            score = model.score(shares(counts))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *map(pa.array, counts.T[:5]), pa.array(failed), pa.array(score), pa.array(~failed & (score >= threshold))],
                ["doc_id", *COUNTS[:5], "base_failed", "score", "kept"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = ", ".join(f"{c} long" for c in COUNTS[:5])
    return rows.mapInArrow(run, f"doc_id long, {counts}, base_failed boolean, score double, kept boolean")


def fitted(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> Trees:
    """Trees fitted to a sample of ``labels`` (``doc_id``, ``quality`` 0 or 1) of at most ``per_class`` a class."""
    texts, y = sample(docs, labels, "quality", per_class)
    pieces = slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", 1 << 20)
    counts = [statistics(b.column("text")) for b in pieces]
    return boost(shares(np.concatenate(counts) if counts else np.zeros((0, len(COUNTS)))), y, tuple(DIRECTION.values()))
