"""Language identification by multinomial naive Bayes over hashed character n-grams.

The n-gram counts of every language are summed over all training texts by the cluster. The
model that reaches the tasks is one matrix of log probabilities, languages by hash buckets,
whose size does not depend on the number of documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.llm.batches import slices

UNKNOWN = "und"


def ngrams(texts: list[str | None], buckets: int, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the hash bucket of every n-gram of 1 to ``longest`` lower-case characters."""
    joined = "\0".join((t or "").replace("\0", " ") for t in texts).lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    text = np.cumsum(codes == 0)
    numbers, found = [], []
    key, inside = np.zeros(len(codes), np.uint32), np.ones(len(codes), bool)
    for n in range(longest):
        size = max(0, len(codes) - n)
        key = (key[:size] ^ codes[n:]) * np.uint32(0x9E3779B1) + np.uint32(n + 1)
        key ^= key >> np.uint32(15)
        inside = inside[:size] & (codes[n:] != 0)
        found.append((key[inside] * np.uint32(0x85EBCA6B) >> np.uint32(8)) % np.uint32(buckets))
        numbers.append(text[:size][inside])
    return np.concatenate(numbers), np.concatenate(found).astype(np.int64)


@dataclass
class Model:
    """Languages, the log of their share of the training texts, and log probabilities per hash bucket."""

    languages: list[str]
    prior: np.ndarray
    logs: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 without letters."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        text, bucket = ngrams(texts, self.logs.shape[1])
        total = np.stack([np.bincount(text, row[bucket], len(texts)) for row in self.logs], axis=1) + self.prior
        share = np.exp(total - total.max(axis=1, keepdims=True))
        best = total.argmax(axis=1)
        score = share[np.arange(len(texts)), best] / share.sum(axis=1)
        plain = np.array([not any(map(str.isalpha, t or "")) for t in texts], bool)
        return [UNKNOWN if p else self.languages[b] for b, p in zip(best, plain)], np.where(plain, 0.0, score)


def fit(docs: DataFrame, buckets: int = 1 << 14, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Count the n-grams of all ``docs`` with a language and a text. Without any, all predictions are ``und``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for b in slices(batches, "text", 1 << 20):
            langs = b.column("lang").dictionary_encode()
            names, code = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            text, bucket = ngrams(b.column("text").to_pylist(), buckets)
            sums = np.bincount(code[text] * buckets + bucket, minlength=len(names) * buckets).reshape(len(names), buckets)
            for name, row, n in zip(names, sums, np.bincount(code, minlength=len(names))):
                counts[name] = counts.get(name, 0) + np.append(row, n)
        for name, row in counts.items():  # bucket number `buckets` holds the number of texts
            full = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(full), pa.string()), pa.array(full), pa.array(row[full])],
                                             ["lang", "bucket", "n"])

    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sums = (rows.where("text is not null and lang is not null").mapInArrow(run, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(sums["lang"].to_pylist()))
    counts = np.zeros((len(names), buckets + 1))
    place = {name: i for i, name in enumerate(names)}
    counts[[place[x] for x in sums["lang"].to_pylist()], sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    smooth = counts[:, :-1] + 0.5
    return Model(names, np.log(counts[:, -1] / max(1, counts[:, -1].sum())), np.log(smooth / smooth.sum(axis=1, keepdims=True)))


def identify(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             buckets: int = 1 << 14) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text, learned from the rows where ``learn`` holds.

    Texts that are null or have no letter get ``und`` with score 0. Repeated rows get equal
    results; other columns are ignored; an empty table gives an empty result.
    """
    model = fit(docs.where(learn), buckets, text_col, lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1 << 20):
            langs, scores = model.predict(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
