"""Phrases whose words occur together more often than their parts suggest, per language.

Two passes over the texts. The first counts words. The second counts phrases of two and three
words in counting quotient filters: the numbers of a phrase's words are packed into one 63-bit
key, and an invertible permutation spreads the keys evenly. A key's leading bits, the
quotient, name its shard; only the rest is stored, sorted, beside its count. Nothing is lost:
filters of one shard are merged by sorting, and a key gives its words back.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyrank.llm.batches import slices, whole_groups
from skyrank.llm.staging import staged
from skyrank.llm.words import MIX, lookup, mixed, spans, text_bytes

#: Bits of a word's number. More frequent words than this allows are counted as text.
BITS = 21
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BETWEEN_PIECES = lookup(b".,;:!?\n\v\f\r")
BETWEEN_WORDS = BETWEEN_PIECES | lookup(b" \t")


def permuted_back(keys: np.ndarray) -> np.ndarray:
    """The inverse of :func:`skyrank.llm.words.mixed`."""
    keys = keys ^ (keys >> np.uint64(29)) ^ (keys >> np.uint64(58))
    keys = keys * np.uint64(pow(int(MIX), -1, 1 << 64))
    return keys ^ (keys >> np.uint64(32))


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge filters: each key once, in order, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def stored(keys: np.ndarray, quotient: int) -> bytes:
    """The keys without the whole bytes that their quotient fills."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :8 - quotient // 8].tobytes()


def restored(data: bytes, quotient: int, shard: int) -> np.ndarray:
    width = 8 - quotient // 8
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel() | np.uint64(shard >> quotient % 8 << 8 * width)


class Texts:
    """The words of a batch of texts, with hashes that differ between languages, and where phrases may run on."""

    def __init__(self, batch: pa.RecordBatch):
        data, texts = text_bytes(batch.column("text"))
        self.data = LOWER[data]
        self.words = spans(self.data, texts, BETWEEN_WORDS)
        self.hash = mixed(self.words.hash ^ batch.column("of").to_numpy().view(np.uint64)[self.words.text])
        piece = np.concatenate([[0], np.cumsum(BETWEEN_PIECES[data])])[self.words.start]
        self.runs_on = (piece[1:] == piece[:-1]) & (self.words.text[1:] == self.words.text[:-1])

    def word(self, i: int) -> str:
        return self.data[self.words.start[i]:self.words.end[i]].tobytes().decode()


def with_language(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    return docs.select(F.col(text_col).cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("of"))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs per language; a row with a null word holds the number of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1 << 22):
            found = Texts(b)
            hashes, first, n = np.unique(found.hash, return_index=True, return_counts=True)
            lang = b.column("lang").take(pa.array(found.words.text[first]))
            yield pa.RecordBatch.from_arrays([lang, pa.array([found.word(i) for i in first], pa.string()), pa.array(hashes.view(np.int64)),
                                              pa.array(n)], ["lang", "word", "hash", "n"])
            langs = b.column("lang").dictionary_encode()
            n = np.bincount(langs.indices.to_numpy()[found.words.text], minlength=len(langs.dictionary))
            empty = pa.nulls(len(n))
            yield pa.RecordBatch.from_arrays([langs.dictionary, empty.cast(pa.string()), empty.cast(pa.int64()), pa.array(n)],
                                             ["lang", "word", "hash", "n"])

    return texts.mapInArrow(run, "lang string, word string, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def phrase_counts(texts: DataFrame, words: DataFrame, least: int, n_words: int, most_words: int = (1 << BITS) - 1,
                  at_once: int = 1 << 22) -> DataFrame:
    """``lang``, ``words`` and count ``a`` of all phrases of two and three words that occur ``least`` times or more.

    A phrase is at most as frequent as its words, so only ``words`` with that count matter. The
    most frequent ``most_words`` of them are numbered and reach every task as one array of hashes.
    Phrases with any other of them are counted as text, which costs more but leaves none out.
    ``at_once`` bounds the keys that a task holds before it hands its filters on.
    """
    hashes = words.orderBy(F.desc("n"), "hash").limit(most_words).select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    values, times = np.unique(hashes, return_counts=True)
    known = texts.sparkSession.sparkContext.broadcast(values[times == 1])  # words that share a hash are counted as text
    # Quotients grow with the corpus, so that a shard's keys fit into one task.
    quotient = max(8, (2 * n_words // at_once).bit_length())

    def numbered(found: Texts) -> np.ndarray:
        if not len(known.value):
            return np.zeros(len(found.hash), np.uint64)
        at = np.minimum(np.searchsorted(known.value, found.hash), len(known.value) - 1)
        return np.where(known.value[at] == found.hash, at + 1, 0).astype(np.uint64)

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, fresh = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def shards() -> pa.RecordBatch:
            shard, first = np.unique(keys >> np.uint64(64 - quotient), return_index=True)
            ends = [*first[1:], len(keys)]
            return pa.RecordBatch.from_arrays(
                [pa.array(shard.astype(np.int64)), pa.array([stored(keys[i:j], quotient) for i, j in zip(first, ends)], pa.binary()),
                 pa.array([counts[i:j].astype("<i8").tobytes() for i, j in zip(first, ends)], pa.binary())], ["shard", "keys", "counts"])

        for b in slices(batches, "text", 1 << 22):
            found = Texts(b)
            number, on = numbered(found), found.runs_on
            two = on & (number[:-1] > 0) & (number[1:] > 0)
            key = number[:-1] << np.uint64(2 * BITS) | number[1:] << np.uint64(BITS)
            three = two[:-1] & two[1:]
            fresh += [key[two], key[:-1][three] | number[2:][three]]
            if sum(map(len, fresh)) > at_once:
                new = mixed(np.concatenate(fresh))
                keys, counts = added_up(np.concatenate([keys, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
                fresh = []
                if len(keys) > at_once:
                    yield shards()
                    keys, counts = keys[:0], counts[:0]
        if fresh:
            new = mixed(np.concatenate(fresh))
            keys, counts = added_up(np.concatenate([keys, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        yield shards()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in whole_groups(batches, "shard"):
            shard = b.column("shard").to_numpy()
            first = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
            for i, j in zip(first, [*first[1:], len(shard)]):
                keys = restored(b"".join(b.column("keys")[i:j].to_pylist()), quotient, int(shard[i]))
                keys, counts = added_up(keys, np.frombuffer(b"".join(b.column("counts")[i:j].to_pylist()), "<i8"))
                often = counts >= least
                packed = permuted_back(keys[often])
                numbers = [(packed >> np.uint64(shift)).astype(np.int64) & (1 << BITS) - 1 for shift in (2 * BITS, BITS, 0)]
                hashes = [pa.array(known.value[np.maximum(n, 1) - 1].view(np.int64), mask=n == 0) for n in numbers]
                yield pa.RecordBatch.from_arrays([*hashes, pa.array(counts[often])], ["w1", "w2", "w3", "a"])

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1 << 20):
            found = Texts(b)
            number, on = numbered(found), found.runs_on
            for size in (2, 3):
                n = max(0, len(number) - size + 1)
                inside, other = np.ones(n, bool), np.zeros(n, bool)
                for i in range(size):
                    other |= number[i:n + i] == 0
                    inside &= on[i:n + i] if i < size - 1 else True
                at = np.flatnonzero(inside & other)
                yield pa.RecordBatch.from_arrays([b.column("lang").take(pa.array(found.words.text[at])),
                                                  pa.array([[found.word(i + k) for k in range(size)] for i in at], pa.list_(pa.string()))],
                                                 ["lang", "words"])

    shards = texts.mapInArrow(filters, "shard long, keys binary, counts binary").repartition("shard").sortWithinPartitions("shard")
    found = shards.mapInArrow(merged, "w1 long, w2 long, w3 long, a long")
    for w in ("w1", "w2", "w3"):
        found = found.join(words.select(F.col("hash").alias(w), F.struct("lang", "word").alias(f"of_{w}")), w, "left")
    found = found.select("of_w1.lang", F.array_compact(F.array("of_w1.word", "of_w2.word", "of_w3.word")).alias("words"), "a")
    if len(known.value) == words.count():
        return found
    rest = texts.mapInArrow(spelled, "lang string, words array<string>").groupBy("lang", "words").agg(F.count("*").alias("a"))
    return found.union(rest.where(F.col("a") >= least))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, covered: int = 50, top: int = 2000,
                 most_words: int = (1 << BITS) - 1) -> DataFrame:
    """Each language's first ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are lower-cased (A to Z) and end at spaces and tabs; no phrase goes across ``.,;:!?`` or a line
    break. ``a`` counts the phrase, ``n`` all words of the language. Cut in two, a phrase scores a million
    times a * a / (l * r), with ``l`` and ``r`` the counts of its parts; the cut with the lowest score
    counts, the earlier one on ties. Phrases of two words are left out if one of three words that holds
    them is at least ``covered`` percent as frequent. Null texts are empty; a null language is ``und``. An
    empty table gives no phrases.
    """
    texts = with_language(docs, text_col, lang_col)
    counted = staged(word_counts(texts).where((F.col("n") >= least) | F.col("word").isNull()), "word-counts")
    totals = counted.where("word is null").select("lang", F.col("n").alias("n"))
    words = counted.where("word is not null")
    n_words = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = staged(phrase_counts(texts, words, least, n_words, most_words), "phrase-counts")

    parts = words.select("lang", F.array("word").alias("words"), "n").union(found.where(F.size("words") == 2).select("lang", "words", F.col("a")))
    cut = found.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.withColumn("first", F.slice("words", F.lit(1), F.col("k"))).withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words")))
    for part, n in (("first", "l"), ("rest", "r")):
        cut = cut.join(parts.select("lang", F.col("words").alias(part), F.col("n").alias(n)), ["lang", part])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    scaled = (exact["a"] * exact["a"]).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    score = F.call_function("div", scaled, exact["l"] * exact["r"])
    scored = (cut.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "words", "a", "cut.l", "cut.r", "cut.score"))
    inner = F.explode(F.array(F.slice("words", 1, 2), F.slice("words", 2, 2)))
    longer = found.where(F.size("words") == 3).select("lang", inner.alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("longer"))
    kept = (scored.join(longer, ["lang", "words"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).withColumn("phrase", F.array_join("words", " ")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
