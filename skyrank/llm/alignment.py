"""How the tokens of two tokenizers line up, and how often two tokens meet across a corpus.

Both tokenizers cover the same bytes. Wherever both end a token at the same byte, a group of
tokens ends; the tokens of a group are linked with each other. Part of a text is a fragment: an
open start, complete groups, and an open end. Two neighbouring fragments make one, and it does not
matter which are joined first, so a very long text is cut into byte ranges that tasks align
on their own, and a tree of groupings joins the fragments. Shorter texts are products of
their words, each of which a task aligns once.
"""

import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.llm.batches import slices
from skyrank.llm.packing import byte_of_character, encoder, vocabulary
from skyrank.llm.staging import staged

#: Bits of a token id; a token in a text is its end shifted by these bits, plus its id.
BITS = 20
ID = (1 << BITS) - 1
SPACE = "\u2581"  # how pieces write a space
#: Both tokenizers always end a token before a space that follows no other white space ...
WORDS = re.compile(r"(?<=\S)(?= )")
GLUED = re.compile(r"\s ")
#: ... and each of them at further places of its own.
CUT_A = re.compile(r"(?<=\S)[ \n\t]")
CUT_B = re.compile(f"(?<=[^ {SPACE}]) ")

Encode = Callable[[list[str]], list[list[int]]]
OUTPUT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
TEXTS = "row long, doc_id long, place long, a string, b string, a_from long, b_from long"
FRAGMENT = ("row long, doc_id long, place long, ok boolean, cut boolean, n_a long, n_b long, n_groups long, groups string, "
            "pairs array<long>, times array<long>, head_a array<long>, head_b array<long>, tail_a array<long>, tail_b array<long>")


class Spelling(dict):
    """A token id and what follows it as text, for codes of four times the id plus 0 to 3: ``,`` ``|`` ``;`` or a line break."""

    def __missing__(self, code: int) -> str:
        return self.setdefault(code, f"{code >> 2}{',|;\n'[code & 3]}")


SPELLING = Spelling()


@dataclass
class Side:
    """One tokenizer: ids of many texts at once, and the bytes of each id."""

    encode: Encode
    tokens: list[bytes]

    def __post_init__(self):
        self.sizes = np.array([len(t) for t in self.tokens])

    def placed(self, texts: list[str], start: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tokens of neighbouring texts, how many each has, and which texts the tokens give back byte by byte."""
        found = self.encode(texts)
        n = np.array([len(ids) for ids in found], np.int64)
        flat = [i for ids in found for i in ids]
        ids = np.array(flat, np.int64)
        data = [t.encode() for t in texts]
        sizes = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        ends = np.concatenate([[0], np.cumsum(n)])
        ok = np.diff(sizes[ends]) == [len(d) for d in data]
        if not ok.all() or b"".join([self.tokens[i] for i in flat]) != b"".join(data):
            ok &= [b"".join([self.tokens[i] for i in ids]) == d for ids, d in zip(found, data)]
        return (start + sizes[1:]) << BITS | ids, n, ok


def byte_level(definition: str) -> Side:
    """The byte-level tokenizer given as JSON text."""
    letters, known = byte_of_character(), vocabulary(definition)
    tokens = [b""] * (max(known.values()) + 1)
    for t, i in known.items():
        tokens[i] = bytes(letters[c] for c in t) if all(c in letters for c in t) else b""
    return Side(encoder(definition, plain=True), tokens)


def pieces(model: bytes) -> Side:
    """A sentencepiece model. Texts begin with the space that the model adds by itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    lone = processor.piece_to_id(SPACE)
    tokens = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace(SPACE, " ").encode()
              for i, p in enumerate(map(processor.id_to_piece, range(processor.vocab_size())))]
    return Side(lambda texts: [ids or [lone] * len(t) for t, ids in zip(texts, processor.encode([t[1:] for t in texts], num_threads=1))], tokens)


NONE = np.zeros(0, np.int64)


@dataclass
class Groups:
    """Complete groups: their ids as ``a1,a2|b1;a3|b2;``, and the linked pairs (a id shifted, plus b id) with their numbers.

    A pair may be listed more than once.
    """

    n_groups: int = 0
    groups: str = ""
    pairs: np.ndarray = field(default_factory=lambda: NONE)
    times: np.ndarray = field(default_factory=lambda: NONE)

    def __add__(self, other: "Groups") -> "Groups":
        return Groups(self.n_groups + other.n_groups, self.groups + other.groups, np.concatenate([self.pairs, other.pairs]),
                      np.concatenate([self.times, other.times]))

    def with_distinct_pairs(self) -> "Groups":
        pairs, at = np.unique(self.pairs, return_inverse=True)
        return Groups(self.n_groups, self.groups, pairs, np.bincount(at, self.times, len(pairs)).astype(np.int64))


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes where both tokenizers end a token, and how many tokens of each end up to there."""
    common = np.intersect1d(a >> BITS, b >> BITS, assume_unique=True)
    return common, np.searchsorted(a >> BITS, common, side="right"), np.searchsorted(b >> BITS, common, side="right")


def spelled(a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray, last: np.ndarray | None = None) -> str:
    """The groups that end after ``to_a`` and ``to_b`` tokens as text; a line break follows those where ``last`` holds."""
    if not len(to_a):
        return ""
    codes = np.zeros(to_a[-1] + to_b[-1], np.int64)
    codes[np.arange(to_a[-1]) + np.repeat(np.append(0, to_b[:-1]), np.diff(to_a, prepend=0))] = (a[:to_a[-1]] & ID) << 2
    codes[np.arange(to_b[-1]) + np.repeat(to_a, np.diff(to_b, prepend=0))] = (b[:to_b[-1]] & ID) << 2
    codes[to_a + np.append(0, to_b[:-1]) - 1] += 1
    codes[to_a + to_b - 1] += 2 if last is None else 2 + last
    return "".join([SPELLING[c] for c in codes.tolist()])


def linked(a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray, most: int = 4096) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked pairs of all groups, their numbers, and the group of each; groups with over ``most`` links list a pair once."""
    n_a, n_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
    n = n_a * n_b
    large = np.flatnonzero(n > most)
    n[large] = 0
    group = np.repeat(np.arange(len(n)), n)
    within = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
    x, y = a[(to_a - n_a)[group] + within // n_b[group]] & ID, b[(to_b - n_b)[group] + within % n_b[group]] & ID
    pairs, times, groups = [x << BITS | y], [np.ones(len(x), np.int64)], [group]
    for g in large:
        x, n_x = np.unique(a[to_a[g] - n_a[g]:to_a[g]] & ID, return_counts=True)
        y, n_y = np.unique(b[to_b[g] - n_b[g]:to_b[g]] & ID, return_counts=True)
        pairs.append((x[:, None] << BITS | y).ravel())
        times.append((n_x[:, None] * n_y).ravel())
        groups.append(np.full(len(pairs[-1]), g))
    return np.concatenate(pairs), np.concatenate(times), np.concatenate(groups)


def complete(a: np.ndarray, b: np.ndarray) -> tuple[Groups, np.ndarray, np.ndarray]:
    """The groups of tokens that begin at one byte, and the tokens after the last common end."""
    common, to_a, to_b = common_ends(a, b)
    if not len(common):
        return Groups(), a, b
    pairs, times, _ = linked(a, b, to_a, to_b)
    return Groups(len(common), spelled(a, b, to_a, to_b), pairs, times), a[to_a[-1]:], b[to_b[-1]:]


@dataclass
class Fragment:
    """The tokens of part of a text. Without a common end (``cut`` false) all of them are in the head."""

    head_a: np.ndarray
    head_b: np.ndarray
    closed: Groups = field(default_factory=Groups)
    tail_a: np.ndarray = field(default_factory=lambda: NONE)
    tail_b: np.ndarray = field(default_factory=lambda: NONE)
    cut: bool = False


def fragment(a: np.ndarray, b: np.ndarray) -> Fragment:
    """Tokens as a fragment; where they begin, only one of the tokenizers may have ended a token."""
    common, to_a, to_b = common_ends(a, b)
    if not len(common):
        return Fragment(a, b)
    return Fragment(a[:to_a[0]], b[:to_b[0]], *complete(a[to_a[0]:], b[to_b[0]:]), cut=True)


def joined(x: Fragment, y: Fragment) -> Fragment:
    """Two neighbouring fragments as one. Associative; a fragment without tokens changes nothing."""
    end_a, end_b = (x.tail_a, x.tail_b) if x.cut else (x.head_a, x.head_b)
    middle_a, middle_b = np.concatenate([end_a, y.head_a]), np.concatenate([end_b, y.head_b])
    if not x.cut:
        middle = fragment(middle_a, middle_b)
        return Fragment(middle.head_a, middle.head_b, middle.closed + y.closed, y.tail_a, y.tail_b, True) if y.cut else middle
    closed, rest_a, rest_b = complete(middle_a, middle_b)
    return Fragment(x.head_a, x.head_b, x.closed + closed + y.closed, *((y.tail_a, y.tail_b) if y.cut else (rest_a, rest_b)), cut=True)


def ranges(text: str, size: int) -> Iterator[dict]:
    """Cut a text, with a space in front, about every ``size`` characters, for each tokenizer where it surely ends a token."""
    text = " " + text
    cuts = []
    for pattern in (CUT_A, CUT_B):
        found = (pattern.search(text, at) for at in range(size, len(text), size))
        cuts.append([0, *(m.start() if m else len(text) for m in found), len(text)])
    at = {"a": 0, "b": 0}
    for place in range(len(cuts[0]) - 1):
        part = {side: text[c[place]:c[place + 1]] for side, c in zip("ab", cuts)}
        if any(part.values()):
            yield {"place": place, **part, "a_from": at["a"], "b_from": at["b"]}
        at = {side: at[side] + len(part[side].encode()) for side in "ab"}


class Words:
    """Words aligned so far, at most about ``most``: their groups, pairs and numbers of tokens."""

    def __init__(self, a: Side, b: Side, most: int = 1 << 18):
        self.a, self.b, self.most = a, b, most
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts, self.pairs, self.times, self.ends = array("q"), array("q"), array("q"), array("q", [0])

    def add(self, words: list[str]) -> None:
        """Align words. The counts of those that a tokenizer does not give back byte by byte are -1."""
        (_, _, ok_a), (_, _, ok_b) = found = self.a.placed(words), self.b.placed(words)
        ok = ok_a & ok_b
        if not ok.all():
            bad = [w for w, good in zip(words, ok) if not good]
            self._append(bad, np.full((len(bad), 3), -1), [""] * len(bad), NONE, NONE, np.zeros(len(bad), np.int64))
            return self.add([w for w, good in zip(words, ok) if good])
        (a, n_a, _), (b, n_b, _) = found
        _, to_a, to_b = common_ends(a, b)
        word_of = np.searchsorted(np.cumsum(n_a), to_a)
        last = np.diff(word_of, append=len(words)) > 0
        pairs, times, group = linked(a, b, to_a, to_b)
        order = np.argsort(group, kind="stable")
        self._append(words, np.stack([n_a, n_b, np.bincount(word_of, minlength=len(words))], axis=1),
                     [g[:-1] + ";" for g in spelled(a, b, to_a, to_b, last).splitlines(keepends=True)], pairs[order], times[order],
                     np.bincount(word_of[group], minlength=len(words)))

    def _append(self, words: list[str], counts: np.ndarray, groups: list[str], pairs: np.ndarray, times: np.ndarray, n_pairs: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.groups += groups
        for store, values in ((self.counts, counts), (self.ends, self.ends[-1] + np.cumsum(n_pairs)), (self.pairs, pairs), (self.times, times)):
            store.frombytes(values.astype(np.int64).tobytes())

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns after ``doc_id`` of :data:`OUTPUT` for whole texts."""
        if len(self.number) > self.most:
            self.clear()
        words = [WORDS.split(" " + t) if GLUED.search(" " + t) else [" " + w for w in t.split(" ")] if t else [] for t in texts]
        n_words = [len(w) for w in words]
        flat = [w for text in words for w in text]
        fresh = list(dict.fromkeys([w for w in flat if w not in self.number]))
        if fresh:
            self.add(fresh)
        of = [self.number[w] for w in flat]
        word = np.array(of, np.int64)
        text = np.repeat(np.arange(len(texts)), n_words)
        counts = np.array(self.counts).reshape(-1, 3)[word]
        bad = np.bincount(text, counts[:, 0] < 0, len(texts)) > 0
        sums = [np.where(bad, 0, np.bincount(text, c, len(texts)).astype(np.int64)) for c in counts.T]
        starts = np.concatenate([[0], np.cumsum(n_words)])
        groups = ["" if x else "".join([self.groups[w] for w in of[i:j]])[:-1] for x, i, j in zip(bad, starts, starts[1:])]
        # All pairs of all words, added up per text.
        ends = np.array(self.ends)
        size = np.where(bad[text], 0, ends[word + 1] - ends[word])
        at = np.arange(size.sum()) + np.repeat(ends[word] - np.cumsum(size) + size, size)
        pair, times = np.array(self.pairs)[at], np.array(self.times)[at]
        owner = np.repeat(text, size)
        order = np.lexsort((pair, owner))
        pair, times, owner = pair[order], times[order], owner[order]
        new = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1])])[:len(pair)])
        times = np.add.reduceat(times, new) if len(new) else times
        links = np.bincount(owner[new], times, len(texts)).astype(np.int64)
        offsets = pa.array(np.searchsorted(owner[new], np.arange(len(texts) + 1)), pa.int32())
        return [*map(pa.array, (*sums, links)), pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(pair[new])),
                pa.ListArray.from_arrays(offsets, pa.array(times))]


def align(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text",
          long_text: int = 1 << 15) -> DataFrame:
    """Each text with a space in front, by both tokenizers: one row of :data:`OUTPUT` per document.

    ``n_a`` and ``n_b`` count the tokens, ``groups`` holds their ids, ``pairs`` the distinct linked
    pairs and ``times`` how often each is linked. Null and empty texts, and those that a
    tokenizer does not give back byte by byte, have no tokens. Texts of more than ``long_text``
    characters are cut and aligned in several tasks. Repeated rows are aligned each time; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))
    names = [c.split()[0] for c in OUTPUT.split(", ")]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    is_long = F.length("text") > long_text

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(byte_level(shared.value[0]), pieces(shared.value[1]))
        for b in slices(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *words.align(b.column("text").to_pylist())], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1 << 20):
            for row in _rows(b):
                yield _batch([{"row": row["row"], "doc_id": row["doc_id"], **r} for r in ranges(row["text"], long_text)], TEXTS)

    def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = {"a": byte_level(shared.value[0]), "b": pieces(shared.value[1])}
        for b in batches:
            for r in _rows(b):
                (a, _, ok_a), (b, _, ok_b) = (side.placed([r[name]] if r[name] else [], r[f"{name}_from"]) for name, side in sides.items())
                yield _stored(r, fragment(a, b), bool(ok_a.all() and ok_b.all()), len(a), len(b))

    def together(table: pa.Table) -> tuple[dict, Fragment, bool, int, int]:
        table = table.sort_by("place")
        made = reduce(joined, (_restored(r) for b in table.to_batches() for r in _rows(b)))
        parts = table.select(["row", "doc_id", "place", "ok", "n_a", "n_b"]).to_pylist()
        return parts[0], made, all(p["ok"] for p in parts), sum(p["n_a"] for p in parts), sum(p["n_b"] for p in parts)

    def partly(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_stored(*together(table))])

    def finished(table: pa.Table) -> pa.Table:
        at, made, ok, n_a, n_b = together(table)
        found = (joined(Fragment(NONE, NONE, cut=True), made).closed if ok else Groups()).with_distinct_pairs()
        return pa.Table.from_batches([_batch([{
            "doc_id": at["doc_id"], "n_a": ok * n_a, "n_b": ok * n_b, "n_groups": found.n_groups, "n_links": int(found.times.sum()),
            "groups": found.groups[:-1], "pairs": found.pairs, "times": found.times}], OUTPUT)])

    short = rows.where(~is_long).mapInArrow(whole, OUTPUT)
    texts = staged(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, TEXTS), "text-ranges")
    most = texts.agg(F.max("place")).first()[0]
    if most is None:
        return short
    parts = texts.repartition("row", "place").mapInArrow(in_parts, FRAGMENT)
    while most >= 8:
        above = F.floor(F.col("place") / 8)
        parts = parts.groupBy("row", above).applyInArrow(partly, FRAGMENT).withColumn("place", above)
        most //= 8
    return short.union(parts.groupBy("row").applyInArrow(finished, OUTPUT))


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """One row at a time, since a row may hold a long text."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")]))


def _stored(at: dict, made: Fragment, ok: bool, n_a: int, n_b: int) -> pa.RecordBatch:
    row = {k: at[k] for k in ("row", "doc_id", "place")} | {"ok": ok, "n_a": n_a, "n_b": n_b} | vars(made.closed.with_distinct_pairs()) | vars(made)
    return _batch([{k: v for k, v in row.items() if k != "closed"}], FRAGMENT)


def _restored(r: dict) -> Fragment:
    r = r | {k: np.array(v, np.int64) for k, v in r.items() if isinstance(v, list)}
    return Fragment(r["head_a"], r["head_b"], Groups(r["n_groups"], r["groups"], r["pairs"], r["times"]), r["tail_a"], r["tail_b"], r["cut"])


def with_link_counts(aligned: DataFrame, common: int = 1 << 19) -> DataFrame:
    """Add ``count_sum`` and ``n_best`` to rows with ``pairs`` and ``times``, which are dropped.

    A pair's count is the number of rows that hold it. ``count_sum`` adds up the counts of a
    row's links; ``n_best`` counts the links whose count is the highest of their first token.

    The ``common`` most frequent pairs, most of all links, are broadcast and looked up in
    place. Only links of other pairs are shuffled to their counts.
    """
    rows = staged(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = (rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
             .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")))
    first = F.shiftright("pair", BITS).alias("first")
    counts = staged(links.groupBy("pair").agg(F.count("*").alias("n")).select("pair", first, "n"), "pair-counts")
    highest = counts.groupBy("first").agg(F.max("n").alias("highest"))  # one row per token of a vocabulary
    counts = counts.join(F.broadcast(highest), "first").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    frequent = F.broadcast(counts.orderBy(F.desc("n"), "pair").limit(common))

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("count_sum"), F.sum(F.col("times") * F.col("best")).alias("n_best"))

    rare = links.join(frequent, "pair", "left_anti").join(counts, "pair")
    sums = (summed(links.join(frequent, "pair")).union(summed(rare)).groupBy("row")
            .agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    return (rows.drop("pairs", "times").join(sums, "row", "left").drop("row")
            .fillna(0, ["count_sum", "n_best"]))
