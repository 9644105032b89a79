"""Removing long byte strings that occur more than once, within and across documents.

A string of ``least`` bytes is repeated when it starts at two places of the corpus. To find
these places without one index over everything, every such string is assigned to its
minimizer, the 32-byte substring with the smallest hash in it. Neighbouring strings mostly
share their minimizer, so a text falls into few segments, and equal strings always have
equal minimizers. Only segments whose minimizer occurs again are looked at further.

Equal segments are counted, not compared: with two or more of them, all of their strings are
repeated, and one of them stands for all in what follows. A common passage still has a different
segment in every text at its edges. Where the different segments of one minimizer are too many
to be searched together, they are cut again by longer minimizers, in the end into single
strings, so the work grows with the number of segments and not with its square.

The different segments of one minimizer are indexed together: their suffixes are sorted, and the
Burrows-Wheeler transform is searched backward, breadth first. Each step extends all
current substrings by one byte to the left and so yields the boundaries between suffixes
whose common prefix has the current length. The search stops at ``least``: boundaries that it
has not reached separate suffixes with at least that many equal bytes.
"""

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.llm.batches import slices, whole_groups
from skyrank.llm.cells import in_cells
from skyrank.llm.staging import staged
from skyrank.llm.words import BASE, mixed, powers, text_bytes

GRAM = 32
CROWDED = 1 << 21  # bytes of different segments with one minimizer that are searched together
FEW = 1 << 16  # texts whose crowded segments are sent to all tasks, which saves a shuffle of every text
PIECE = 1 << 20  # window starts that are hashed at once
PLACE = np.uint64((1 << 21) - 1)  # the bits that hold a place inside a piece


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def segments(data: np.ndarray, texts: np.ndarray, least: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``least`` bytes that have the same minimizer, a substring of ``gram`` bytes.

    A run has at most as many strings as can hold one place, so repetitive texts give many
    short runs. Returns each run's text, its first string's place in the text, its number of strings, the
    minimizer's hash, and how many places of the run have that minimizer.
    """
    found = []
    for at in range(0, len(data) - least + 1, PIECE):
        part = data[at:at + PIECE + least - 1]
        n = len(part) - least + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(part)), out=sums[1:])
        grams = mixed((sums[gram:] - sums[:-gram]) * powers(pow(BASE, -1, 1 << 64), len(part))[:len(part) - gram + 1])
        # The smallest hash wins, the first one of equals: both depend on the string's bytes only.
        place = sliding_min((grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), least - gram + 1) & PLACE
        key = grams[place.astype(np.int64)]
        text = np.searchsorted(texts, at + np.arange(n), side="right") - 1
        inside = at + np.arange(n) + least <= texts[text + 1]
        new = inside & np.concatenate([[True], (key[1:] != key[:-1]) | ~inside[:-1]])
        begin = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        new |= inside & ((np.arange(n) - begin) % (least - gram + 1) == 0)
        start = np.flatnonzero(new)
        if not len(start):
            continue
        moved = np.concatenate([[False], place[1:] != place[:-1]]) & inside & ~new
        found.append((text[start], at + start - texts[text[start]], np.add.reduceat(inside, start, dtype=np.int64),
                      key[start].view(np.int64), 1 + np.add.reduceat(moved, start, dtype=np.int64)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 5


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` sorted by at least their first ``depth`` values; the last value occurs nowhere else.

    As many values as fit 63 bits are compared at first, then as many ranks of what follows. Only
    suffixes that still equal another one are sorted again.
    """
    n = len(text)
    bits = (int(text.max()) + 1).bit_length()
    sorted_to, at_once = 63 // bits, 63 // n.bit_length()
    padded = np.append(text.astype(np.int64) + 1, np.zeros(sorted_to, np.int64))
    key = padded[:n].copy()
    for k in range(1, sorted_to):
        key = key << bits | padded[k:n + k]
    order = np.argsort(key).astype(np.int32)
    key, row, suffix = key[order], np.arange(n, dtype=np.int32), order
    rank = np.zeros(n + 1, np.int32)  # the last one stands for the end of the text
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[suffix] = np.maximum.accumulate(np.where(new, row, 0)) + 1
        equal = ~(new & np.append(new[1:], True))
        if sorted_to >= depth or not equal.any():
            return order
        row, suffix = row[equal], suffix[equal]
        key = rank[suffix].astype(np.int64)
        for k in range(1, at_once):
            key = key << n.bit_length() | rank[np.minimum(suffix + k * sorted_to, n)]
        by = np.argsort(key)
        key, suffix = key[by], suffix[by]
        order[row] = suffix
        sorted_to *= at_once


def repeated_starts(parts: list[bytes], least: int) -> np.ndarray:
    """For each place in the joined ``parts`` whether the ``least`` bytes from there also start at another place.

    A string that would leave its part does not count. In the index a separator of its own ends every part.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    letters = np.min_scalar_type(len(parts) + 255)  # small numbers are sorted faster
    text = np.insert(data.astype(letters) + letters.type(len(parts)), ends, np.arange(len(parts)))
    order = suffix_order(text, least + 1)
    bwt = text[order - 1]
    n = len(text)
    by_letter = np.argsort(bwt, kind="stable").astype(np.int32)
    step = np.empty(n, np.int32)  # where the suffix that is one letter longer stands
    step[by_letter] = np.arange(n)
    same = bwt[by_letter][1:] == bwt[by_letter][:-1]
    later, earlier = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    later[by_letter[:-1][same]] = by_letter[1:][same]
    earlier[by_letter[1:][same]] = by_letter[:-1][same]
    together = np.ones(n + 1, bool)  # no boundary found yet before this suffix
    together[[0, n]] = False
    low, high = np.array([0], np.int32), np.array([n], np.int32)
    for _ in range(least):
        sizes = high - low
        ends_at = np.cumsum(sizes, dtype=np.int32)
        row = np.arange(ends_at[-1], dtype=np.int32) + np.repeat(low - (ends_at - sizes), sizes)
        # The first and last suffix of each letter bound the interval that the letter extends to.
        new_low = np.sort(step[row[earlier[row] < np.repeat(low, sizes)]])
        new_high = np.sort(step[row[later[row] >= np.repeat(high, sizes)]]) + 1
        fresh = together[new_high] | (new_high == n) & (new_high - new_low > 1)
        together[new_high] = False
        low, high = new_low[fresh], new_high[fresh]
        if not len(low):
            break
    out = np.zeros(n, bool)
    out[order] = together[:-1] | together[1:]
    return np.delete(out, ends + np.arange(len(parts)))


def _repeated_spans(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_groups(batches, "cell"):
            for b in group_slices(whole):
                yield spans_of(b, least)

    return run


def group_slices(batch: pa.RecordBatch, limit: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut a batch between cells into pieces of about ``limit`` bytes of ``data``."""
    cell = batch.column("cell").to_numpy()
    ends = np.append(np.flatnonzero(cell[1:] != cell[:-1]) + 1, len(cell))
    total = np.cumsum(pc.binary_length(batch.column("data")).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(cell):
        before = total[at - 1] if at else 0
        fits = ends[(ends > at) & (total[ends - 1] - before <= limit)]
        end = int(fits[-1] if len(fits) else ends[ends > at][0])
        yield batch.slice(at, end - at)
        at = end


def spans_of(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """The repeated byte ranges among the segments of whole cells: ``text_key``, ``from_byte``, ``to_byte``."""
    keys, starts = batch.column("text_key").to_pylist(), batch.column("start").to_pylist()
    places: dict[bytes, dict] = {}
    for key, start, data in zip(keys, starts, batch.column("data").to_pylist()):
        places.setdefault(data, {})[key, start] = None
    # Equal segments enter the index once; if there are several, all of their strings are repeated.
    parts = list(places)
    repeated = repeated_starts(parts, least) if parts else np.zeros(0, bool)
    out, at = [], 0
    for data in parts:
        n = len(data) - least + 1
        marks = np.ones(n, bool) if len(places[data]) > 1 else repeated[at:at + n]
        at += len(data)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8))).tolist()
        out += [(key, start + a, start + b + least - 1) for key, start in places[data] for a, b in zip(edges[::2], edges[1::2])]
    columns = list(zip(*out)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.int64()))],
                                      ["text_key", "from_byte", "to_byte"])


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap merged."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def repeated_ranges(docs: DataFrame, least: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text_key`` (the text's MD5) and ``spans``: the byte ranges that repeated strings cover, unmerged.

    Only texts with such ranges are listed. Equal texts are one text here; each is covered as a
    whole if it has ``least`` bytes.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1).cast("long")).alias("id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.where(F.octet_length("text") >= least).withColumn("text_key", F.unhex(F.md5("text")))

    copies = texts.groupBy("text_key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first(F.octet_length("text")).alias("size"))
    copies = staged(copies, "text-copies")
    found = copies.where("copies > 1").select("text_key", F.lit(0).cast("long").alias("from_byte"), F.col("size").cast("long").alias("to_byte"))
    cut = texts.mapInArrow(_cut_texts(least), SEGMENT).join(copies.select("text_key", "id"), ["text_key", "id"])
    longer = sorted({max(GRAM, least - 15), least} - {GRAM})
    while True:
        cut = staged(cut, "segments")
        # Written first, so that the join meets plain shuffles, of which Spark can split an uneven one.
        again = staged(cut.groupBy("cell").agg(F.sum("places").alias("all")).where(F.col("all") > 1).select("cell"), "cells-met-again")
        shared = staged(cut.join(again, "cell").drop("places"), "shared-segments")
        same = ["cell", "content", "n"]
        different = staged(shared.groupBy(same).agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "id", "start")).alias("first")), "different-segments")
        equal = shared.join(different.where("copies > 1").select(same), same)
        found = found.union(equal.select("text_key", F.col("start").alias("from_byte"), (F.col("start") + F.col("n") + least - 1).alias("to_byte")))
        # A cell whose segments are all equal is settled.
        cells = different.groupBy("cell").agg(F.sum(F.col("n") + least - 1).alias("size"), F.count("*").alias("kinds"), F.max("copies").alias("most"))
        cells = staged(cells.where("kinds > 1 or most = 1").select("cell", (F.col("size") > CROWDED).alias("crowded")), "open-cells")
        rest = different.join(cells, "cell").select("first.*", "n", "cell", "crowded")
        split = bool(longer) and not cells.where("crowded").isEmpty()
        parts = texts.join(_by_text(rest.where("not crowded") if split else rest), ["text_key", "id"]).mapInArrow(_take(least), "text_key binary, start long, cell long, data binary")
        found = found.union(in_cells(parts).mapInArrow(_repeated_spans(least), "text_key binary, from_byte long, to_byte long"))
        if not split:
            break
        crowded = staged(_by_text(rest.where("crowded")), "crowded-segments")
        crowded = F.broadcast(crowded) if crowded.count() <= FEW else crowded
        cut = texts.join(crowded, ["text_key", "id"]).mapInArrow(_cut_parts(least, longer.pop(0)), SEGMENT)
    return staged(found.groupBy("text_key").agg(F.collect_set(F.struct("from_byte", "to_byte")).alias("spans")), "repeated-ranges")


SEGMENT = "id long, text_key binary, start long, n long, cell long, places long, content long"


def _segment_rows(ids: pa.Array, keys: pa.Array, shift: np.ndarray, data: np.ndarray, texts: np.ndarray, least: int, gram: int) -> pa.RecordBatch:
    """The segments of texts that begin ``shift`` bytes into their documents; ``content`` is half the MD5 of a segment's bytes."""
    text, start, n, cell, places = segments(data, texts, least, gram)
    view, begin = memoryview(np.ascontiguousarray(data)), texts[text] + start
    content = b"".join(md5(view[a:b]).digest()[:8] for a, b in zip(begin.tolist(), (begin + n + least - 1).tolist()))
    at = pa.array(text)
    return pa.RecordBatch.from_arrays([ids.take(at), keys.take(at), *map(pa.array, (start + shift[text], n, cell, places, np.frombuffer(content, np.int64)))],
                                      ["id", "text_key", "start", "n", "cell", "places", "content"])


def _cut_texts(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", PIECE):
            yield _segment_rows(b.column("id"), b.column("text_key"), np.zeros(b.num_rows, np.int64), *text_bytes(b.column("text")), least, GRAM)

    return run


def _cut_parts(least: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", PIECE):
            rows = [(key, id_, p["start"], data) for id_, key, p, data in _parts(b, least)]
            keys, ids, starts, parts = zip(*rows) if rows else [[]] * 4
            ends = np.cumsum([0, *map(len, parts)])
            yield _segment_rows(pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), np.array(starts, np.int64),
                                np.frombuffer(b"".join(parts), np.uint8), ends, least, gram)

    return run


def _take(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            rows = [(key, p["start"], p["cell"], data) for _, key, p, data in _parts(b, least)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.binary()))],
                                             ["text_key", "start", "cell", "data"])

    return run


def _by_text(found: DataFrame) -> DataFrame:
    """The segments ``found`` as ``parts``, one row per text."""
    return found.groupBy("text_key", "id").agg(F.collect_list(F.struct("cell", "start", "n")).alias("parts"))


def _parts(batch: pa.RecordBatch, least: int) -> Iterator[tuple]:
    """Each segment in ``parts`` with its text's id and key, and its bytes."""
    for id_, key, text, parts in zip(*(batch.column(c).to_pylist() for c in ("id", "text_key", "text", "parts"))):
        data = text.encode("utf-8", "surrogatepass")
        for p in parts:
            yield id_, key, p, data[p["start"]:p["start"] + p["n"] + least - 1]


def without_repeats(docs: DataFrame, least: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes that a repeated string of ``least`` bytes covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the removed byte ranges, merged) and ``kept``
    (the remaining bytes, joined). All occurrences go, the first one included, judged on the
    input. A null text is empty; texts shorter than ``least`` stay whole; repeated rows count as
    documents of their own; other columns are ignored.
    """
    ranges = repeated_ranges(docs, least, id_col, text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            rows = []
            for key, text, spans in zip(*(b.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data = text.encode("utf-8", "surrogatepass")
                gone = joined([(s["from_byte"], s["to_byte"]) for s in spans or ()])
                kept = b"".join(data[a:b] for a, b in zip([0, *(b for _, b in gone)], [*(a for a, _ in gone), len(data)]))
                rows.append((key, len(data), len(data) - len(kept), [{"from_byte": a, "to_byte": b} for a, b in gone], kept))
            span = pa.list_(pa.struct([("from_byte", pa.int64()), ("to_byte", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), span, pa.binary()))],
                                             ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return (texts.withColumn("text_key", F.unhex(F.md5("text"))).join(ranges, "text_key", "left").select("doc_id", "text", "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, spans array<struct<from_byte: long, to_byte: long>>, kept binary"))
