"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per hash bit, set when more than half of the document's word
shingles have it set, so similar texts differ in few bits. Two documents are linked when
their fingerprints differ in at most ``max_bits`` bits.

The search works on an embedding of the fingerprints: the number of set bits in each of 32
two-bit segments. The Manhattan distance of two such count vectors never exceeds the
number of differing bits, so it can rule pairs out but never loses one. The vectors are
range-joined on a grid: with the segments in ``max_bits + 3`` groups, vectors within
distance ``max_bits`` agree in at least three whole groups, so each choice of three groups
gives one grid cell per fingerprint, and close fingerprints share a cell.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.llm.batches import slices, whole_groups
from skyrank.llm.cells import bounded_cells, in_cells, pairs
from skyrank.llm.components import components, merge
from skyrank.llm.staging import staged

LOW = 0x5555555555555555  # the lower bit of every two-bit segment


def fingerprint_bits(texts: list[str | None], shingle: int = 3, seed: int = 42) -> np.ndarray:
    """The fingerprints of ``texts`` as unsigned 64-bit integers; zero for null and for texts without words."""
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        ends = ends.tolist()[shingle - 1:] or [len(joined)]
        hashes += [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends)]
        counts[i] = len(ends)
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        major = 2 * ones > counts[full][:, None]
        out[full] = np.packbits(major, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            bits = fingerprint_bits(b.column("text").to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """The bits set in each two-bit segment, written in unary (0: 00, 1: 01, 2: 11).

    The Manhattan distance of two count vectors is then the number of differing bits.
    """
    high = bits >> np.uint64(1)
    low = np.uint64(LOW)
    return ((bits | high) & low) | (((bits & high) & low) << np.uint64(1))


def grid_masks(max_bits: int) -> list[int]:
    """One mask per choice of three segment groups out of ``max_bits + 3``."""
    groups = [0] * (max_bits + 3)
    for segment in range(32):
        groups[segment % len(groups)] |= 3 << (2 * segment)
    return [a | b | c for a, b, c in combinations(groups, 3)]


def _close_pairs(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in whole_groups(batches, "cell"):
            node, bits, cell, side = (b.column(c).to_numpy() for c in ("node", "fingerprint", "cell", "side"))
            bits = bits.view(np.uint64)
            counts = segment_counts(bits)
            root = np.arange(len(node))
            for i, j in pairs(cell, side):
                near = np.bitwise_count(counts[i] ^ counts[j]) <= max_bits
                i, j = i[near], j[near]
                near = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
                merge(root, i[near], j[near])
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id it is linked to, itself included.

    Links are followed from document to document. Equal fingerprints are one node, so copies
    are never compared with each other, and each task keeps only a spanning forest of the
    links that it finds. Texts that are null or have no words have fingerprint zero and are
    linked like any other. Rows with a null id get a component but never name one; a repeated
    row stays repeated. Other columns are ignored.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    low = F.lit(LOW)
    high = F.shiftright("fingerprint", 1)
    counts = (F.col("fingerprint").bitwiseOR(high).bitwiseAND(low)
              .bitwiseOR(F.shiftleft(F.col("fingerprint").bitwiseAND(high).bitwiseAND(low), 1)))
    cells = [F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
             for i, m in enumerate(grid_masks(max_bits))]
    rows = nodes.where("node is not null").select("node", "fingerprint", F.explode(F.array(*cells)).alias("cell"))
    links = in_cells(bounded_cells(rows, "node")).mapInArrow(_close_pairs(max_bits), "a long, b long")
    found = components(links)
    whole = (nodes.join(found, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(whole, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, all columns, that have the smallest id of their near-duplicate group.

    A repeated id stays once. Rows with a null id cannot be named and stay as they are.
    """
    groups = near_duplicates(docs, id_col, text_col, **options)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first_of_group")).distinct()
    return (docs.join(first, docs[id_col] == F.col("first_of_group"), "left_semi").dropDuplicates([id_col])
            .union(docs.where(docs[id_col].isNull())))
