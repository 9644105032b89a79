"""Near-duplicate embeddings by p-stable hashing and exact cosines.

Vectors of length one have a cosine of at least ``c`` when they are no further apart than
``sqrt(2 - 2c)``. Each of several tables hashes a vector by random projections, cut into steps
of fixed width; close vectors fall into the same steps of all of a table's projections with a
known probability. Vectors that share a bucket in any table are compared exactly.

The more vectors there are, the more projections a table has, so that buckets hold few
strangers, and the more tables there are, so that links are still found. First only ids and
bucket numbers are shuffled; vectors follow to the buckets that hold more than one.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.llm.batches import whole_groups
from skyrank.llm.cells import bounded_cells, in_cells, pairs
from skyrank.llm.components import components, merge
from skyrank.llm.staging import staged
from skyrank.llm.words import BASE, mixed, powers


def unit(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def same_step(distance: float, width: float) -> float:
    """The chance that one random projection puts two vectors at this distance into the same step."""
    t = width / max(distance, 1e-9)
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def table_sizes(vectors: int, least: float, recall: float, strangers: float, width: float) -> tuple[int, int]:
    """(tables, projections per table) for ``vectors`` that may meet each other.

    A bucket then holds about ``strangers`` unrelated (orthogonal) vectors beside its own, and two
    vectors with a cosine of exactly ``least`` share one with the chance ``recall``; closer ones
    do more often. Projections grow with the logarithm of ``vectors``, tables with a root of it.
    """
    projections = max(1, math.ceil(math.log(max(vectors, 1) / strangers) / -math.log(same_step(math.sqrt(2), width))))
    together = same_step(math.sqrt(max(2 - 2 * least, 0)), width) ** projections
    return max(1, math.ceil(math.log(1 - recall) / math.log1p(-min(together, 1 - 1e-9)))), projections


def bucket_hashes(vectors: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """One 64-bit bucket hash per vector and table."""
    rng = np.random.default_rng(seed)
    direction = rng.normal(size=(vectors.shape[1], tables * projections))
    steps = np.floor((vectors @ direction) / width + rng.uniform(size=tables * projections)).astype(np.int64)
    steps = steps.view(np.uint64).reshape(len(vectors), tables, projections)
    return mixed((steps * powers(BASE, projections)).sum(axis=2, dtype=np.uint64)) ^ mixed(np.arange(1, tables + 1, dtype=np.uint64) * np.uint64(BASE))


def links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
          least: float = 0.93, recall: float = 0.99, strangers: float = 1 / 32, width: float = 2.5, seed: int = 17) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links`` (other vectors of its label with a cosine of ``least`` or more),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is its own).

    Null labels, and vectors that are null, empty, zero or hold null, infinite or undefined
    numbers, link with nothing. Vectors of different dimensions are never compared. Equal
    vectors are compared with others once and counted as often as they occur. A pair that meets
    in several tables counts in the first one only. Repeated ids are vectors of their own.
    ``recall`` and ``strangers`` set the number of tables, see :func:`table_sizes`.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    usable = (F.col("label").isNotNull() & F.col("v").isNotNull()
              & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists("v", lambda x: x != 0))
    rows = staged(rows.withColumn("v", F.when(usable, F.col("v"))), "vectors")
    nodes = staged(rows.where("v is not null and vec_id is not null").groupBy("label", "v")
                   .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")

    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, projections = table_sizes(largest, least, recall, strangers, width)
    at_once = max(1, (1 << 21) // (tables * projections))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in (whole.slice(at, at_once) for at in range(0, whole.num_rows, at_once)):
                sizes = b.column("v").value_lengths().to_numpy()
                label = b.column("of").to_numpy().view(np.uint64)
                for size in np.unique(sizes):
                    some = b.take(pa.array(np.flatnonzero(sizes == size)))
                    v = some.column("v").flatten().to_numpy().reshape(-1, size)
                    # The label and the dimension are part of every bucket.
                    own = mixed(label[sizes == size] + np.uint64(size))[:, None]
                    keys = mixed(bucket_hashes(unit(v), tables, projections, width, seed) ^ own).view(np.int64)
                    cells = pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1, dtype=np.int32) * tables), pa.array(keys.ravel()))
                    yield pa.RecordBatch.from_arrays([*(some.column(c) for c in ("node", "copies", "v")), cells], ["node", "copies", "v", "cells"])

    hashes = staged(nodes.select("node", "copies", "v", F.xxhash64("label").alias("of"))
                    .mapInArrow(hashed, "node long, copies long, v array<double>, cells array<long>"), "vector-buckets")
    members = hashes.select("node", F.posexplode("cells").alias("table", "cell"))
    crowded = members.groupBy("cell").count().where("count > 1").select("cell")
    met = staged(members.join(crowded, "cell"), "shared-buckets")
    shared = bounded_cells(met, "node", 4096).join(hashes, "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in whole_groups(batches, "cell"):
            node, copies, table, cell, side = (b.column(c).to_numpy() for c in ("node", "copies", "table", "cell", "side"))
            starts = b.column("v").offsets.to_numpy()
            values = b.column("v").values.to_numpy()
            keys = b.column("cells").flatten().to_numpy().reshape(len(node), tables)
            root, count = np.arange(len(node)), np.zeros(len(node), np.int64)
            for i, j in pairs(cell, side, 1 << 16):
                # Close copies share most tables: a few tables at a time tell that a pair has met before.
                for first in range(0, tables, 8):
                    some = slice(first, first + 8)
                    before = np.arange(tables)[some] < table[i][:, None]
                    new = ~((keys[i, some] == keys[j, some]) & before).any(axis=1)
                    i, j = i[new], j[new]
                for size in np.unique(starts[i + 1] - starts[i]):
                    same = starts[i + 1] - starts[i] == size
                    a, c = i[same], j[same]
                    x, y = values[starts[a][:, None] + np.arange(size)], values[starts[c][:, None] + np.arange(size)]
                    near = np.einsum("ij,ij->i", unit(x), unit(y)) >= least
                    a, c = a[near], c[near]
                    np.add.at(count, a, copies[c])
                    np.add.at(count, c, copies[a])
                    merge(root, a, c)
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[root[some]]), pa.array(count[some])], ["a", "b", "n"])

    found = staged(in_cells(shared).mapInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    whole = (nodes.join(counts, "node", "left").join(components(found.select("a", "b")), "node", "left")
             .select(F.col("label").alias("of_label"), F.col("v").alias("of_v"),
                     (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("component")))
    return (rows.join(whole, (F.col("label") == F.col("of_label")) & (F.col("v") == F.col("of_v")), "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
