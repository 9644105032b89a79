"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted to a bounded sample and splits the space into leaves; every vector is filed
under its leaf. A query walks the tree best bin first: it goes down to the nearest leaf, keeps the
branches it passed in a priority queue, and goes on from the nearest of them. How many leaves it
visits is widened until trial queries, compared with all vectors, reach the wanted recall.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.llm.staging import staged


def squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two small blocks, fast but rounded."""
    return (x * x).sum(axis=1)[:, None] - 2 * x @ y.T + (y * y).sum(axis=1)


@dataclass
class Tree:
    """Centres of all nodes. The children of a node lie side by side; a node without any is a leaf."""

    centres: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the tree, always to the nearest centre."""
        out = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if self.first[node] == self.last[node]:
                out[rows] = node
                continue
            child = self.first[node] + squares(vectors[rows], self.centres[self.first[node]:self.last[node]]).argmin(axis=1)
            order = np.argsort(child, kind="stable")
            cuts = np.flatnonzero(np.diff(child[order])) + 1
            todo += [(int(child[part[0]]), rows[part]) for part in np.split(order, cuts) if len(part)]
        return out

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        waiting = [(0.0, 0)]
        while waiting:
            node = heapq.heappop(waiting)[1]
            while self.first[node] < self.last[node]:
                first = int(self.first[node])
                away = ((self.centres[first:self.last[node]] - query) ** 2).sum(axis=1)
                nearest = int(away.argmin())
                for i, d in enumerate(away.tolist()):
                    if i != nearest:
                        heapq.heappush(waiting, (d, first + i))
                node = first + nearest
            yield node


def grown(sample: np.ndarray, leaf_size: int, branches: int = 8, steps: int = 8, seed: int = 5) -> Tree:
    """Split the sample by k-means, and each part again, until a part has at most ``leaf_size`` rows or all are equal."""
    rng = np.random.default_rng(seed)
    centres, first, last, members = [sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])], [], [], [np.arange(len(sample))]
    while len(first) < len(centres):
        rows = members[len(first)]
        members[len(first)] = None
        first.append(len(centres))
        if len(rows) > leaf_size:
            own = sample[rows]
            middle = own[rng.choice(len(own), min(branches, -(-2 * len(own) // leaf_size)), replace=False)]
            for _ in range(steps):
                of = squares(own, middle).argmin(axis=1)
                middle = np.stack([own[of == i].mean(axis=0) for i in np.unique(of)])
            of = squares(own, middle).argmin(axis=1)
            full = np.unique(of)
            if len(full) > 1:
                centres += list(middle[full])
                members += [rows[of == i] for i in full]
        last.append(len(centres))
    return Tree(np.array(centres), np.array(first), np.array(last))


def usable(v: str) -> Column:
    """Whether a vector holds only finite numbers, and not only zeros."""
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.col(v).isNotNull() & finite & F.exists(v, lambda x: x != 0)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The first ``width`` numbers of each vector as a matrix; shorter vectors end in zeros."""
    sizes = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy().astype(float)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[place < width], place[place < width]] = values[place < width]
    return out


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, recall: float = 0.95,
            sample: int = 100_000, leaf_rows: int = 256, trials: int = 200, block_rows: int = 1 << 14) -> DataFrame:
    """The ``k`` nearest other vectors of every row where ``is_query`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id. Rows without
    an id, and vectors that are null, empty, zero or hold null or non-finite numbers, take no
    part. Vectors of different lengths are never neighbours. Equal rows count once. With fewer than
    ``k`` others a query gets all that it finds.

    The tree is fitted to ``sample`` distinct vectors; all are filed. ``trials`` queries are compared with
    every vector to find how many leaves reach ``recall``. Equal vectors are searched once, whatever
    their number. Leaves are searched in blocks of about ``block_rows`` vectors: a query goes to a
    block once, with the leaves that it visits there, and a crowded leaf is dealt over several blocks.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(usable("v") & F.col("vec_id").isNotNull())
    # A query needs at most k other copies of any vector, so only the k + 1 smallest ids of equal vectors are kept.
    first = Window.partitionBy("v").orderBy("vec_id")
    copies = rows.select("vec_id", "v").withColumn("n", F.dense_rank().over(first)).where(F.col("n") <= k + 1)
    nodes = staged(copies.groupBy("v").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "distinct-vectors")
    asking = rows.where("asks").groupBy("v").agg(F.min("vec_id").alias("query"))
    asking = staged(asking, "distinct-queries")

    drawn = nodes.orderBy(F.xxhash64("v"), "ids").limit(sample).select("v").toArrow()["v"].combine_chunks()
    n, width = nodes.count(), int(np.median(drawn.value_lengths().to_numpy())) if len(drawn) else 1
    tree = grown(matrix(drawn, width), max(8, leaf_rows * len(drawn) // max(1, n)))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("leaf", pa.array(tree.leaves(matrix(b.column("v"), width))))

    filed_nodes = staged(nodes.mapInArrow(filed, f"{_columns(nodes)}, leaf long"), "filed-vectors")
    visits = _visits(filed_nodes, asking, tree, width, k, recall, trials)
    blocks, parts = {}, {}
    block = held = 0
    for leaf, size in sorted(map(tuple, filed_nodes.groupBy("leaf").count().collect())):  # one row per leaf of the tree
        if held and held + size > block_rows:
            block, held = block + 1, 0
        blocks[leaf], parts[leaf] = block, -(-size // block_rows)
        block, held = block + parts[leaf] - 1, held + size

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = [blocks[leaf] + h % parts[leaf] for leaf, h in zip(b.column("leaf").to_pylist(), b.column("hash").to_pylist())]
            yield b.append_column("block", pa.array(at, pa.int64()))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            of, block, leaves = [], [], []
            for i, query in enumerate(matrix(b.column("v"), width)):
                at: dict[int, list[int]] = {}
                for _, leaf in zip(range(visits), tree.walk(query)):
                    for part in range(parts.get(leaf, 0)):
                        at.setdefault(blocks[leaf] + part, []).append(leaf)
                of += [i] * len(at)
                block += at
                leaves += at.values()
            yield pa.RecordBatch.from_arrays([*b.take(pa.array(of, pa.int64())).columns, pa.array(block, pa.int64()), pa.array(leaves, pa.list_(pa.int64()))],
                                             [*b.schema.names, "block", "leaves"])

    def compared(files: pa.Table, queries: pa.Table) -> pa.Table:
        files, queries = files.combine_chunks(), queries.combine_chunks()
        out = []
        if len(files) and len(queries):
            v, asked, ids = files["v"].chunk(0), queries["v"].chunk(0), files["ids"].to_pylist()
            sizes, leaf, least = v.value_lengths().to_numpy(), files["leaf"].to_numpy(), np.array([i[0] for i in ids])
            for size in np.unique(asked.value_lengths().to_numpy()):
                some = np.flatnonzero(sizes == size)
                own, same = matrix(v.take(pa.array(some)), size), np.flatnonzero(asked.value_lengths().to_numpy() == size)
                for i, query in zip(same, matrix(asked.take(pa.array(same)), size)):
                    near = np.flatnonzero(np.isin(leaf[some], queries["leaves"][int(i)].values.to_numpy()))
                    away = np.sqrt(((own[near] - query) ** 2).sum(axis=1))
                    best = np.lexsort((least[some[near]], away))[:k + 1]
                    found = [(float(away[j]), x) for j in best for x in ids[some[near[j]]]]
                    out.append({"query": queries["query"][int(i)].as_py(), "found": [{"score": s, "vec_id": x} for s, x in sorted(found)[:k + 1]]})
        found = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))
        return pa.Table.from_pylist(out, pa.schema([("query", pa.int64()), ("found", found)]))

    kind = "found array<struct<score:double,vec_id:long>>"
    hashed = filed_nodes.withColumn("hash", F.xxhash64("v"))
    files = hashed.mapInArrow(dealt, f"{_columns(hashed)}, block long")
    queries = asking.mapInArrow(sent, f"{_columns(asking)}, block long, leaves array<long>")
    found = files.groupBy("block").cogroup(queries.groupBy("block")).applyInArrow(compared, f"query long, {kind}")
    best = found.groupBy("query").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k + 1).alias("found")).join(asking, "query")
    # Many queries may be equal: their shared result is repeated, and each copy serves a share of them.
    salt = F.explode(F.sequence(F.lit(0), F.lit(15)))
    each = rows.where("asks").select(F.col("vec_id").alias("query_id"), "v", F.pmod(F.xxhash64("vec_id"), F.lit(16)).cast("int").alias("salt")).distinct()
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (each.join(best.select("v", "found", salt.alias("salt")), ["v", "salt"]).select("query_id", F.posexplode(others).alias("rank", "other"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "other.vec_id", "other.score"))


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def _visits(filed: DataFrame, asking: DataFrame, tree: Tree, width: int, k: int, recall: float, trials: int) -> int:
    """How many leaves a query must visit to find ``recall`` of its ``k`` nearest vectors, by ``trials`` queries on all vectors."""
    trial = matrix(asking.orderBy(F.xxhash64("query"), "query").limit(trials).select("v").toArrow()["v"].combine_chunks(), width)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaf, away = b.column("leaf").to_numpy(), squares(trial, matrix(b.column("v"), width))
            away[away < 1e-9] = np.inf  # the trial itself
            best = np.argsort(away, axis=1)[:, :k]
            of = np.repeat(np.arange(len(trial)), best.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(of), pa.array(np.take_along_axis(away, best, 1).ravel()), pa.array(leaf[best.ravel()])],
                                             ["trial", "away", "leaf"])

    first = Window.partitionBy("trial").orderBy("away", "leaf")
    near = (filed.mapInArrow(scanned, "trial long, away double, leaf long").where(F.col("away") < float("inf"))
            .withColumn("n", F.row_number().over(first)).where(F.col("n") <= k).select("trial", "leaf").collect())
    wanted: dict[int, list[int]] = {}
    for row in near:
        wanted.setdefault(row.trial, []).append(row.leaf)
    walks = {t: tree.walk(trial[t]) for t in wanted}
    found = visits = 0
    while found < recall * len(near):  # widen all walks by one leaf at a time
        visits += 1
        for t, walk in walks.items():
            leaf = next(walk, None)
            found += wanted[t].count(leaf)
    return max(1, visits)
