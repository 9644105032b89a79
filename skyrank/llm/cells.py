"""Comparing the members of hash cells without unbounded groups and without emitting all pairs."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A cell with more rows than this is compared in pairs of blocks, each pair in a task of its own.
MAX_CELL = 8192


def bounded_cells(rows: DataFrame, member: str, limit: int = MAX_CELL) -> DataFrame:
    """Split the cells (column ``cell``, long) of more than ``limit`` rows into pairs of blocks.

    Every two members of a cell still meet exactly once: a large cell's members are dealt by
    the hash of ``member`` into blocks, and each pair of blocks (a block with itself included)
    becomes a cell of its own. Column ``side`` says which pairs count there: 2 means all,
    while rows of sides 0 and 1 are only compared across the sides.
    """
    large = (rows.groupBy("cell").count().where(F.col("count") > limit)
             .select("cell", F.ceil(F.col("count") / limit).cast("int").alias("n_blocks")))
    block = F.pmod(F.xxhash64(F.lit("block"), F.col(member)), F.col("n_blocks")).cast("int")
    other = F.col("other")
    dealt = (rows.join(large, "cell", "left").withColumn("block", block)
             .withColumn("other", F.explode(F.when(F.col("n_blocks").isNull(), F.array(F.lit(0)))
                                            .otherwise(F.sequence(F.lit(0), F.col("n_blocks") - 1)))))
    pair = F.xxhash64("cell", F.least("block", other), F.greatest("block", other))
    side = F.when(F.col("n_blocks").isNull() | (F.col("block") == other), 2).otherwise((F.col("block") > other).cast("int"))
    return (dealt.withColumn("side", side.cast("int"))
            .withColumn("cell", F.when(F.col("n_blocks").isNull(), F.col("cell")).otherwise(pair))
            .drop("n_blocks", "block", "other"))


def in_cells(rows: DataFrame) -> DataFrame:
    """Bring each cell's rows together, in order, for :func:`skyrank.llm.batches.whole_groups`."""
    return rows.repartition("cell").sortWithinPartitions("cell")


def pairs(cell: np.ndarray, side: np.ndarray, at_once: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) of sorted rows that share a cell and are to be compared, in bounded pieces."""
    first = np.arange(len(cell))
    step = 1
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    while True:
        first = first[first < len(cell) - step]
        first = first[cell[first] == cell[first + step]]
        if not len(first):
            break
        count = (side[first] == 2) | (side[first] != side[first + step])
        found.append((first[count], first[count] + step))
        held += len(first)
        step += 1
        if held >= at_once:
            yield _both(found)
            found, held = [], 0
    if found:
        yield _both(found)


def _both(found: list) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])
