"""Nearest neighbours against a comparison with all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyrank.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, rank int, score string"


def by_brute_force(rows, k=10, every=10):
    good = {i: v for i, v, *_ in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in (i for i in good if i % every == 0):
        near = sorted((float(np.sqrt(((np.array(good[i]) - np.array(good[q])) ** 2).sum())), i) for i in good if i != q and len(good[i]) == len(good[q]))
        out[q] = near[:k]
    return out


def search(spark, rows, **options):
    found = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_small_tables_are_searched_whole(spark):
    r = np.random.default_rng(1)
    rows = [(i, [float(x) for x in r.normal(size=6)], 0, "x") for i in range(60)]
    rows += [(i, [1.0, 2.0, 3.0, 0.0, 0.0, 1.0], 0, "x") for i in range(60, 95)]  # more copies than neighbours are asked for
    rows += [(100 + i, v, 0, "x") for i, v in enumerate([None, [], [0.0] * 6, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [2.0, 2.0], [9.0]])]
    rows += [rows[5], rows[70], (None, [1.0] * 6, 0, "x"), (110, [5.0, 5.0], 0, "x"), (120, [3.0] * 9, 0, "x")]
    want = {q: near for q, near in by_brute_force(rows).items() if near}
    got = search(spark, rows)
    assert {q: [i for _, i in near] for q, near in got.items()} == {q: [i for _, i in near] for q, near in want.items()}
    assert all(np.allclose([s for s, _ in got[q]], [s for s, _ in want[q]], rtol=1e-14) for q in want)
    assert search(spark, []) == {}


@pytest.mark.parametrize("spread", [0.1, 5.0])
def test_recall_is_reached(spark, spread):
    r = np.random.default_rng(2)
    centres = r.normal(size=(20, 16))
    rows = [(i, [float(x) for x in centres[i % 20] + spread * r.normal(size=16)], 0, "x") for i in range(4000)]
    want, got = by_brute_force(rows), search(spark, rows, leaf_rows=32, trials=100, block_rows=300)
    hits = sum(len({i for _, i in want[q]} & {i for _, i in got[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
