"""Operators that compare rows with each other, against brute force on small made-up tables."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from skyrank.llm import embeddings, repeats, simhash
from skyrank.llm.batches import whole_groups
from skyrank.llm.cells import bounded_cells, in_cells, pairs
from skyrank.llm.components import components

DOCS = "doc_id long, text string, component_id string, cell string, size int"


def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in enumerate(texts)], DOCS)


def smallest_reachable(n, linked):
    out = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(out[a], out[b])
            changed |= out[a] != low or out[b] != low
            out[a] = out[b] = low
    return out


def made_up_texts(seed=1):
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(1, 6)))
    base = [" ".join(word() for _ in range(r.randint(60, 400))) for _ in range(12)]
    near = []
    for t in base[:6]:
        words = t.split()
        for _ in range(5):
            words[r.randrange(len(words))] = word()
            near.append(" ".join(words))
    return [*base, *near, base[0], base[0].upper(), None, "", " \n", "one", "two words", "é ß x y z", "w " * 3000]


def test_simhash_groups_match_brute_force(spark):
    texts = made_up_texts()
    prints = []
    for t in texts:
        words = "".join(c.lower() if c.isascii() else c for c in t or "").encode().split()
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = smallest_reachable(len(texts), linked)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    assert [got[i].fingerprint % 2 ** 64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == want
    kept = simhash.without_near_duplicates(docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "component_id", "cell", "size"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


@pytest.mark.parametrize("least", [33, 60])
def test_repeated_strings_match_brute_force(spark, least):
    r = random.Random(3)
    shared = ["".join(r.choices("ab ", k=n)) for n in (30, least, 150, 700)]
    texts = ["".join(r.choice([*shared, "".join(r.choices("abcdeé", k=50))]) for _ in range(r.randint(1, 6))) for _ in range(40)]
    texts += [None, "", "xyz" * 100, "q" * (least + 1), texts[0], texts[0]]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + least] for d in data for i in range(len(d) - least + 1))
    got = {r.doc_id: r for r in repeats.without_repeats(docs(spark, texts), least).collect()}
    for i, d in enumerate(data):
        gone = {j for a in range(len(d) - least + 1) if count[d[a:a + least]] > 1 for j in range(a, a + least)}
        assert bytes(got[i].kept) == bytes(b for j, b in enumerate(d) if j not in gone)
        assert (got[i].n_bytes, got[i].n_removed) == (len(d), len(gone))
        assert len(got[i].spans) == sum(j - 1 not in gone for j in gone)


def test_only_equal_suffixes_are_sorted_again(monkeypatch):
    r = np.random.default_rng(6)
    text = r.integers(1, 27, 8000)
    text[-500:] = text[:500]
    text = np.append(text, 0)
    sizes, sort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda values, **options: sizes.append(len(values)) or sort(values, **options))
    order = repeats.suffix_order(text, 401)
    beginnings = [text[i:i + 401].tolist() for i in order]
    assert sorted(order) == list(range(len(text))) and beginnings == sorted(beginnings)
    assert sum(sizes) < 2 * len(text)


def test_texts_are_not_shuffled_for_a_few_crowded_segments(spark, monkeypatch):
    r = random.Random(7)
    letters = lambda n: "".join(r.choices("abcdefgh", k=n))
    passage = letters(300)
    texts = docs(spark, [letters(70) + passage + letters(70) for _ in range(30)])
    monkeypatch.setattr(repeats, "CROWDED", 2000)
    plans, stage = [], repeats.staged
    monkeypatch.setattr(repeats, "staged", lambda df, name: plans.append((name, df._jdf.queryExecution().executedPlan().toString())) or stage(df, name))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeats.repeated_ranges(texts, 60)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    again = [plan for name, plan in plans if name == "segments"][1:]
    assert again and all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in again)


def test_common_passage_is_searched_in_bounded_cells(spark, monkeypatch):
    r = random.Random(4)
    letters = lambda n: "".join(r.choices("abcdefgh", k=n))
    passage, least = letters(300), 60
    texts = [letters(r.randint(60, 90)) + passage + letters(r.randint(60, 90)) for _ in range(150)] + ["z" * 5000, "ab" * 900]
    monkeypatch.setattr(repeats, "CROWDED", 2000)
    searched, search = [], repeats.in_cells
    monkeypatch.setattr(repeats, "in_cells", lambda parts: searched.append(parts) or search(parts))
    data = [t.encode() for t in texts]
    count = Counter(d[i:i + least] for d in data for i in range(len(d) - least + 1))
    got = {r.doc_id: r for r in repeats.without_repeats(docs(spark, texts), least).collect()}
    for i, d in enumerate(data):
        gone = {j for a in range(len(d) - least + 1) if count[d[a:a + least]] > 1 for j in range(a, a + least)}
        assert bytes(got[i].kept) == bytes(b for j, b in enumerate(d) if j not in gone)
    sizes = [row.size for parts in searched for row in parts.groupBy("cell").agg(F.sum(F.octet_length("data")).alias("size")).collect()]
    assert len(searched) == 3 and max(sizes, default=0) <= 2000


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(8, 16))
    rows = [(i, (centers[i % 8] + rng.normal(size=16) * 0.1).tolist(), i % 2) for i in range(80)]
    rows += [(80, rows[0][1], 0), (81, [2 * x for x in rows[0][1]], 0), (82, None, 0), (83, [0.0] * 16, 0),
             (84, [float("nan")] * 16, 0), (85, rows[0][1], None), (86, [None, 1.0], 0), (87, [float("inf")] + [1.0] * 15, 0), (88, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 82}
    linked = [(a, b) for a, b in combinations(usable, 2) if rows[a][2] == rows[b][2] and usable[a] @ usable[b] >= 0.93]
    degree = Counter(x for pair in linked for x in pair)
    want = smallest_reachable(len(rows), linked)
    got = {r.vec_id: r for r in embeddings.links(table).collect()}
    assert linked and [got[i].n_links for i in range(len(rows))] == [degree[i] for i in range(len(rows))]
    assert [got[i].component_id for i in range(len(rows))] == want
    assert all(got[i].kept == (want[i] == i) for i in range(len(rows)))


def test_large_cells_compare_each_pair_once(spark):
    rows = spark.range(60).select(F.col("id").alias("node"), F.when(F.col("id") < 50, 7).otherwise(F.col("id")).cast("long").alias("cell"))
    split = in_cells(bounded_cells(rows, "node", limit=8)).toPandas().sort_values("cell", kind="stable")
    assert split.groupby("cell").size().max() < 40
    node = split.node.to_numpy()
    met = Counter(tuple(sorted((int(node[a]), int(node[b])))) for i, j in pairs(split.cell.to_numpy(), split.side.to_numpy(), 100) for a, b in zip(i, j))
    assert met == Counter(combinations(range(50), 2))


def test_groups_above_two_gibibytes_keep_all_rows():
    size, n = 1 << 20, 1100
    offsets = pa.py_buffer(np.arange(0, (n + 1) * size, size, dtype=np.int32))
    data = pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(np.zeros(n * size, np.uint8))])
    part = pa.RecordBatch.from_arrays([pa.array(np.zeros(n, np.int64)), data], ["cell", "data"])
    assert [b.num_rows for b in whole_groups(iter([part, part]), "cell")] == [2 * n]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {k for k, v in got.items() if v == 0} >= set(range(1, 41)) and {k for k, v in got.items() if v == 100} >= set(range(101, 140))


def test_empty_tables(spark):
    none = docs(spark, []).limit(0)
    assert simhash.near_duplicates(none).count() == repeats.without_repeats(none).count() == 0
    assert embeddings.links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
