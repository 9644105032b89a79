"""Source mixing against its own arithmetic, and packing as an exact round trip."""

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyrank.llm import mixing, packing

SOURCES = ["a", "b", None, "Z", "é"]


def corpus(spark, n=400, seed=2):
    r = random.Random(seed)
    rows = [(i, " ".join("w" * r.randint(1, 9) for _ in range(r.choice([0, 1, 30, 900]))) + " \n", SOURCES[min(r.randrange(12), 4)], 5)
            for i in range(n)]
    rows += [(n, None, "a", 5), (n + 1, " lead  and\ttrail ", "only", 5), (n + 2, "", "empty", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")


def water_level(sizes, weights):
    """Targets by sharing again and again, as the rule is worded."""
    target, free = dict.fromkeys(sizes, 0.0), set(sizes)
    left = float(sum(sizes.values()))
    while free and left > 1e-9:
        share = left / sum(weights[s] for s in free)
        left = 0.0
        for s in list(free):
            target[s] += share * weights[s]
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                free.discard(s)
    return target


def test_mix_meets_every_target(spark):
    rows = mixing.taken_words(corpus(spark), range_rows=16).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = water_level(sizes, {s: i % 3 + 1 for i, s in enumerate(names)})
    for r in rows:
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 1 for s in names)
    assert sorted(rows, key=str) == sorted(mixing.taken_words(corpus(spark), range_rows=16).collect(), key=str)


def test_mixed_documents_hold_the_taken_words(spark):
    docs = corpus(spark)
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    got = {r.doc_id: r.n for r in mix.groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert got == {r.doc_id: r.taken for r in mixing.taken_words(docs).collect() if r.taken}
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_packing_keeps_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(4)
    letters = "abc déß 世界 \n\t!?'s 12   "
    texts = ["".join(r.choices(letters, k=r.choice([3, 200, 6000]))) for _ in range(80)] + [None, "", "a <|endoftext|> b", "x" * 50_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    pieces = packing.pack(table, path, capacity=512, windows=8).collect()
    tokenizer = Tokenizer.from_file(path)
    documents, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        documents[p.doc_id][p.start] = ids
        sequences[p.sequence_id][p.offset] = p.length
    for i, text in enumerate(texts):
        whole = [t for _, ids in sorted(documents[i].items()) for t in ids]
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts.items()):
            assert offset == at
            at += n
        assert at <= 512
    assert sum(sum(p.values()) < 512 for p in sequences.values()) <= 2  # the last sequence of each task
    assert packing.pack(table.limit(0), path).count() == 0


def test_differencing_balances_groups():
    sizes = [random.Random(i).randint(1, 100) for i in range(60)]
    groups = packing.difference(sizes, 6)
    assert sorted(i for g in groups for i in g) == list(range(60))
    totals = [sum(sizes[i] for i in g) for g in groups]
    assert max(totals) - min(totals) <= 5
    assert packing.difference([5, 3], 4) == [[0], [1], [], []]
