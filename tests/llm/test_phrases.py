"""Phrases against a plain count on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from skyrank.llm import phrases
from skyrank.llm.words import mixed


def plain(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals["und" if lang is None else lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[("und" if lang is None else lang, tuple(words[i:i + size]))] += 1
    out = []
    for lang in totals:
        found = []
        for (of, words), a in counts.items():
            if of != lang or len(words) < 2 or a < least:
                continue
            if len(words) == 2 and any(
                    of == lang and len(w) == 3 and words in (w[:2], w[1:]) and n >= least and 100 * n >= 50 * a for (of, w), n in counts.items()):
                continue
            cuts = [(1_000_000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    r = random.Random(2)
    words = ["New", "york", "city", "of", "the", "é", "漢", "a-b", "x" * 50, "\0", "und"]
    texts = ["".join(w + r.choice([" ", " ", " ", "\t ", ", ", "\n", ". "]) for w in r.choices(words, range(11, 0, -1), k=r.randint(0, 40))) for _ in range(150)]
    rows = [(t, r.choice(["en", "en", "de", None, "und", ""])) for t in texts]
    return [*rows, *rows[:20], (None, "en"), ("", None), (" .,", "en"), ("word " * 3000, "en"), ("only words", "fr")]


@pytest.mark.parametrize("most_words", [1 << 20, 5, 0])
def test_phrases_match_a_plain_count(spark, most_words):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, lang, 1, "p") for t, lang in rows], "text string, lang string, n int, phrase string")
    got = phrases.collocations(docs, least=4, top=30, most_words=most_words).collect()
    assert sorted(map(tuple, got)) == plain(rows, 4, 30)


def test_filters_are_lossless():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 1000).astype(np.uint64)
    assert (phrases.permuted_back(mixed(keys)) == keys).all()
    for quotient in (8, 11, 16, 23):
        full = np.sort(mixed(keys))
        for key in full[:50]:
            shard = int(key >> np.uint64(64 - quotient))
            assert phrases.restored(phrases.stored(np.array([key]), quotient), quotient, shard)[0] == key


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
