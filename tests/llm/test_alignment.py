"""Cross-tokenizer alignment against a plain version, and the joining of fragments in any order."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from skyrank.llm import alignment

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain(texts):
    """Per text (n_a, n_b, n_groups, n_links, groups, count_sum, n_best), by whole texts and plain loops."""
    a_tokens, b_tokens = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_tokens.encode_special_tokens = True
    letters = alignment.byte_of_character()
    found = []
    for text in texts:
        a = [(i, len([letters[c] for c in a_tokens.id_to_token(i)])) for i in a_tokens.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, 1 if b_tokens.is_byte(i) else len(b_tokens.id_to_piece(i).replace("▁", " ").encode())) for i in b_tokens.encode(text or "")]
        if not text or "▁" in text:
            found.append(([], [], [], Counter()))
            continue
        ends = [{sum(n for _, n in side[:i + 1]) for i in range(len(side))} for side in (a, b)]
        common = sorted(ends[0] & ends[1])
        groups = []
        for low, high in zip([0, *common], common):
            part = []
            for side in (a, b):
                at, ids = 0, []
                for i, n in side:
                    at += n
                    if low < at <= high:
                        ids.append(i)
                part.append(ids)
            groups.append(part)
        found.append((a, b, groups, Counter((x, y) for g in groups for x in g[0] for y in g[1])))
    counts = Counter(pair for *_, links in found for pair in links)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return [(len(a), len(b), len(groups), sum(links.values()), ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups),
             sum(n * counts[p] for p, n in links.items()), sum(n for p, n in links.items() if counts[p] == best[p[0]]))
            for a, b, groups, links in found]


def made_up_texts():
    r = random.Random(3)
    words = ["the", "straße", "naïve", "漢字かな", "don't", "x=1;", "12345", "😀👍", "end.\n", "\tindent", "zqxjkv", "<|endoftext|>", "</s>", "é", "a b"]
    texts = [r.choice([" ", "  ", "\n", " \n "]).join(r.choices(words, k=r.randint(1, 40))) for _ in range(40)]
    return [*texts, texts[0], None, "", " ", "\n", "a ", " a", "  ", "a▁b", "a\0b", "word " * 100, "ab" * 300, " " * 200 + "x", "\n" * 90]


@pytest.mark.parametrize("long_text", [1 << 15, 60, 7])
def test_alignment_matches_a_plain_version(spark, long_text):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, -1, "g") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, groups string")
    found = alignment.with_link_counts(alignment.align(docs, BYTE_LEVEL, PIECES, long_text=long_text), common=50).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.count_sum, r.n_best) for r in found}
    assert len(found) == len(texts) and [got[i] for i in range(len(texts))] == plain(texts)


def test_fragments_join_in_any_order():
    r = random.Random(5)
    for _ in range(200):
        a, b = (np.array([(end << alignment.BITS) | r.randrange(9) for end in sorted(r.sample(range(1, 30), r.randint(1, 12))) + [30]]) for _ in "ab")
        cuts = [[0, *sorted(r.choices(range(len(side) + 1), k=3)), len(side)] for side in (a, b)]
        parts = [alignment.fragment(a[i:j], b[k:m]) for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        x, y, z, w = parts
        join = alignment.joined
        made = [join(join(join(x, y), z), w), join(x, join(y, join(z, w))), join(join(x, y), join(z, w))]
        whole = alignment.complete(a, b)[0]
        for m in made:
            closed = join(alignment.Fragment(alignment.NONE, alignment.NONE, cut=True), m)
            assert (closed.closed.groups, len(closed.tail_a), len(closed.tail_b)) == (whole.groups, 0, 0)


def test_empty_table_and_very_long_white_space(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_link_counts(alignment.align(empty, BYTE_LEVEL, PIECES)).collect() == []
    docs = spark.createDataFrame([(None, " " * 300_000 + "x"), (1, "a" * 300_000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in alignment.align(docs, BYTE_LEVEL, PIECES).collect()}
    assert rows[None].n_a == 300_001 and rows[1].n_a > 0 and rows[1].n_groups > 0
