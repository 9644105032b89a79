"""Packing tokenized documents into fixed-length training sequences.

Each task tokenizes its documents, cuts whole sequences out of long ones and spreads what
remains over a known number of windows by Karmarkar-Karp multiway differencing: partial
partitions are merged with opposing imbalances, the largest difference first, which leaves
all windows near the same length. What exceeds a window's capacity is cut off and fills
the windows that have room.
"""

import heapq
import json
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken.registry import ENCODINGS
from tokenizers import Tokenizer

from skyrank.llm.batches import slices

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# The split pattern of byte-level BPE tokenizers with the default pre-tokenizer.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Runs of white space of this length are not left to tiktoken.
LONG_SPACE = 50_000
BLANKS = re.compile(r"\s{2,}")


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary(definition: str) -> dict[str, int]:
    """The tokens of a tokenizer given as JSON text, as it writes them, and their ids."""
    return json.loads(definition)["model"]["vocab"]


def encoder(definition: str, plain: bool = False) -> Callable[[list[str]], list[list[int]]]:
    """A function from texts to lists of token ids for the tokenizer given as JSON text.

    Byte-level BPE vocabularies whose ids follow the merge order run through tiktoken, several
    times faster and with the same ids. Texts that spell a special token go through the
    tokenizer itself, and so do those with very long runs of white space, on which tiktoken
    fails. With ``plain``, special tokens in a text are ordinary text. The encoding stays in
    tiktoken's registry for later tasks of a worker.
    """
    name = f"bpe-{zlib.crc32(definition.encode())}-{len(definition)}"
    added = definition[definition.index('"added_tokens"'):]
    special = [t["content"] for t in json.JSONDecoder().raw_decode(added[added.index("["):])[0]]
    if name not in ENCODINGS:
        letters = byte_of_character()
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary(definition).items() if t not in special}
        ENCODINGS[name] = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    fast = ENCODINGS[name]
    exact: list[Tokenizer] = []

    def encode(texts: list[str]) -> list[list[int]]:
        out = []
        for text in texts:
            if (not plain and any(s in text for s in special)) or (
                    len(text) > LONG_SPACE and any(len(run) > LONG_SPACE for run in BLANKS.findall(text))):
                if not exact:
                    exact.append(Tokenizer.from_str(definition))
                    exact[0].encode_special_tokens = plain
                out.append(exact[0].encode(text, add_special_tokens=False).ids)
            else:
                out.append(fast.encode_ordinary(text))
        return out

    return encode


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` groups of near-equal total size; returns item numbers per group.

    A partial partition is its groups' excess over the smallest group, largest first; groups
    of the smallest size beyond those listed are empty.
    """
    order = count()
    heap = [(-s, next(order), [(s, [i])]) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(a) + len(b) - windows)  # groups that are not empty on either side
        alone_a, alone_b = len(a) - shared, len(b) - shared
        both = [(x + y, i + j) for (x, i), (y, j) in zip(a[alone_a:], reversed(b[alone_b:]))]
        merged = sorted(a[:alone_a] + b[:alone_b] + both, key=lambda g: -g[0])
        least = merged[-1][0] if len(merged) == windows else 0
        merged = [(x - least, i) for x, i in merged]
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, next(order), merged))
    groups = [i for _, i in heap[0][2]] if heap else []
    return groups + [[] for _ in range(windows - len(groups))]


Piece = tuple[int, int, int]  # document number, start, length


def fill_windows(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows of exactly ``capacity`` tokens, and the pieces (less than one window) that remain."""
    windows = sum(n for _, _, n in pieces) // capacity
    if not windows:
        return [], pieces
    filled, spare = [], []
    for group in difference([n for _, _, n in pieces], windows):
        window, room = [], capacity
        for doc, start, n in (pieces[i] for i in group):
            if room:
                window.append((doc, start, min(n, room)))
            if n > room:
                spare.append((doc, start + room, n - room))
            room -= min(n, room)
        filled.append((window, room))
    for window, room in filled:
        while room:
            doc, start, n = spare.pop()
            window.append((doc, start, min(n, room)))
            if n > room:
                spare.append((doc, start + room, n - room))
            room -= min(n, room)
    return [w for w, _ in filled], spare


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
         end_id: int = 1, windows: int = 96) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its token ids followed by ``end_id``; null is an empty text. A piece has
    ``start`` (its document's tokens before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, and its place: ``sequence_id`` and ``offset``. Sequences are full but
    for the last of each task. Documents are packed about ``windows`` sequences at a time; when
    the windows' capacity is exceeded, the excess opens further windows in the next round.
    Repeated rows are packed each time; an empty table gives no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 32
        ids: dict[int, tuple[int | None, np.ndarray]] = {}
        waiting: list[Piece] = []
        held, number = 0, 0

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for doc, start, n in pieces:
                    key, tokens = ids[doc]
                    out.append((key, start, n, tokens[start:start + n].tobytes(), len(tokens), sequence, offset))
                    offset += n
                sequence += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        for b in slices(batches, "text", 1 << 20):
            texts = encode([t or "" for t in b.column("text").to_pylist()])
            for key, tokens in zip(b.column("doc_id").to_pylist(), texts):
                tokens.append(end_id)
                ids[number] = key, np.array(tokens, "<u4")
                whole = len(tokens) // capacity * capacity
                if whole:
                    yield rows([[(number, at, capacity)] for at in range(0, whole, capacity)])
                if len(tokens) > whole:
                    waiting.append((number, whole, len(tokens) - whole))
                    held += len(tokens) - whole
                number += 1
                if held >= windows * capacity:
                    sequences, waiting = fill_windows(waiting, capacity)
                    yield rows(sequences)
                    held = sum(n for _, _, n in waiting)
                    ids = {doc: ids[doc] for doc, _, _ in waiting}
        sequences, waiting = fill_windows(waiting, capacity)
        if sequences := sequences + ([waiting] if waiting else []):
            yield rows(sequences)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, SCHEMA)
