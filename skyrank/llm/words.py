"""Words, lines and their hashes for a whole column of texts at once, on byte arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
MIX = np.uint64(0xD6E8FEB86659FD93)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text begins (one entry more: the end). Null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]]
    return data, at - at[0]


def lookup(characters: bytes) -> np.ndarray:
    """A table that tells for each byte whether it is one of ``characters``."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def per_text(marks: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How many of the marked bytes each text holds."""
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[texts[1:]] - sums[texts[:-1]]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


@dataclass
class Spans:
    """Parts of texts: where they start and end in the bytes, the text of each, and a hash of its bytes."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def spans(data: np.ndarray, texts: np.ndarray, breaks: np.ndarray) -> Spans:
    """The longest runs of bytes that hold no break and do not leave their text."""
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Spans(start, end, np.searchsorted(texts, start, side="right") - 1, span_hash(data, start, end))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of ``data[start:end]`` for every span, from one running sum."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    back = powers(pow(BASE, -1, 1 << 64), len(data))
    return mixed((sums[end] - sums[start]) * (back[start] if len(data) else np.zeros(0, np.uint64)))
