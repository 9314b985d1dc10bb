"""Whole texts as flat byte arrays, so that tasks can count and compare words with NumPy.

A task sees its Arrow batches as blocks of a few megabytes. Texts are never
cut: a text larger than a block is a block of its own. A null text is an
empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C13
_UNBASE = pow(_BASE, -1, 1 << 64)

#: Bytes of words that white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: Bytes other than the line feed.
NOT_LINE_END = np.ones(256, bool)
NOT_LINE_END[0x0A] = False
#: A-Z as a-z, everything else as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class TextBlock:
    """``data``: UTF-8 bytes of all texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


@dataclass
class Spans:
    """Byte ranges inside a block, in order; ``text`` is the index of the text that holds each."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Slices of the batches with the texts of ``column`` as a block of about ``block_bytes`` or one longer text."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        n = len(texts)
        if not n:
            continue
        _, offsets, values = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
        data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            end = int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1
            end = min(n, max(end, first + 1))
            part = bounds[first : end + 1]
            yield batch.slice(first, end - first), TextBlock(data[part[0] : part[-1]], part - part[0])
            first = end


def spans(block: TextBlock, inside: np.ndarray) -> Spans:
    """Maximal runs of bytes marked in ``inside`` (256 flags); no run crosses from one text into the next."""
    n = len(block.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Spans(none, none, none)
    marked = inside[block.data]
    first, last = marked.copy(), marked.copy()
    first[1:] &= ~marked[:-1]
    last[:-1] &= ~marked[1:]
    filled = np.diff(block.bounds) > 0
    for flags, edge in ((first, block.bounds[:-1][filled]), (last, block.bounds[1:][filled] - 1)):
        flags[edge] = marked[edge]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Spans(starts, ends, np.repeat(np.arange(len(block)), np.diff(np.searchsorted(starts, block.bounds))))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_keys` takes the key of any byte range."""
    powers = _powers(_BASE, max(21, int(len(data)).bit_length()))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * powers[: len(data)], out=out[1:])
    return out


def span_sums(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """As :func:`span_keys` but with bits less well spread, the highest best; for fast look-ups."""
    unpowers = _powers(_UNBASE, max(21, int(len(running)).bit_length()))
    return (running[ends] - running[starts]) * unpowers[starts]


def span_keys(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit key of each byte range: equal bytes have equal keys, in any block and task."""
    return mix(span_sums(running, starts, ends) + (ends - starts).astype(np.uint64))


def runs_of_words(keys: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all ``n``-word windows inside one text, and the index of each window's first word."""
    size = len(keys) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    window = np.zeros(size, np.uint64)
    for j in range(n):
        window = window * np.uint64(_BASE) + keys[j : j + size]
    whole = np.flatnonzero(text[:size] == text[n - 1 :])
    return mix(window[whole]), whole


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether an equal one stands before it."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:]] = same
    twice = again.copy()
    twice[order[:-1]] |= same
    return twice, again


def per_text(flags: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many spans of each of ``n`` texts are flagged."""
    return np.bincount(text[flags], minlength=n).astype(np.int64)
