"""Anchors: short keys that any two equal byte strings of a given length share, wherever they stand.

Every ``length``-byte window picks, among the ``GRAM``-byte strings inside
it, the one with the smallest hash, the leftmost of equals. Equal windows
pick the same string at the same distance from their start, and neighbouring
windows mostly pick the same one, so a text has far fewer anchors than windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from basketlens.llm import texts
from basketlens.llm.texts import TextBlock

GRAM = 20
#: Windows handled at once, so that the arrays stay in a core's cache.
_CHUNK = 1 << 16
_PLACE_BITS = np.uint64(17)


@dataclass
class WindowRuns:
    """Runs of consecutive windows with one anchor.

    Run i lies in text ``text[i]``, its windows start at bytes ``starts[i]``
    to ``starts[i] + sizes[i] - 1`` of the block, and its anchor at
    ``starts[i] + leads[i]``, with hash ``keys[i]``.
    """

    keys: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    leads: np.ndarray

    def take(self, chosen: np.ndarray) -> WindowRuns:
        return WindowRuns(*(x[chosen] for x in (self.keys, self.text, self.starts, self.sizes, self.leads)))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` (16 + 4) bytes from each position on."""
    by_width = {1: texts._BYTE_KEYS[data]}
    for width in (1, 2, 4, 8):
        part = by_width[width]
        by_width[2 * width] = part[:-width] * np.uint64(pow(texts._BASE, width, 1 << 64)) + part[width:]
    whole = by_width[16][: len(data) - GRAM + 1] * np.uint64(pow(texts._BASE, 4, 1 << 64)) + by_width[4][16:]
    whole ^= whole >> np.uint64(32)
    return whole * np.uint64(0xC4CEB9FE1A85EC53)


def window_runs(block: TextBlock, length: int) -> WindowRuns:
    """All windows of ``length`` bytes that lie inside one text of the block, as runs in text order."""
    n, reach = len(block.data) - length + 1, length - GRAM + 1
    keys, starts, anchors, sizes = [np.zeros(0, np.uint64)], *([np.zeros(0, np.int64)] for _ in range(3))
    for begin in range(0, n, _CHUNK):
        size = min(_CHUNK, n - begin)
        grams = _gram_hashes(block.data[begin : begin + size + length - 1])
        low = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:size], low[reach - width : reach - width + size])
        first = np.ones(size, bool)
        first[1:] = low[1:] != low[:-1]
        edges = block.bounds[np.searchsorted(block.bounds, begin) : np.searchsorted(block.bounds, begin + size)]
        first[edges - begin] = True
        heads = np.flatnonzero(first)
        anchor = (low[heads] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        keys.append(grams[anchor])
        anchors.append(anchor + begin)
        starts.append(heads + begin)
        sizes.append(np.diff(np.append(heads, size)))
    start, anchor, size = np.concatenate(starts), np.concatenate(anchors), np.concatenate(sizes)
    text = np.searchsorted(block.bounds, start, "right") - 1
    size = np.minimum(size, block.bounds[np.minimum(text + 1, len(block))] - length + 1 - start)
    return WindowRuns(np.concatenate(keys), text, start, size, anchor - start).take(size > 0)
