"""Full-text index over the words of a part of a corpus, searched backwards for many phrases at once.

The index holds the Burrows-Wheeler transform of the word sequence as a
wavelet matrix, and every eighth suffix position. All steps work on NumPy
arrays: one per phrase when searching, one per occurrence when locating.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; the last symbol must be the only 0.

    Prefixes are doubled, and after the first sort only suffixes that still
    tie with another are sorted again.
    """
    n = len(symbols)
    width = max(1, int(symbols.max()).bit_length())
    depth = min(63 // width, n)
    key = np.zeros(n, np.int64)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(depth, np.int64)])
    for j in range(depth):
        key = (key << width) | padded[j : j + n]
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    tied = np.flatnonzero(~(first & np.append(first[1:], True)))  # places in the order, group after group
    while len(tied):
        members = order[tied]
        old = rank[members]
        after = members + depth
        then = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        again = np.argsort(old * (n + 1) + then, kind="stable")
        members, old, then = members[again], old[again], then[again]
        order[tied] = members
        first = np.concatenate([[True], (old[1:] != old[:-1]) | (then[1:] != then[:-1])])
        rank[members] = tied[np.maximum.accumulate(np.where(first, np.arange(len(tied)), 0))]
        tied = tied[~(first & np.append(first[1:], True))]
        depth *= 2
    return order


class FMIndex:
    """Index of ``symbols``: integers above 0, with one 0 at the end."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        row = symbols[order - 1]
        self.size = len(symbols)
        self.levels = max(1, int(symbols.max()).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bit = ((row >> level) & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]).astype(np.int32))
            self.zeros.append(self.size - int(self.ones[-1][-1]))
            row = np.concatenate([row[~bit], row[bit]])
        alphabet = np.arange(int(symbols.max()) + 1)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=len(alphabet)))])[:-1]
        self.floor = self._descend(alphabet, np.zeros(len(alphabet), np.int64))
        sampled = order % SAMPLE_EVERY == 0
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.samples = order[sampled]

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            up = ones[place]
            place = np.where((symbol >> (self.levels - 1 - k)) & 1, zeros + up, place - up)
        return place

    def step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """First row whose suffix is ``symbol`` and then a suffix from row ``place`` on."""
        return self.before[symbol] + self._descend(symbol, place) - self.floor[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of the suffixes that start with each phrase (one per row of the matrix)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.flatnonzero((phrases < len(self.before)).all(1))
        high[np.setdiff1d(np.arange(len(phrases)), alive)] = 0
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            low[alive], high[alive] = self.step(symbol, low[alive]), self.step(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix: walk back to the nearest sampled position."""
        out = np.zeros(len(rows), np.int64)
        todo, place, steps = np.arange(len(rows)), rows.copy(), 0
        while len(todo):
            found = self.sampled[place + 1] > self.sampled[place]
            out[todo[found]] = self.samples[self.sampled[place[found]]] + steps
            todo, place = todo[~found], place[~found]
            symbol, at = np.zeros(len(place), np.int64), place
            for ones, zeros in zip(self.ones, self.zeros, strict=True):
                up = ones[at]
                bit = ones[at + 1] > up
                symbol = 2 * symbol + bit
                at = np.where(bit, zeros + up, at - up)
            place = self.before[symbol] + at - self.floor[symbol]
            steps += 1
        return out
