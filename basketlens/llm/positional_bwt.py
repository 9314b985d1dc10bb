"""Column-wise transform of many aligned strings, with the lengths of their common parts.

The strings are read one column at a time. Each round inserts one symbol of
every string and updates two arrays: the order of the strings by what was
read so far, compared from the latest symbol backwards, and for each string
how many latest symbols it shares with its predecessor in that order. Strings
that share a long stretch up to the current column are then neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def shared_runs(columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """After each column of the (columns x strings) byte matrix: the order, and the length shared with the predecessor."""
    width, n = columns.shape
    order, common = np.arange(n), np.zeros(n, np.int32)
    for k in range(width):
        symbols = columns[k][order]
        moved = np.argsort(symbols, kind="stable")
        ranked = symbols[moved]
        follows = np.flatnonzero(ranked[1:] == ranked[:-1]) + 1
        update = np.zeros(n, np.int32)
        if len(follows):
            # The new neighbours share one symbol more than all strings that stood between them did.
            between = np.column_stack([moved[follows - 1] + 1, moved[follows] + 1]).ravel()
            update[follows] = np.minimum.reduceat(np.append(common, 0), between)[::2] + 1
        order, common = order[moved], update
        yield order, common


def first_owners(
    columns: np.ndarray, owners: np.ndarray, length: int, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window column: the strings with a whole window there, and the smallest owner of an equal window.

    String i is filled from column ``starts[i]`` to ``ends[i]`` (exclusive).
    """
    for k, (order, common) in enumerate(shared_runs(columns)):
        begin = k + 1 - length
        if begin < 0:
            continue
        # Strings whose window is not filled may stand in between; they share padding only, and carry no owner.
        whole = (starts[order] <= begin) & (ends[order] > k)
        heads = np.flatnonzero(common < length)
        smallest = np.minimum.reduceat(np.where(whole, owners[order], np.iinfo(np.int64).max), heads)
        groups = np.repeat(smallest, np.diff(np.append(heads, len(order))))
        yield begin, order[whole], groups[whole]
