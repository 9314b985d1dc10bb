"""Find stretches of words that repeat with a period, and collapse each to its first period.

A suffix automaton takes in a text word by word. Its suffix links form a tree
in which the states from the newest prefix up to the root stand for all
suffixes of what has been read. A link-cut forest keeps, for every state, where
its strings ended last: appending a word is one access that walks up the path,
meets each stretch of states with a common last end, and recolours it. If the
distance p from that end to the new one lies among the lengths of the stretch,
the last p words equal the p words before them: a square. Squares of one
period with consecutive ends make up a run.

Only words that can be in a run go through the automaton. Every run of m words
or more holds some m/2 words twice, so all of its words lie in windows of that
size which their text has more than once; such windows are found by hash for a
whole block of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm import texts

MIN_WORDS = 12


class LastEnds:
    """Link-cut forest over automaton states, numbered from 1: where the strings of each state ended last.

    Each preferred path is a splay tree ordered by depth. All states of a path
    have the same last end, kept at the root of its tree.
    """

    def __init__(self) -> None:
        self.above, self.left, self.right, self.end = [0], [0], [0], [-1]

    def add(self, link: int) -> None:
        """A new state, alone on its path, below state ``link`` (0: below none)."""
        self.above.append(link)
        self.left.append(0)
        self.right.append(0)
        self.end.append(-1)

    def add_above(self, state: int) -> None:
        """A new state between ``state`` and the one it hangs from; it ended where ``state`` did."""
        self.splay(state)
        new, higher = len(self.above), self.left[state]
        self.add(state)
        self.left[new] = higher
        if higher:
            self.above[higher] = new
        self.left[state] = new

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        above, left, right, end = self.above, self.left, self.right, self.end
        while True:
            p = above[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = above[p]
            if not g or (left[g] != p and right[g] != p):
                end[x] = end[p]
                self._rotate(x, p, g)
                return
            top = above[g]
            if not top or (left[top] != g and right[top] != g):
                end[x] = end[g]
            if (left[g] == p) == (left[p] == x):
                self._rotate(p, g, top)
                self._rotate(x, p, top)
            else:
                self._rotate(x, p, g)
                self._rotate(x, g, top)

    def _rotate(self, x: int, p: int, g: int) -> None:
        above, left, right = self.above, self.left, self.right
        if left[p] == x:
            moved = left[p] = right[x]
            right[x] = p
        else:
            moved = right[p] = left[x]
            left[x] = p
        if moved:
            above[moved] = p
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
        above[p], above[x] = x, g

    def access(self, state: int, now: int) -> Iterator[tuple[int, int, int]]:
        """Set the last end of ``state`` and all above it to ``now``.

        Gives the earlier last end of each stretch met, with its lowest state and the state above it (0: none).
        """
        above, right, end = self.above, self.right, self.end
        below = 0
        while state:
            self.splay(state)
            if right[state]:
                end[right[state]] = end[state]
            right[state] = below
            yield end[state], state, above[state]
            below, state = state, above[state]
        end[below] = now


def squares(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """(period, number of the last word) of every square in ``words`` whose half is not itself a repetition."""
    ends = LastEnds()
    length, link, moves = [0], [-1], [{}]
    newest = 0
    for now, word in enumerate(words):
        state, at = len(length), newest
        length.append(length[newest] + 1)
        link.append(0)
        moves.append({})
        ends.add(0)
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at >= 0:
            parent = moves[at][word]
            if length[parent] != length[at] + 1:
                # Its shorter strings now end here too: they become a state of their own.
                longer, parent = parent, len(length)
                length.append(length[at] + 1)
                link.append(link[longer])
                moves.append(moves[longer].copy())
                ends.add_above(longer)
                link[longer] = parent
                while at >= 0 and moves[at].get(word) == longer:
                    moves[at][word] = parent
                    at = link[at]
            link[state] = ends.above[state] = parent
        newest = state
        for last, low, high in ends.access(state, now):
            if last >= 0 and length[high] < now - last <= length[low]:
                yield now - last, now


def word_runs(words: list[bytes], min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of at least ``min_words`` words and two periods, by start and period."""
    found, growing = [], {}
    for period, end in squares(words):
        first, last = growing.get(period, (end, end))
        if end > last + 1:
            found.append((period, first, last))
            first = end
        growing[period] = first, end
    found += [(period, *ends) for period, ends in growing.items()]
    runs = [(first - 2 * period + 1, last - first + 2 * period, period) for period, first, last in found]
    return sorted(run for run in runs if run[1] >= min_words)


def _repeating_stretches(block: texts.TextBlock, words: texts.Spans, size: int) -> Iterator[tuple[int, int]]:
    """(first, past last) word of each stretch covered by ``size``-word windows that their text holds more than once."""
    keys = texts.span_keys(texts.running_hash(block.data), words.starts, words.ends)
    windows, first = texts.runs_of_words(keys, words.text, size)
    twice, _ = texts.repeated(texts.mix(windows + words.text[first].astype(np.uint64)))
    depth = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(depth, first[twice], 1)
    np.add.at(depth, first[twice] + size, -1)
    covered = np.cumsum(depth)[:-1] > 0
    begins, stops = covered.copy(), covered.copy()
    same_text = words.text[1:] == words.text[:-1]
    begins[1:] &= ~(covered[:-1] & same_text)
    stops[:-1] &= ~(covered[1:] & same_text)
    yield from zip(np.flatnonzero(begins).tolist(), (np.flatnonzero(stops) + 1).tolist(), strict=True)


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` (``start``, ``length``, ``period`` in words, by start and period) and ``collapsed`` of each document.

    A run is a stretch of words with smallest period p, at least ``min_words``
    words and two periods long, that no neighbouring word extends. White space
    separates words. ``collapsed`` has the words joined by one space, without
    those that some run holds after its first period. A null text has no
    words, no runs and an empty ``collapsed``. ``docs`` needs ``doc_id`` and
    ``text``; other columns are not read.
    """
    slim = docs.select("doc_id", "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in texts.text_blocks(batches):
            words = texts.spans(block, texts.NOT_SPACE)
            first_word = np.searchsorted(words.text, np.arange(len(block)))
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(block))]
            for a, b in _repeating_stretches(block, words, -(-min_words // 2)):
                text = int(words.text[a])
                stretch = block.data[words.starts[a] : words.ends[b - 1]].tobytes().split()
                shift = a - int(first_word[text])
                runs[text] += [(start + shift, n, period) for start, n, period in word_runs(stretch, min_words)]
            collapsed = []
            for i, own in enumerate(runs):
                left = block.text(i).split()
                if own:
                    keep = np.ones(len(left), bool)
                    for start, n, period in own:
                        keep[start + period : start + n] = False
                    left = [left[k] for k in np.flatnonzero(keep)]
                collapsed.append(b" ".join(left))
            fields = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([[dict(start=s, length=n, period=p) for s, n, p in own] for own in runs], pa.list_(pa.struct(fields))),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "runs", "collapsed"],
            )

    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(
        search, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row per document of :func:`find_runs`: number of runs, the longest one, and checksums of all runs and of ``collapsed``.

    Of equally long runs the first counts, then the one with the smallest
    period. Its exponent is how often the period fits into it, in thousandths.
    """
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("short")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
