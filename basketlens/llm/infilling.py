"""Rearrange texts for training on infilling: prefix, suffix and middle, in an order that a model can continue.

Where a text is cut is drawn from a hash of its id, so every run and every
partitioning gives the same result. An indexable skip list finds the cuts:
each lane links some of the units below it and carries how many units and how
many code points each link spans. Adding widths up on the way down leads to
the unit of any rank. All texts of a block share one list, and all of their
cuts are searched together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm import texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are rearranged, and percent of those that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: One unit in four also stands in the next lane.
_LANE_MASK = np.uint64(3)
_END_WIDTH = 1 << 40


@dataclass
class Lane:
    """Links of one lane: units and code points from each node to the next, and the node below each."""

    units: np.ndarray
    chars: np.ndarray
    below: np.ndarray


class UnitList:
    """Indexable skip list over units of text; ``chars`` has the code points of each."""

    def __init__(self, chars: np.ndarray):
        n = len(chars)
        lane = Lane(np.append(np.ones(n, np.int64), _END_WIDTH), np.append(chars, 0), np.arange(n + 1))
        self.lanes = [lane]
        while len(lane.units) > 8:
            coins = texts.mix(np.arange(len(lane.units), dtype=np.uint64) + np.uint64(len(self.lanes) << 40))
            picked = (coins & _LANE_MASK) == 0
            picked[0] = True
            below = np.flatnonzero(picked)
            lane = Lane(np.add.reduceat(lane.units, below), np.add.reduceat(lane.chars, below), below)
            self.lanes.append(lane)

    def find(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The unit of each rank (the number of units: the end), and the code points before it."""
        node, passed, chars = (np.zeros(len(ranks), np.int64) for _ in range(3))
        for lane in reversed(self.lanes):
            moving = np.arange(len(ranks))
            while len(moving):
                moving = moving[passed[moving] + lane.units[node[moving]] <= ranks[moving]]
                passed[moving] += lane.units[node[moving]]
                chars[moving] += lane.chars[node[moving]]
                node[moving] += 1
            node = lane.below[node]
        return node, chars


def unit_starts(block: texts.TextBlock, unit: str) -> np.ndarray:
    """Byte at which each unit begins: a ``character`` (code point), or a ``word`` with the white space after it."""
    if unit == "character":
        return np.flatnonzero((block.data & 0xC0) != 0x80)
    if unit != "word":
        raise ValueError(f"unit must be 'character' or 'word', not {unit!r}")
    # White space at the start of a text belongs to its first word.
    words = texts.spans(block, texts.NOT_SPACE)
    later = words.starts[np.flatnonzero(words.text[1:] == words.text[:-1]) + 1]
    return np.union1d(later, block.bounds[:-1][np.diff(block.bounds) > 0])


def drawn_numbers(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 for each id, from the SHA-256 of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def rearrange_for_infilling(docs: DataFrame, seed: int = 1, unit: str = "character") -> DataFrame:
    """``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each document.

    Forms: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    and ``plain`` (the text as it is, without cuts), which one in ten texts
    keeps, and every text that is null, empty or holds one of the marks.
    Cuts fall between units, which are characters or words. ``docs`` needs
    ``doc_id`` and ``text``; other columns are not read. Rows that share an
    id draw the same numbers.
    """
    numbers = drawn_numbers(F.col("doc_id"), seed)
    slim = docs.select("doc_id", "text", *[h.alias(f"h{k}") for k, h in enumerate(numbers)])
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in texts.text_blocks(batches):
            starts = unit_starts(block, unit)
            before = np.searchsorted(starts, block.bounds)
            n, h = np.diff(before), [batch.column(f"h{k}").to_numpy() for k in range(4)]
            chars = (block.data & 0xC0) != 0x80
            units = UnitList(np.add.reduceat(chars, starts, dtype=np.int64) if len(starts) else starts)
            cuts = np.sort([h[0] % (n + 1), h[1] % (n + 1)], axis=0)
            places, passed = units.find(np.concatenate([before[:-1], cuts[0] + before[:-1], cuts[1] + before[:-1]]))
            places = np.append(starts, len(block.data))[places].reshape(3, -1)
            first, second = np.diff(passed.reshape(3, -1), axis=0)
            whole = (h[2] % 100 >= REARRANGED) | (n == 0)
            form, output = [], []
            for i in range(len(block)):
                text = block.text(i)
                if whole[i] or any(m in text for m in marks):
                    form.append("plain")
                    output.append(text)
                    continue
                a, b = places[1:, i] - block.bounds[i]
                prefix, suffix = marks[0] + text[:a], marks[1] + text[b:]
                form.append("spm" if h[3][i] % 100 < SUFFIX_FIRST else "psm")
                output.append((suffix + prefix if form[-1] == "spm" else prefix + suffix) + marks[2] + text[a:b])
            plain = np.array(form) == "plain"
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n),
                    pa.array(form),
                    pa.array(first, mask=plain),
                    pa.array(second, mask=plain),
                    pa.array(output, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(
        rearrange, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def with_restored_text(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` with ``restored``: the text as it was, from ``form`` and ``output`` alone."""
    parts = F.when(F.col("form") != "plain", F.split("output", f"{PREFIX}|{SUFFIX}|{MIDDLE}"))
    psm, spm = (F.concat(*[F.col("parts")[k] for k in order]) for order in ((1, 3, 2), (2, 3, 1)))
    restored = F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("output"))
    return rearranged.withColumn("parts", parts).withColumn("restored", restored).drop("parts")
