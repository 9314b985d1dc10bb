"""Benchmark passages in training documents: found through an index of each part of the corpus, and cut out.

A benchmark item counts as leaked where ten of its words in a row (all its
words, if it has fewer) occur in a document. Words are compared without case
and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm import texts
from basketlens.llm.fm_index import FMIndex
from basketlens.llm.tables import written
from basketlens.llm.texts import TextBlock

WINDOW_WORDS = 10
#: Benchmark windows searched in one pass; a larger benchmark takes more passes over the documents.
PHRASES_PER_PASS = 200_000

#: Bytes of words: digits, letters and everything outside ASCII.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[:0x30] = False
WORD_BYTES[0x3A:0x61] = False
WORD_BYTES[0x7B:0x80] = False
WORD_BYTES[65:91] = True  # A-Z count as a-z

FOUND = "_found"
_FOUND_TYPE = "struct<n_words: long, n_hit: long, items: array<string>, starts: array<long>, ends: array<long>>"


def _words(block: TextBlock) -> tuple[texts.Spans, np.ndarray]:
    words = texts.spans(block, WORD_BYTES)
    return words, texts.span_keys(texts.running_hash(texts.LOWER[block.data]), words.starts, words.ends)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct ``item_id`` (as text) and ``words`` (keys of the window's words); items without words have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in texts.text_blocks(batches):
            words, keys = _words(block)
            keys = keys.view(np.int64)
            counts = np.bincount(words.text, minlength=len(block))
            ends = np.cumsum(counts)
            rows = [
                (item, keys[i : min(i + window, end)].tolist())
                for item, end, n in zip(batch.column("item_id").to_pylist(), ends, counts, strict=True)
                for i in range(end - n, end - min(n, window) + (n > 0))
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))],
                ["item_id", "words"],
            )

    slim = benchmark.select(F.col("item_id").cast("string"), "text")
    return slim.mapInArrow(cut, "item_id string, words array<long>").distinct()


@dataclass
class Phrases:
    """Distinct windows by length, as symbols of ``alphabet``, each with the items that hold it."""

    alphabet: np.ndarray
    by_length: list[tuple[np.ndarray, list[list[str]]]]

    @classmethod
    def of(cls, rows: pd.DataFrame) -> Phrases:
        held: dict[tuple[int, ...], list[str]] = {}
        for item, words in zip(rows["item_id"], rows["words"], strict=True):
            held.setdefault(tuple(words), []).extend([item] if pd.notna(item) else [])
        keys = np.array([w for words in held for w in words], np.int64).view(np.uint64)
        alphabet = np.unique(keys)
        by_length = []
        for n in sorted({len(w) for w in held}):
            chosen = [w for w in held if len(w) == n]
            symbols = np.searchsorted(alphabet, np.array(chosen, np.int64).view(np.uint64)) + 3
            by_length.append((symbols, [held[w] for w in chosen]))
        return cls(alphabet, by_length)


def search_block(block: TextBlock, phrases: Phrases) -> pd.DataFrame:
    """Per text: its number of words and hit words, the items found, and the hit byte ranges."""
    n = len(block)
    words, keys = _words(block)
    counts = np.bincount(words.text, minlength=n)
    covered = np.zeros(len(keys) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(n)]
    if len(keys) and len(phrases.alphabet):
        # 0 ends the sequence, 1 a text, 2 stands for any word that no phrase has.
        symbols = np.ones(len(keys) + n + 1, np.int64)
        symbols[-1] = 0
        place = np.searchsorted(phrases.alphabet, keys)
        known = phrases.alphabet[np.minimum(place, len(phrases.alphabet) - 1)] == keys
        symbols[np.arange(len(keys)) + words.text] = np.where(known, place + 3, 2)
        index = FMIndex(symbols)
        owner = np.repeat(np.arange(n), counts + 1)
        for wanted, held in phrases.by_length:
            low, high = index.search(wanted)
            size = high - low
            phrase = np.repeat(np.arange(len(wanted)), size)
            rows = np.arange(len(phrase)) - np.repeat(np.cumsum(size) - size, size) + low[phrase]
            at = index.locate(rows)
            text = owner[at]
            np.add.at(covered, at - text, 1)
            np.add.at(covered, at - text + wanted.shape[1], -1)
            for pair in np.unique(text * len(wanted) + phrase):
                items[pair // len(wanted)].update(held[pair % len(wanted)])
    hit = np.cumsum(covered[:-1]) > 0
    edge = np.concatenate([[True], words.text[1:] != words.text[:-1]]) if len(hit) else hit
    before, after = np.concatenate([[False], hit[:-1]]) & ~edge, np.append(hit[1:] & ~edge[1:], False) if len(hit) else hit
    first, last = np.flatnonzero(hit & ~before[: len(hit)]), np.flatnonzero(hit & ~after)
    runs = np.searchsorted(words.text[first], np.arange(n + 1))
    base = block.bounds[words.text[first]]
    starts, ends = words.starts[first] - base, words.ends[last] - base
    return pd.DataFrame(
        {
            "n_words": counts,
            "n_hit": texts.per_text(hit, words.text, n),
            "items": [sorted(x) for x in items],
            "starts": [starts[a:b] for a, b in zip(runs[:-1], runs[1:], strict=True)],
            "ends": [ends[a:b] for a, b in zip(runs[:-1], runs[1:], strict=True)],
        }
    )


def _merged(old: dict, new: dict, text: TextBlock, i: int) -> dict:
    """Findings of two passes over one text: united items and byte ranges, hit words counted afresh."""
    own = text.data[text.bounds[i] : text.bounds[i + 1]]
    marks = np.zeros(len(own) + 1, np.int64)
    for found in (old, new):
        np.add.at(marks, np.array(found["starts"], np.int64), 1)
        np.add.at(marks, np.array(found["ends"], np.int64), -1)
    words = texts.spans(TextBlock(own, np.array([0, len(own)])), WORD_BYTES)
    hit = np.cumsum(marks)[words.starts] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(int)))
    return {
        "n_words": old["n_words"],
        "n_hit": int(hit.sum()),
        "items": sorted({*old["items"], *new["items"]}),
        "starts": words.starts[edges[::2]].tolist(),
        "ends": words.ends[edges[1::2] - 1].tolist(),
    }


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, phrases_per_pass: int = PHRASES_PER_PASS
) -> DataFrame:
    """``doc_id`` and a struct ``_found`` per document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are not read. Null and empty texts have no
    words and match nothing; repeated rows are judged one by one. The struct
    holds ``n_words``, ``n_hit``, the sorted ids in ``items``, and the hit
    byte ranges. Items without an id are found too, but not in ``items``.
    """
    return _searched(docs.select("doc_id", "text"), benchmark, window, phrases_per_pass, cut=False)


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, phrases_per_pass: int = PHRASES_PER_PASS
) -> DataFrame:
    """``docs`` with every hit passage cut out of ``text``, from its first word to its last; all columns stay."""
    return _searched(docs, benchmark, window, phrases_per_pass, cut=True)


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, phrases_per_pass: int, cut: bool) -> DataFrame:
    windows = written(benchmark_windows(benchmark, window), "benchmark_windows")
    passes = max(1, -(-windows.count() // phrases_per_pass))
    columns = docs.columns
    for k in range(passes):
        part = windows.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(passes)) == k).toPandas()
        last = k == passes - 1
        names = columns if cut or not last else ["doc_id"]
        docs = _search(written(docs, "searched_documents") if k else docs, Phrases.of(part), names, cut and last)
    return docs


def _without(block: TextBlock, found: list[dict], column: pa.Array) -> pa.Array:
    """The texts of ``column`` without their hit byte ranges."""
    left: list[str | None] = [None] * len(found)
    for i, hits in enumerate(found):
        if len(hits["starts"]):
            raw, edges = block.text(i), [0, *np.column_stack([hits["starts"], hits["ends"]]).ravel().tolist()]
            left[i] = b"".join(raw[a:b] for a, b in zip(edges[::2], [*edges[1::2], len(raw)], strict=True)).decode()
    return pc.coalesce(pa.array(left, column.type), column)


def _search(docs: DataFrame, phrases: Phrases, names: list[str], cut: bool) -> DataFrame:
    """Columns ``names`` of ``docs`` and what was found so far; or, to ``cut``, without it and its passages."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    again = FOUND in docs.columns
    fields = [docs.schema[c] for c in names]
    if not cut:
        fields += T._parse_datatype_string(f"{FOUND} {_FOUND_TYPE}").fields

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct(
            [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))]
            + [(c, pa.list_(pa.int64())) for c in ("starts", "ends")]
        )
        for batch, block in texts.text_blocks(batches):
            found = search_block(block, shared.value).to_dict("records")
            if again:
                old = batch.column(FOUND).to_pylist()
                found = [_merged(a, b, block, i) for i, (a, b) in enumerate(zip(old, found, strict=True))]
            columns = {c: batch.column(c) for c in names}
            if cut:
                columns["text"] = _without(block, found, columns["text"])
            else:
                columns[FOUND] = pa.array(found, kind)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(search, T.StructType(fields))
