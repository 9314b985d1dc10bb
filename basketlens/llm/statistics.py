"""Statistics of whole documents: the inputs of the quality models and rules.

Everything is counted over the full text. A text that is null or empty has
zero in every count and 0.0 in every ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlens.llm import texts
from basketlens.llm.texts import TextBlock

REPEAT_WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = [
    "log_words",
    "symbol_share",
    "upper_share",
    "digit_share",
    "mark_share",
    "bar_share",
    "repeat_share",
    "dup_line_share",
    "same_next_share",
    "distinct_share",
    "word_length",
    "line_words",
]


def _classes() -> np.ndarray:
    """One column per class of bytes: code points, white space, symbols, A-Z, 0-9, sentence marks, bars."""
    out = np.zeros((256, 7))
    code = np.arange(256)
    out[:, 0] = (code & 0xC0) != 0x80
    out[:, 1] = ~texts.NOT_SPACE
    for k, members in ((2, b"#*$%&|<>"), (5, b"!?;:"), (6, b"|")):
        out[list(members), k] = 1
    out[65:91, 3] = 1
    out[48:58, 4] = 1
    return out


_CLASSES = _classes()


def block_statistics(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` (integers) and ``RATIOS`` (doubles) of each text, as matrices."""
    n = len(block)
    lengths = np.diff(block.bounds)
    cells = np.repeat(np.arange(n) * 256, lengths) + block.data
    points, spaces, symbols, upper, digits, marks, bars = (
        np.bincount(cells, minlength=n * 256).reshape(n, 256) @ _CLASSES
    ).T
    running = texts.running_hash(block.data)
    words = texts.spans(block, texts.NOT_SPACE)
    n_words = np.bincount(words.text, minlength=n).astype(np.int64)
    own = texts.mix(np.arange(1, n + 1, dtype=np.uint64))
    keys = texts.span_keys(running, words.starts, words.ends)

    windows, first = texts.runs_of_words(keys, words.text, REPEAT_WINDOW)
    twice, _ = texts.repeated(windows ^ own[words.text[first]])
    cover = np.zeros(len(keys) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + REPEAT_WINDOW, -1)
    repeat = texts.per_text(np.cumsum(cover[:-1]) > 0, words.text, n)

    lines = texts.spans(block, texts.NOT_LINE_END)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    _, again = texts.repeated(texts.span_keys(running, lines.starts, lines.ends) ^ own[lines.text])
    dup_lines = texts.per_text(again & has_word, lines.text, n)
    n_lines = texts.per_text(has_word, lines.text, n)

    _, seen = texts.repeated(keys ^ own[words.text])
    same_next = np.zeros(len(keys), bool)
    same_next[1:] = (keys[1:] == keys[:-1]) & (words.text[1:] == words.text[:-1])
    chars = np.maximum(points - spaces, 1)
    per_word, per_line = np.maximum(n_words, 1), np.maximum(n_lines, 1)
    counts = np.column_stack([n_words, (points - spaces).astype(np.int64), symbols.astype(np.int64), dup_lines, repeat])
    ratios = np.column_stack(
        [
            np.log1p(n_words),
            symbols / chars,
            upper / chars,
            digits / chars,
            marks / chars,
            bars / chars,
            repeat / per_word,
            dup_lines / per_line,
            texts.per_text(same_next, words.text, n) / per_word,
            np.where(n_words > 0, 1 - texts.per_text(seen, words.text, n) / per_word, 0.0),
            (points - spaces) / per_word,
            np.log1p(n_words / per_line),
        ]
    )
    return counts, ratios


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``COUNTS`` as longs and ``stats``, an array in the order of ``RATIOS``.

    Other columns are not read. Repeated ids keep one row each.
    """
    slim = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    id_type = slim.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in texts.text_blocks(batches):
            counts, ratios = block_statistics(block)
            stats = pa.ListArray.from_arrays(
                np.arange(0, ratios.size + 1, len(RATIOS), dtype=np.int32), pa.array(ratios.ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in counts.T), stats], ["doc_id", *COUNTS, "stats"]
            )

    fields = ", ".join(f"{c} long" for c in COUNTS)
    return slim.mapInArrow(measure, f"doc_id {id_type}, {fields}, stats array<double>")
