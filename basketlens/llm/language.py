"""Language of each word and of each document, by a linear-chain conditional random field.

Every word gets a score per language from hashed features: its first and last
letters, the letter n-grams inside it, and the whole word as a lexicon entry.
Learned transitions say how rarely writers switch. Forward-backward over the
words of a text then gives each word's language probabilities in context, also
in text that mixes languages. A document's language is the one with the
largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from basketlens.functions import uniform_hash
from basketlens.llm import texts
from basketlens.llm.texts import TextBlock

UNDETERMINED = "und"
#: Documents that the field is fitted on, chosen by a hash of their id.
TRAINING_DOCS = 250
#: Documents of each language that is rarer among them, chosen the same way, so that every language is learned.
LANGUAGE_DOCS = 60
_FEATURE_BITS = 18
_ROUNDS = 40

#: Bytes of words: ASCII letters and everything outside ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = True
LETTERS[128:] = True


@dataclass
class Features:
    """Hashed features of distinct words: word i has ``index[edges[i]:edges[i + 1]]``; ``word`` maps occurrences."""

    index: np.ndarray
    edges: np.ndarray
    word: np.ndarray


def word_features(data: np.ndarray, words: texts.Spans) -> Features:
    """Affixes of one to four bytes, inner three-grams, and the word itself."""
    lower = texts.LOWER[data]
    running = texts.running_hash(lower)
    _, example, word = np.unique(
        texts.span_keys(running, words.starts, words.ends), return_index=True, return_inverse=True
    )
    starts, ends = words.starts[example], words.ends[example]
    owners, found = [], []

    def add(kind: int, owner: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        owners.append(owner)
        found.append(texts.span_keys(running, a, b) + np.uint64(kind * 0x9E3779B97F4A7C15 % (1 << 64)))

    every = np.arange(len(starts))
    add(0, every, starts, ends)
    for size in (1, 2, 3, 4):
        fits = np.flatnonzero(ends - starts >= size)
        add(1, fits, starts[fits], starts[fits] + size)
        add(2, fits, ends[fits] - size, ends[fits])
        if size == 3:
            grams = np.maximum(ends - starts - size + 1, 0)
            owner = np.repeat(every, grams)
            begin = np.arange(len(owner)) - np.repeat(np.cumsum(grams) - grams, grams) + starts[owner]
            add(3, owner, begin, begin + size)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    index = (texts.mix(np.concatenate(found))[order] >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)
    return Features(index, np.searchsorted(owner[order], np.arange(len(starts) + 1)), word)


@dataclass
class LanguageField:
    """``weights``: features x languages; ``moves``: log score of each language after each; ``start``: of the first word."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    start: np.ndarray

    def word_scores(self, features: Features) -> np.ndarray:
        """Score of each distinct word for each language, without context."""
        sizes = np.maximum(np.diff(features.edges), 1)
        sums = [np.add.reduceat(weights[features.index], features.edges[:-1]) for weights in self.weights.T]
        return np.column_stack(sums) / np.sqrt(sizes)[:, None]

    def marginals(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each language for each word in context; ``first`` marks the first word of each text."""
        return _forward_backward(np.exp(scores - scores.max(1, keepdims=True)), first, np.exp(self.moves), np.exp(self.start))[0]


def _chain(step, n_rows: int, width: int, size: int) -> np.ndarray:
    """Messages of one direction over a chain laid out as rows of ``width`` words.

    ``step(message, column)`` moves the messages of all rows to the next
    column. A first sweep carries one message for each possible entry state, which
    tells what each row does to any message; the entries then follow row by
    row, and a second sweep fills in the messages themselves.
    """
    carry = np.broadcast_to(np.eye(size), (n_rows, size, size)).copy()
    for column in range(width):
        carry = step(carry, column)
    entry = np.empty((n_rows, 1, size))
    message = np.full(size, 1 / size)
    for row in range(n_rows):
        entry[row, 0] = message
        message = message @ carry[row]
        message = message / message.sum()
    out = np.empty((n_rows, width, size))
    for column in range(width):
        entry = step(entry, column)
        out[:, column] = entry[:, 0]
    return out


def _forward_backward(
    emit: np.ndarray, first: np.ndarray, moves: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each word's language, and expected number of moves between languages inside texts."""
    n, size = emit.shape
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    padding = rows * width - n
    emit = np.concatenate([emit, np.ones((padding, size))])
    first = np.concatenate([first, np.ones(padding, bool)])
    last = np.append(first[1:], True)

    def forward(message: np.ndarray, column: int) -> np.ndarray:
        begins = first.reshape(rows, width)[:, column, None, None]
        total = message.sum(-1, keepdims=True)
        message = np.where(begins, total * start, message @ moves) * emit.reshape(rows, width, size)[:, column, None]
        return message / message.sum((1, 2), keepdims=True)

    def backward(message: np.ndarray, column: int) -> np.ndarray:
        """From the word after to this one: ``message`` already holds the later word's emission."""
        at = width - 1 - column
        stops = last.reshape(rows, width)[::-1, at, None, None]
        total = message.sum(-1, keepdims=True)
        message = np.where(stops, total, message @ moves.T) * emit.reshape(rows, width, size)[::-1, at, None]
        return message / message.sum((1, 2), keepdims=True)

    alpha = _chain(forward, rows, width, size).reshape(-1, size)
    beta = _chain(backward, rows, width, size)[::-1, ::-1].reshape(-1, size)  # with the word's own emission
    # A long word can rule a language out so firmly that its emission is zero.
    both = np.divide(alpha * beta, emit, out=np.zeros_like(emit), where=emit > 0)
    both /= both.sum(1, keepdims=True)
    inner = np.flatnonzero(~first)
    before, after = alpha[inner - 1], beta[inner]
    total = ((before @ moves) * after).sum(1, keepdims=True)
    return both[:n], moves * ((before / total).T @ after)


def fit_language_field(words: list[bytes], labels: np.ndarray, first: np.ndarray, languages: list[str]) -> LanguageField:
    """Maximum-likelihood weights and transitions by adaptive gradient steps over labelled word sequences."""
    size = len(languages)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    spans = texts.Spans(np.concatenate([[0], ends[:-1] + 1]), ends, np.zeros(len(words), np.int64))
    features = word_features(data, spans)
    sizes = np.diff(features.edges)
    field = LanguageField(languages, np.zeros((1 << _FEATURE_BITS, size)), np.zeros((size, size)), np.zeros(size))
    truth = np.eye(size)[labels]
    inner = np.flatnonzero(~first)
    moved = np.zeros((size, size))
    np.add.at(moved, (labels[inner - 1], labels[inner]), 1)
    squares, move_squares = np.full_like(field.weights, 1e-6), np.full_like(moved, 1e-6)
    for _ in range(_ROUNDS):
        scores = field.word_scores(features)[features.word]
        emit = np.exp(scores - scores.max(1, keepdims=True))
        guess, moves = _forward_backward(emit, first, np.exp(field.moves), np.exp(field.start))
        per_word = np.column_stack(
            [np.bincount(features.word, (truth - guess)[:, k], len(sizes)) for k in range(size)]
        ) / np.sqrt(np.maximum(sizes, 1))[:, None]
        slope = np.column_stack(
            [np.bincount(features.index, np.repeat(per_word[:, k], sizes), len(field.weights)) for k in range(size)]
        )
        slope -= 0.1 * field.weights
        squares += slope**2
        field.weights += 0.3 * slope / np.sqrt(squares)
        step = moved - moves - field.moves
        move_squares += step**2
        field.moves += 0.3 * step / np.sqrt(move_squares)
    return field


def _training_rows(docs: DataFrame, max_docs: int, per_language: int) -> list[Row]:
    """``lang`` and ``text`` of a sample by hash: about ``max_docs`` documents, and ``per_language`` of each rarer language.

    The shares follow from a count per language, so every task sends its part of the sample and no more.
    """
    labelled = docs.where("lang is not null").select("lang", "text", "doc_id")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))  # one row per language
    total = counts.agg(F.sum("n")).first()[0] or 1
    share = F.greatest(F.lit(max_docs / total), F.lit(per_language) / F.col("n"))
    place = uniform_hash(5, "doc_id")
    rows = labelled.join(F.broadcast(counts), "lang").where(place < share).select("lang", "text", place.alias("order"))
    return sorted(rows.collect(), key=lambda r: (r["order"], r["lang"], r["text"] or ""))


def train_language_field(
    docs: DataFrame, max_docs: int = TRAINING_DOCS, per_language: int = LANGUAGE_DOCS
) -> LanguageField | None:
    """The field from a sample of the rows of ``docs`` with a ``lang``, or None if there are none.

    The sample has about ``max_docs`` rows, more if a language would have
    fewer than ``per_language`` among them. Texts are used as a whole. Eight
    documents at a time follow each other in one sequence, which is how the
    field sees switches between languages.
    """
    rows = _training_rows(docs, max_docs, per_language)
    languages = sorted({r["lang"] for r in rows})
    words, labels, first = [], [], []
    for number, r in enumerate(rows):
        data = np.frombuffer((r["text"] or "").encode(), np.uint8)
        found = texts.spans(TextBlock(data, np.array([0, len(data)])), LETTERS)
        own = [data[a:b].tobytes() for a, b in zip(found.starts, found.ends, strict=True)]
        words += own
        labels += [languages.index(r["lang"])] * len(own)
        first += [number % 8 == 0 and i == 0 for i in range(len(own))]
    if not words:
        return None
    first[0] = True
    return fit_language_field(words, np.array(labels), np.array(first), languages)


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode(errors="ignore"))


def identify_languages(docs: DataFrame, field: LanguageField | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share of the words), with ``shares`` of all languages.

    Every word of every text counts. A null text or one without a letter is
    ``und`` with score 0.0, as is everything if nothing could be learned.
    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.
    """
    slim = docs.select("doc_id", "text")
    shared = slim.sparkSession.sparkContext.broadcast(field)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch, block in texts.text_blocks(batches):
            n = len(block)
            words = texts.spans(block, LETTERS)
            best, score, shares = np.array([UNDETERMINED] * n, object), np.zeros(n), [None] * n
            if field is not None and len(words.starts):
                features = word_features(block.data, words)
                first = np.concatenate([[True], words.text[1:] != words.text[:-1]])
                sure = field.marginals(field.word_scores(features)[features.word], first)
                heads = np.flatnonzero(first)
                mean = np.add.reduceat(sure, heads, axis=0) / np.diff(np.append(heads, len(first)))[:, None]
                ascii_letter = LETTERS & (np.arange(256) < 128)
                plain = np.add.reduceat(ascii_letter[block.data[words.starts]].astype(int), heads) > 0
                for i, row, certain in zip(words.text[heads].tolist(), mean, plain, strict=True):
                    if certain or _has_letter(block.text(i)):
                        best[i], score[i] = field.languages[int(row.argmax())], min(float(row.max()), 1.0)
                        shares[i] = list(zip(field.languages, row.tolist(), strict=True))
            kind = pa.map_(pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score), pa.array(shares, kind)],
                ["doc_id", "lang_pred", "score", "shares"],
            )

    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double, shares map<string, double>")
