"""The tables that the corpus jobs report, against brute force, and what their models may learn from."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from basketlens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS_AND_DIGITS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _sentence(rng: random.Random, n: int, letters: str = "abcdeimn") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents, benchmark items and labels; passages of the items stand in some documents."""
    rng = random.Random(12)
    items = [("b-2", _sentence(rng, 14)), ("b-10", _sentence(rng, 30)), ("b-3", "Zwölf Monkeys"), ("b-4", None), ("b-5", "?!")]
    docs = []
    for i in range(160):
        good = i % 3 > 0
        text = _sentence(rng, rng.randint(8, 60), "abcdeimn" if i % 2 else "oprstuvé")
        docs.append((i, text if good else " | ".join(text.upper().split()) + " #1", "aa" if i % 2 else "bb", int(good)))
    long_item = items[1][1].split()
    extra = [
        f"{_sentence(rng, 9)} {items[0][1].upper()}, {_sentence(rng, 4)}",
        f"{' '.join(long_item[:12])} stop {' '.join(long_item[11:20])} zwölf-monkeys {items[0][1]}",
        " ".join(long_item[3:17]) + "\n" + " ".join(long_item[7:]),
        "a b c d e a b c d e\n \nline of text\nline of text\nline of text ",
        "ha " * 3000,
        None, "", " \n\t", docs[7][1], docs[7][1],
    ]
    docs += [(160 + i, text, None, None) for i, text in enumerate(extra)]
    return docs, items


def _write(spark, folder: str, docs, items) -> str:
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, quality int").repartition(3)
    table.select("doc_id", "text", "lang").write.parquet(f"{folder}/documents.parquet")
    table.where("quality is not null").select("doc_id", "quality").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_leak_table_matches_brute_force(spark, scratch, corpus):
    docs, items = corpus
    windows = []
    for item, text in items:
        words = LETTERS_AND_DIGITS.findall(_ascii_lower(text or ""))
        size = min(10, len(words))
        windows += [(item, words[i : i + size]) for i in range(len(words) - size + 1) if size]
    want = {}
    for doc_id, text, *_ in docs:
        words = LETTERS_AND_DIGITS.findall(_ascii_lower(text or ""))
        hit, found = set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[doc_id] = (doc_id, len(words), len(hit), len(found), digest, len(hit) > 0)
    assert sum(w[5] for w in want.values()) == 3 and want[161][3] == 3
    got = queries.benchmark_leaks(spark, _write(spark, scratch, docs, items)).collect()
    assert len(got) == len(docs) and {r["doc_id"]: tuple(r) for r in got} == want


def test_shard_table_is_gapless_and_balanced(spark, scratch, corpus):
    docs, items = corpus
    rows = queries.document_shards(spark, _write(spark, scratch, docs, items)).collect()
    data = {doc_id: (text or "").encode() for doc_id, text, *_ in docs}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len(text) + 8, zlib.crc32(text)) for i, text in data.items()
    }
    assert {(r["law"], r["grown_shard"]) for r in rows} == {("bytes", None)} and len(rows) == len(docs)
    for shard in {r["shard"] for r in rows}:
        own = [r for r in rows if r["shard"] == shard]
        assert 0 <= shard < queries.SHARDS and sorted(r["slot"] for r in own) == list(range(len(own)))
        largest = max(r["size"] for r in own)
        assert sum(r["size"] for r in own) <= sum(r["size"] for r in rows) / queries.SHARDS + largest


def test_verdict_table_counts_match_brute_force(spark, scratch, corpus):
    docs, items = corpus
    rows = {r["doc_id"]: r for r in queries.quality_verdicts(spark, _write(spark, scratch, docs, items)).collect()}
    assert len(rows) == len(docs)
    for doc_id, text, *_ in docs:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        r = rows[doc_id]
        got = [r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed], doc_id
        assert not (failed and r["kept"])


def test_models_never_learn_from_rows_held_out(spark, tmp_path, corpus):
    """Wrong labels and languages on the rows held out change no score."""
    docs, items = corpus

    def part(doc_id: int, parts: int) -> int:
        return zlib.crc32(str(doc_id).encode()) % parts

    wrong = [
        (i, text, "cc" if part(i, 3) == 1 else lang, 1 - quality if quality is not None and part(i, 4) == 2 else quality)
        for i, text, lang, quality in docs
    ]
    assert wrong != docs
    for job, parts, held in ((queries.quality_scores, 4, 2), (queries.document_languages, 3, 1)):
        given, changed = (
            {r["doc_id"]: r.asDict() for r in job(spark, _write(spark, str(tmp_path / f"{job.__name__}{k}"), rows, items)).collect()}
            for k, rows in enumerate((docs, wrong))
        )
        assert len(given) == len(docs)
        for i, r in given.items():
            assert r["held_out"] == (part(i, parts) == held) and 0 <= r["score"] <= 1
            assert r["score"] == pytest.approx(changed[i]["score"], abs=1e-9)
