"""Common lines, periodic runs and infilling against brute force, on small invented documents with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from basketlens.llm.common_lines import drop_common_lines, find_common_lines
from basketlens.llm.infilling import MIDDLE, PREFIX, SUFFIX, rearrange_for_infilling, with_restored_text
from basketlens.llm.periodic_runs import find_runs, summarize_runs, word_runs

# Extra columns whose names the operators use for their own results.
SCHEMA = "doc_id long, text string, lines string, n long, doc string, runs long"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared lines in several spellings, repeated words, nulls, repeated ids and a very long text."""
    rng = random.Random(11)
    shared = ["Home | About", "  home | about\t", "ÉTÉ", "été", "", "   "]
    out: list[tuple[int | None, str | None]] = []
    for i in range(60):
        lines = [" ".join(rng.choices(["a", "b", "日本", "dé", "x<P"], k=rng.randint(0, 30))) for _ in range(3)]
        out.append((i, "\n".join([*lines, *rng.sample(shared, 3)])))
    out += [(60, None), (61, ""), (62, "\n\n"), (63, out[3][1]), (3, out[3][1]), (3, "other"), (None, "no id"), (None, None)]
    out += [(64, f"with a mark {SUFFIX} inside"), (65, "ha " * 50_000 + "\n" * 2_000), (66, "Home | About\nHome | About")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y", 2) for r in rows], SCHEMA).repartition(3)


def _key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize("broadcast", ["10485760", "-1"])
def test_common_lines_match_brute_force(spark, docs, rows, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        got = Counter((r["doc"]["doc_id"], r["doc"]["text"], r["n_lines"], r["n_dropped"], r["kept"]) for r in find_common_lines(docs).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    counts = Counter(k for _, text in rows for k in {_key(x) for x in (text or "").split("\n")} if k)
    want = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if counts[_key(x)] < 10]
        want[i, text, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert counts["home | about"] >= 10 and got == want


def test_dropping_common_lines_keeps_the_other_columns(docs, rows):
    left = drop_common_lines(docs)
    assert left.schema == docs.schema and left.count() == len(rows)
    assert left.where("doc_id = 60").first()["text"] is None
    assert left.where("doc_id = 66").first()["text"] == ""


def _runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    # Of the periods that a stretch has, the first found is the smallest.
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_of_random_words_match_brute_force():
    rng = random.Random(1)
    for trial in range(1500):
        words = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(0, 40))
        if trial % 3 == 0:
            words = (words[: rng.randint(1, 7)] * 40)[:40]
            words[20:21] = "z" if trial % 2 else words[20:21]
        for least in (2, 5, 12):
            assert word_runs([w.encode() for w in words], least) == _runs(words, least), words


def test_documents_are_collapsed_to_first_periods(docs, rows):
    found = find_runs(docs)
    got = Counter((r["doc_id"], tuple(tuple(x) for x in r["runs"]), r["collapsed"]) for r in found.collect())
    want = Counter()
    for i, text in rows:
        words = (text or "").split()
        runs = [(0, 50_000, 1)] if i == 65 else _runs(words, 12)
        gone = {k for start, n, period in runs for k in range(start + period, start + n)}
        want[i, tuple(runs), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert got == want
    longest = summarize_runs(found).where("doc_id = 65").first()
    assert (longest["n_runs"], longest["start"], longest["length"], longest["period"]) == (1, 0, 50_000, 1)
    assert longest["exponent_milli"] == 50_000_000
    assert summarize_runs(found).where("doc_id = 60").first()["period"] is None


@pytest.mark.parametrize("unit", ["character", "word"])
def test_rearranged_texts_are_restored(docs, rows, unit):
    found = with_restored_text(rearrange_for_infilling(docs, unit=unit)).collect()
    assert Counter((r["doc_id"], r["restored"]) for r in found) == Counter((i, text or "") for i, text in rows)
    for r in found:
        text = r["restored"]
        assert r["n"] == (len(text) if unit == "character" else len(text.split()) or int(text != ""))
        if r["form"] == "plain":
            assert r["output"] == text and r["prefix_chars"] is None and r["middle_chars"] is None
            continue
        a = r["prefix_chars"]
        b = a + r["middle_chars"]
        prefix, suffix = PREFIX + text[:a], SUFFIX + text[b:]
        assert r["output"] == (suffix + prefix if r["form"] == "spm" else prefix + suffix) + MIDDLE + text[a:b]
        if unit == "word":
            assert all(cut in (0, len(text)) or (text[cut - 1].isspace() and not text[cut].isspace()) for cut in (a, b))
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert all(r["form"] == "plain" for r in found if r["doc_id"] in (60, 61, 64))


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    assert drop_common_lines(none).count() == find_runs(none).count() == rearrange_for_infilling(none).count() == 0
