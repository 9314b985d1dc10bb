"""Corpus operators against brute force, exact round trips and held-out rows, on small invented documents."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest
import xxhash

from basketlens.llm import repeats, simhash, texts, token_files
from basketlens.llm.decontamination import FOUND, find_leaks, remove_leaks
from basketlens.llm.fm_index import FMIndex, suffix_order
from basketlens.llm.html_tree import read_page
from basketlens.llm.language import identify_languages, train_language_field
from basketlens.llm.page_text import extract_page_text, fit_page_model
from basketlens.llm.piece_sampling import Vocabulary, WordLattices, sample_block, sample_pieces
from basketlens.llm.quality_classifier import classify_quality
from basketlens.llm.quality_rules import judge_documents
from basketlens.llm.sharding import shard_by_bytes
from basketlens.llm.texts import TextBlock

SCHEMA = "doc_id long, text string, lang string, score double, n_words long"


def _sentence(rng: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: two alphabets as languages, junk, copies, a shared passage, nulls and odd characters."""
    rng = random.Random(5)
    out = []
    for i in range(60):
        lang, letters = ("aa", "abcdeimn") if i % 2 else ("bb", "oprstuvé")
        out.append((i, _sentence(rng, letters, rng.randint(12, 90)), lang))
    passage = _sentence(rng, "abcdeimn", 30)
    for i in range(60, 66):
        out.append((i, f"{_sentence(rng, 'abcdeimn', 12)} {passage}\n{_sentence(rng, 'abcdeimn', 5)}", "aa"))
    out += [(66, out[3][1], "aa"), (67, out[3][1], None), (68, None, "aa"), (69, "", None), (70, "  \n ", "bb")]
    out += [(71, "12 34", "bb"), (72, "日本 ▁ x  y z", None), (73, "ha " * 4000, "aa"), (74, "x", "aa")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns whose names the operators use for their own results.
    return spark.createDataFrame([(*r, 0.5, 3) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize(("crowd", "together"), [(repeats.CROWD, repeats.TOGETHER), (3, 7)])
def test_repeated_passages_match_brute_force(docs, rows, monkeypatch, crowd, together):
    """With small limits, common passages are cut into windows, and a task transforms a few surroundings at a time."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "TOGETHER", together)
    first: dict[bytes, int] = {}
    texts = {i: (t or "").encode() for i, t, _ in rows}
    for i, t in sorted(texts.items()):
        for q in range(len(t) - 49):
            first.setdefault(t[q : q + 50], i)
    got = {r["doc_id"]: r["n_removed"] for r in repeats.measure_repeats(docs).collect()}
    for i, t in texts.items():
        gone = {b for q in range(len(t) - 49) if first[t[q : q + 50]] < i for b in range(q, q + 50)}
        assert got[i] == len(gone), i
    left = repeats.remove_repeats(docs)
    assert left.columns == docs.columns and left.count() == len(rows)
    assert left.where("doc_id = 68").first()["text"] is None


def test_texts_that_share_an_id_are_cut_one_by_one(spark):
    rng = random.Random(8)
    copied, passage, own, other = (_sentence(rng, "abcdeimn", 30) for _ in range(4))
    table = [(1, copied), (2, passage), (3, copied), (3, own), (3, f"{other}|{passage}")]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    left = sorted((r["doc_id"], r["text"]) for r in repeats.remove_repeats(docs).collect())
    assert left == sorted([(1, copied), (2, passage), (3, ""), (3, own), (3, f"{other}|")])


def test_near_duplicates_match_brute_force(docs, rows):
    prints = {}
    for i, text, _ in rows:
        words = (text or "").lower().split(" ") if i != 72 else None
        if words is None:
            continue
        words = [w for part in words for w in part.split("\n") if w]
        shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert len(got) == len(rows)
    assert all(int(got[i]["fingerprint"], 16) == p for i, p in prints.items())
    assert got[66]["component_id"] == got[67]["component_id"] == 3
    assert got[68]["component_id"] == got[69]["component_id"] == got[70]["component_id"] == 68


def test_split_shards_find_the_same_links(spark):
    rng = np.random.default_rng(2)
    centers = rng.integers(0, 2**63, 6, dtype=np.uint64)
    points = {int(c) ^ (1 << int(b)) for c in centers for b in rng.integers(0, 48, 40)} | {int(c) for c in centers}
    rows = [(p if p < 2**63 else p - 2**64, n) for n, p in enumerate(sorted(points))]
    df = spark.createDataFrame(rows, "fingerprint long, node long")
    want = simhash.cluster_points(np.array(sorted(points), np.uint64), 3)
    for size in (20_000, 10):
        groups = simhash.connected_components(simhash.find_links(df, 3, group_points=size))
        got = {r["node"]: r["component"] for r in groups.collect()}
        assert [got.get(n, n) for n in range(len(rows))] == want.tolist()


def test_suffix_order_and_index_find_every_phrase():
    rng = np.random.default_rng(4)
    symbols = np.append(rng.integers(1, 5, 400), 0)
    assert suffix_order(symbols).tolist() == sorted(range(401), key=lambda i: symbols[i:].tolist())
    index = FMIndex(symbols)
    phrases = rng.integers(1, 6, (50, 3))
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases, low, high, strict=True):
        places = [i for i in range(399) if (symbols[i : i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == places


def test_leaks_are_found_and_cut_in_any_number_of_passes(spark, docs, rows):
    long_item, short_item = " ".join(rows[5][1].split()[2:14]).upper(), rows[8][1].split()[0]
    items = [(1, long_item), (2, short_item), (3, None), (4, "nothing of the kind is written anywhere here at all ok")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once = {r["doc_id"]: r[FOUND] for r in find_leaks(docs, benchmark).collect()}
    assert once[5]["n_hit"] >= 12 and "1" in once[5]["items"] and "2" in once[8]["items"]
    assert once[68]["n_words"] == 0 and once[68]["items"] == []
    again = {r["doc_id"]: r[FOUND] for r in find_leaks(docs, benchmark, phrases_per_pass=2).collect()}
    assert once == again
    clean = remove_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert all(r[FOUND]["n_hit"] == 0 for r in find_leaks(clean, benchmark).where("doc_id in (5, 8)").collect())


def test_benchmark_items_without_an_id_are_found_and_cut(spark):
    docs = spark.createDataFrame([(1, "Before. One two three four! After."), (2, "five six")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two three four"), ("q", "five six")], "item_id string, text string")
    found = {r["doc_id"]: r[FOUND] for r in find_leaks(docs, items).collect()}
    assert [(found[i]["n_hit"], found[i]["items"]) for i in (1, 2)] == [(4, []), (2, ["q"])]
    assert {r["text"] for r in remove_leaks(docs, items).collect()} == {"Before. ! After.", ""}


def test_token_files_give_every_id_back(spark, docs, rows, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, path, f"{scratch}/tokens")
    got = {r["doc_id"]: r for r in token_files.token_digests(spark, f"{scratch}/tokens").collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids)), i
        assert got[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_token_ids(spark, f"{scratch}/tokens", 72)[-1] == 0


@pytest.mark.parametrize("bits", [1, 8, 13, 16, 17])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 999).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-999 * bits // 8)
    assert (token_files.unpack(packed, bits, 0, 999) == ids).all()
    assert (token_files.unpack(packed, bits, 101, 340) == ids[101:340]).all()


def test_sampled_pieces_differ_and_restore_the_text(docs, rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = sample_pieces(docs, model, k=3).collect()
    assert all(r["restored"] for r in found) and {r["doc_id"] for r in found} == {r[0] for r in rows}
    own = [tuple(r["piece_ids"]) for r in found if r["doc_id"] == 5]
    assert len(own) == len(set(own)) == 3
    again = sample_pieces(docs.repartition(1), model, k=3).where("doc_id = 5").collect()
    assert {tuple(r["piece_ids"]) for r in again} == set(own)


def test_shards_are_contiguous_gapless_and_balanced(docs, rows):
    got = sorted(shard_by_bytes(docs, 4).collect(), key=lambda r: r["doc_id"])
    assert [r["size"] for r in got] == [len((t or "").encode()) + 8 for _, t, _ in rows]
    assert [r["shard"] for r in got] == sorted(r["shard"] for r in got)
    for shard in range(4):
        own = [r["slot"] for r in got if r["shard"] == shard]
        assert own == list(range(len(own)))


def test_languages_are_told_apart(docs):
    found = identify_languages(docs, train_language_field(docs.where("doc_id < 40")))
    got = {r["doc_id"]: r["lang_pred"] for r in found.collect()}
    assert all(got[i] == ("aa" if i % 2 else "bb") for i in range(40, 60))
    assert [got[i] for i in (68, 69, 70, 71)] == ["und"] * 4


def test_rare_languages_are_learned(spark):
    """Made-up texts: three documents in 400 are in a language that the first documents by hash do not hold."""
    rng = random.Random(4)
    letters = {"aa": "abcdeimn", "bb": "oprstuv", "cc": "fghjklq"}
    langs = ["cc" if i in (7, 107, 207, 307) else "ab"[i % 2] * 2 for i in range(400)]
    docs = spark.createDataFrame([(i, _sentence(rng, letters[x], 30), x) for i, x in enumerate(langs)], "doc_id long, text string, lang string")
    field = train_language_field(docs.where("doc_id != 307"), max_docs=20)
    assert field.languages == ["aa", "bb", "cc"]
    assert identify_languages(docs.where("doc_id = 307"), field).first()["lang_pred"] == "cc"


def test_unspaced_text_is_judged_by_all_of_its_letters(spark):
    """Made-up texts of one word each: the languages share its first and last letters and differ only in between."""
    rng = random.Random(9)

    def text(i: int, n: int) -> str:
        return "日本語文" * 5 + "".join(rng.choices("あいうえおかき" if i % 2 else "さしすせそたち", k=n)) + "日本語文"

    table = [(i, text(i, 100), "aa" if i % 2 else "bb") for i in range(60)]
    table += [(i, text(i, 400_000), None) for i in (60, 61)]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in identify_languages(docs, train_language_field(docs.where("doc_id < 40"))).collect()}
    for i in range(40, 62):
        assert got[i]["lang_pred"] == ("aa" if i % 2 else "bb") and 0.5 < got[i]["score"] <= 1, i


def test_quality_models_learn_from_labels(spark):
    rng = random.Random(3)
    good = [(i, _sentence(rng, "abcdeimn", 40), 1) for i in range(80)]
    junk = [(i, " | ".join(_sentence(rng, "abcdeimn", 40).upper().split()) + "!!", 0) for i in range(80, 120)]
    table = spark.createDataFrame([*good, *junk, (120, None, None)], "doc_id long, text string, quality int")
    labels = table.where("doc_id % 2 = 0").select("doc_id", "quality")
    scores = {r["doc_id"]: r["predicted"] for r in classify_quality(table, labels).collect()}
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(table, labels).collect()}
    assert len(scores) == len(kept) == 121 and not kept[120]
    for i in range(1, 120, 2):
        assert scores[i] == int(i < 80) and kept[i] == (i < 80), i


def test_articles_are_taken_out_of_pages(spark):
    page = (
        '<div class="cookie-notice">We use cookies.</div><nav><a href="/">Home</a></nav><div class="post-content"><h1>A title</h1>'
        "<p>First&nbsp;line &amp; more,\n and on.<p>Second paragraph, longer.</div><section class='comments'><p>Nice!</p></section>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_page_text(pages, fit_page_model()).collect()}
    assert got == {1: "A title\n\nFirst line & more, and on.\n\nSecond paragraph, longer.", 2: "", 3: ""}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<html><head><meta charset=utf-8><title>T</title>\n<p>Shown", "Shown"),
        ("<head><link rel=icon>\nShown <b>too</b>", "Shown too"),
        ("<head><title>T</title></head><body>Shown", "Shown"),
        ("<p>If <math><mi>a</mi><mo>=</mo><mn>1</mn><annotation>a=1</annotation></math> holds", "If a=1 holds"),
        ("<p>See <object data=x.pdf>the paper</object>", "See the paper"),
    ],
)
def test_pages_keep_what_browsers_show(page, text):
    assert "".join(run for _, _, run in read_page(page).runs).strip() == text


def test_articles_keep_parts_with_telling_names_and_lose_bare_menus(spark):
    """Made-up pages whose article parts are named like what surrounds articles, and a menu without a name."""
    prose = " ".join(["The council met on Monday, and it decided to build a new bridge."] * 5)
    menu = "<div><div><a href=1>Home</a></div><div><a href=2>News</a></div><div><a href=3>Sport</a></div></div>"
    pages = [
        (f'<main><div class="top-story"><p>{prose}</p></div></main>', 1),
        (f'<article><p>{prose}</p><div class="more-text"><p>{prose}</p></div></article>', 2),
        (f'<article><p>{prose}</p><section id="search-history"><p>{prose}</p></section></article>', 2),
        (f'<article><p>{prose}</p><section id="Social_structure"><p>{prose}</p></section></article>', 2),
        (f"{menu}<main><p>{prose}</p></main>", 1),
        (f"<main><p title=Bob's>{prose}</p><p>{prose}</p></main>", 2),
    ]
    table = spark.createDataFrame([(i, "u", page) for i, (page, _) in enumerate(pages)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_page_text(table, fit_page_model()).collect()}
    assert got == {i: "\n\n".join([prose] * n) for i, (_, n) in enumerate(pages)}


@pytest.mark.parametrize("piece", ["<a x='", '<a href="x ', '<div title="a>', "<!", "</i>"])
def test_broken_pages_are_read_in_one_pass(piece):
    begin = time.process_time()
    read_page(piece * (1_000_000 // len(piece)))
    assert time.process_time() - begin < 5


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        repeats.measure_repeats(none),
        simhash.near_duplicate_groups(none),
        find_leaks(none, benchmark),
        shard_by_bytes(none, 4),
        judge_documents(none, labels),
        classify_quality(none, labels),
        identify_languages(none, train_language_field(none)),
    ):
        assert result.count() == 0


def test_every_segmentation_is_drawn_however_improbable():
    """One-letter words have two segmentations, the second with less than a ten-millionth of the probability."""
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    block = TextBlock(np.frombuffer(b"A.Aa", np.uint8), np.array([0, 2, 3, 4]))
    for k, most in ((2, 2), (9, 9)):
        found = sample_block(block, texts.mix(np.arange(1, 4, dtype=np.uint64)), WordLattices(vocabulary), k)
        drawn = [{tuple(ids.tolist()) for t, ids in zip(found.text, found.ids, strict=True) if t == i} for i in range(3)]
        assert [found.text.count(i) for i in range(3)] == [len(x) for x in drawn]
        assert all(2 <= len(x) <= most for x in drawn)
        assert all(vocabulary.decode(np.array(x)) == t for t, own in zip(("A.", "A", "a"), drawn, strict=True) for x in own)


def test_second_draws_follow_the_probabilities_without_the_first():
    """A common word has one segmentation with nearly all of the probability; the others still come in proportion."""
    n = 20_000
    words = TextBlock(np.frombuffer(b"the" * n, np.uint8), np.arange(n + 1) * 3)
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = sample_block(words, texts.mix(np.arange(1, n + 1, dtype=np.uint64)), WordLattices(vocabulary), 2)
    drawn: dict[int, list[tuple[int, ...]]] = {}
    chance = {}
    for text, ids, log_prob in zip(found.text, found.ids, found.log_prob, strict=True):
        drawn.setdefault(text, []).append(tuple(ids.tolist()))
        chance[tuple(ids.tolist())] = float(np.exp(log_prob))
    assert all(len(set(pair)) == 2 for pair in drawn.values())
    usual = max(chance, key=chance.get)
    after_usual = [pair[1] for pair in drawn.values() if pair[0] == usual]
    for ids, p in chance.items():
        if ids != usual:
            assert after_usual.count(ids) / len(after_usual) == pytest.approx(p / (1 - chance[usual]), abs=0.01)
