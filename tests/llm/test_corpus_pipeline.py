"""Steps of the corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

import random

import corpus_pipeline


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeimn", k=rng.randint(2, 8))) for _ in range(n))


def test_rows_without_an_id_are_filtered_like_others(spark, scratch):
    """Made-up texts: good ones, and junk that the labels tell apart."""
    rng = random.Random(3)
    good = [_sentence(rng, 40) for _ in range(100)]
    junk = [" | ".join(_sentence(rng, 40).upper().split()) + "!!" for _ in range(60)]
    rows = [(i if i % 10 else None, text, int(i < 100)) for i, text in enumerate(good + junk)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    table.where("doc_id is not null").select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    docs = table.select("doc_id", "text")
    kept = corpus_pipeline.keep_good_documents(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert {r["text"] for r in kept.where("doc_id is null").collect()} == {good[i] for i in range(0, 100, 10)}


def test_copies_and_passages_without_an_id_go(spark, scratch):
    rng = random.Random(6)
    first, second, own = (_sentence(rng, 60) for _ in range(3))
    docs = spark.createDataFrame([(5, first), (None, first), (None, second), (None, second), (7, own)], "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, second), (5, first), (7, own)]
    more = spark.createDataFrame([(5, first), (None, f"{own}|{first}")], "doc_id long, text string")
    cut = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, more, scratch).collect()}
    assert cut == {5: first, None: f"{own}|"}


def test_different_texts_under_one_id_stay(spark, scratch):
    rng = random.Random(7)
    one, two = _sentence(rng, 60), _sentence(rng, 60)
    docs = spark.createDataFrame([(1, one), (1, two), (1, two)], "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch).collect()
    assert sorted(r["text"] for r in left) == sorted([one, two])
