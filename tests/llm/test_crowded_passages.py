"""Only anchors with many different surroundings are cut into single windows."""

from __future__ import annotations

from basketlens.llm import repeats


def test_copies_of_one_surrounding_are_no_crowd(spark):
    # Surroundings made up for the test: ten copies of one at anchor 1, five different ones at anchor 2.
    same = [(i, i, 0, 0, 1, b"a" * 60) for i in range(10)]
    other = [(i, i, 0, 0, 2, bytes([65 + i]) * 60) for i in range(5)]
    schema = "doc_id long, _name long, start long, lead int, anchor long, context binary"
    cut = repeats._spread(spark.createDataFrame(same + other, schema), 50, 4).collect()
    assert sum(len(r["context"]) == 60 for r in cut) == 10
    assert sum(len(r["context"]) == 50 for r in cut) == 5 * 11
