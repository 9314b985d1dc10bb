"""Quality rules for documents: two fixed rules, then boosted trees over document statistics.

The trees learn from labelled documents which mixtures of symbols, capitals,
repetition and layout mark junk. More symbols, repetition or repeated lines
can only lower a document's score, whatever the training rows say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import uniform_hash
from basketlens.llm.boosting import Trees, fit_trees
from basketlens.llm.statistics import COUNTS, RATIOS, document_statistics
from basketlens.llm.tables import written

#: Labelled rows that the trees are fitted on, chosen by a hash of their id.
TRAINING_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
KEEP_FROM = 0.5
#: Statistics of which more never means a better document.
FALLING = {"symbol_share", "bar_share", "mark_share", "repeat_share", "dup_line_share", "same_next_share"}


def fails_fixed_rules() -> Column:
    """Fewer than ten words, or over a fifth of the words inside repeated five-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def fit_quality_trees(
    stats: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = TRAINING_ROWS
) -> Trees:
    """Trees for ``label_col`` (1: good) from about ``max_rows`` labelled rows of ``stats``.

    Rows are taken by a hash of their id below the share that is wanted, so each task sends its part and no more.
    """
    known = labels.select(labels["doc_id"], labels[label_col].cast("int").alias("label")).where("label in (0, 1)")
    place = uniform_hash(3, "doc_id")
    chosen = known.where(place < max_rows / max(known.count(), 1))
    rows = stats.join(chosen, "doc_id").select("label", "stats", place.alias("order")).collect()
    rows.sort(key=lambda r: (r["order"], r["label"], r["stats"]))
    features = np.array([r["stats"] for r in rows], float).reshape(-1, len(RATIOS))
    return fit_trees(features, np.array([r["label"] for r in rows], float), [-(c in FALLING) for c in RATIOS])


def apply_quality_rules(stats: DataFrame, trees: Trees, keep_from: float = KEEP_FROM) -> DataFrame:
    """``stats`` with ``base_failed``, ``quality_score`` (0 to 1) and ``kept``, in place of the statistics array."""
    shared = stats.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("stats").flatten()).reshape(-1, len(RATIOS))
            kept = [batch.column(c) for c in ("doc_id", *COUNTS)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(shared.value.predict(rows))], ["doc_id", *COUNTS, "quality_score"]
            )

    id_type = stats.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{c} long" for c in COUNTS)
    scored = stats.mapInArrow(score, f"doc_id {id_type}, {fields}, quality_score double")
    return scored.withColumn("base_failed", fails_fixed_rules()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_score") >= keep_from)
    )


def judge_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Statistics, score and verdict of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Null
    and empty texts have no words and fail the fixed rules. Without labelled
    rows the trees say 0.5 for everything, and the fixed rules alone decide.
    """
    stats = written(document_statistics(docs), "document_statistics")
    return apply_quality_rules(stats, fit_quality_trees(stats, labels), keep_from)
