"""Document quality as a regularised quadratic discriminant over document statistics.

Each class is a Gaussian in the space of log-transformed statistics. Its
covariance is shrunk toward the pooled one and that toward its diagonal, so
rare classes stay well conditioned. A score is the logistic of the
difference of the two log densities, computed from Mahalanobis distances
with Cholesky factors that are taken once per fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.statistics import RATIOS, document_statistics
from basketlens.llm.tables import written

#: Statistics in the model; each enters as log(floor + x), which spreads the values near zero.
INPUTS = {
    "log_words": 1.0,
    "symbol_share": 0.01,
    "upper_share": 0.01,
    "mark_share": 0.01,
    "bar_share": 0.01,
    "repeat_share": 0.02,
    "same_next_share": 0.02,
    "distinct_share": 0.1,
    "word_length": 1.0,
}
#: Share of the pooled covariance in each class's, and of the diagonal in the pooled one.
TO_POOLED, TO_DIAGONAL, JITTER = 0.1, 0.05, 1e-3


@dataclass
class Discriminant:
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and the constant of the log density."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each transformed row."""
        density = [
            c - 0.5 * (((rows - m) @ w.T) ** 2).sum(1)
            for m, w, c in zip(self.means, self.whiten, self.constants, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def _transformed() -> list[Column]:
    return [F.log(F.lit(floor) + F.element_at("stats", RATIOS.index(c) + 1)) for c, floor in INPUTS.items()]


def fit_discriminant(stats: DataFrame, labels: DataFrame, label_col: str = "quality") -> Discriminant:
    """The model from all labelled rows of ``stats``: one aggregate of sums and products, two rows to the driver.

    A class without rows takes the pooled mean, so its scores say nothing.
    """
    width = len(INPUTS)
    known = labels.select(labels["doc_id"], labels[label_col].cast("int").alias("label")).where("label in (0, 1)")
    names = [f"x{i}" for i in range(width)]
    rows = stats.join(known, "doc_id").select("label", *[c.alias(n) for c, n in zip(_transformed(), names, strict=True)])
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    sums = rows.groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(x) for x in names]).alias("first"),
        F.array(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).alias("second"),
    )
    count, first, second = np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width))
    for r in sums.collect():
        k = r["label"]
        count[k], first[k] = r["n"], r["first"]
        for (i, j), v in zip(pairs, r["second"], strict=True):
            second[k, i, j] = second[k, j, i] = v
    total = max(count.sum(), 1.0)
    means = np.array([first[k] / count[k] if count[k] else first.sum(0) / total for k in (0, 1)])
    scatter = np.array([second[k] - count[k] * np.outer(means[k], means[k]) for k in (0, 1)])
    pooled = scatter.sum(0) / total
    pooled = (1 - TO_DIAGONAL) * pooled + TO_DIAGONAL * np.diag(np.diag(pooled)) + JITTER * np.eye(width)
    whiten, constants = [], []
    for k in (0, 1):
        own = scatter[k] / count[k] if count[k] > 1 else pooled
        factor = np.linalg.cholesky((1 - TO_POOLED) * own + TO_POOLED * pooled)
        whiten.append(np.linalg.inv(factor))
        constants.append(np.log((count[k] + 1) / (total + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiten), np.array(constants))


def score_quality(stats: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``stats``."""
    shared = stats.sparkSession.sparkContext.broadcast(model)
    width = len(INPUTS)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("x").flatten()).reshape(-1, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(rows))], ["doc_id", "score"]
            )

    id_type = stats.schema["doc_id"].dataType.simpleString()
    return stats.select("doc_id", F.array(*_transformed()).alias("x")).mapInArrow(
        score, f"doc_id {id_type}, score double"
    )


def classify_quality(docs: DataFrame, training_labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Null
    and empty texts are scored on their zero statistics. Without any labels
    every score is 0.5.
    """
    stats = written(document_statistics(docs), "document_statistics")
    scored = score_quality(stats, fit_discriminant(stats, training_labels))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
