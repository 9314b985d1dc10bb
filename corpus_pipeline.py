"""Turn a crawl into training pieces: rules, near-duplicates, repeated passages, benchmark leaks, sampled segmentation.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``,
works on every document that the step before kept, and returns a DataFrame
that is written as Parquet and read again as the next step's ``docs``. All
but the last return the columns of ``documents``. Rows without a ``doc_id``
are judged and compared like all others, as documents later than those with one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.decontamination import remove_leaks
from basketlens.llm.piece_sampling import sample_pieces
from basketlens.llm.quality_rules import judge_documents
from basketlens.llm.repeats import remove_repeats
from basketlens.llm.simhash import near_duplicate_groups
from basketlens.llm.tables import corpus_table, written


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` in every row, and the given one in ``_given_id``.

    A missing id is made from the row's values, so that it is the same
    whenever it is computed, and is larger than any id that counts documents.
    """
    made = F.xxhash64(*docs.columns).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("_given_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", made))


def _as_given(docs: DataFrame) -> DataFrame:
    """Undoes :func:`_keyed`."""
    return docs.withColumn("doc_id", F.col("_given_id")).drop("_given_id")


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, brought in line with the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    keyed = _keyed(docs)
    judged = judge_documents(keyed, corpus_table(spark, data_dir, "labels"))
    return _as_given(keyed.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once; other texts under its id stay too."""
    keyed = _keyed(docs)
    groups = near_duplicate_groups(keyed.select("doc_id", "text"))
    first = groups.where("doc_id = component_id").select("doc_id")
    return _as_given(keyed.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return _counted(_as_given(remove_repeats(_keyed(docs))))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items."""
    return _counted(remove_leaks(docs, corpus_table(spark, data_dir, "benchmark")))


def sample_segmentations(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left as sampled pieces."""
    return sample_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("sampled pieces", sample_segmentations),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
