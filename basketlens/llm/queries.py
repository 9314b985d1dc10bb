"""Corpus jobs over the tables of a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common_lines import find_common_lines
from basketlens.llm.decontamination import FOUND, find_leaks
from basketlens.llm.infilling import rearrange_for_infilling, with_restored_text
from basketlens.llm.language import identify_languages, train_language_field
from basketlens.llm.page_text import extract_page_text, fit_page_model
from basketlens.llm.piece_sampling import sample_pieces
from basketlens.llm.quality_classifier import classify_quality
from basketlens.llm.quality_rules import judge_documents
from basketlens.llm.repeats import measure_repeats
from basketlens.llm.sharding import shard_by_bytes
from basketlens.llm.simhash import near_duplicate_groups
from basketlens.llm.statistics import COUNTS
from basketlens.llm.tables import corpus_table, remainder
from basketlens.llm.token_files import token_digests, write_token_files
from basketlens.sources.workspace import new_output_dir

SHARDS = 24


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text; a quarter of the labels is held out to judge the scores by."""
    labels = corpus_table(spark, data_dir, "labels")
    scored = classify_quality(
        corpus_table(spark, data_dir, "documents"), labels.where(remainder("doc_id", 4) != 2)
    )
    return scored.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the fixed rules look at."""
    judged = judge_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "quality_score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the corpus into 24 contiguous shards of nearly equal bytes, for as many training readers."""
    placed = shard_by_bytes(corpus_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the corpus, write it as packed token files, and describe each document as read back from them."""
    out = new_output_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(corpus_table(spark, data_dir, "documents"), tokenizer, out)
    return token_digests(spark, out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents say nearly the same: groups of fingerprints at most three bits apart."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and of which items."""
    found = find_leaks(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    items = F.col(f"{FOUND}.items")
    return found.select(
        "doc_id",
        f"{FOUND}.n_words",
        f"{FOUND}.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col(f"{FOUND}.n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document already stands in an earlier one, and what is left without it."""
    return measure_repeats(corpus_table(spark, data_dir, "documents"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different sampled segmentations of each document, for training that does not depend on one way to split words."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_pieces(corpus_table(spark, data_dir, "documents"), model)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a third of the documents is held out to judge the predictions by."""
    docs = corpus_table(spark, data_dir, "documents")
    field = train_language_field(docs.where(remainder("doc_id", 3) != 1))
    found = identify_languages(docs, field)
    return found.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each crawled page, without what surrounds it."""
    return extract_page_text(corpus_table(spark, data_dir, "pages"), fit_page_model())


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document rearranged for infilling, as checksums of the result and of the text restored from it."""
    found = with_restored_text(rearrange_for_infilling(corpus_table(spark, data_dir, "documents")))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document stand in ten documents or more, and a checksum of the text without them."""
    found = find_common_lines(corpus_table(spark, data_dir, "documents"))
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
