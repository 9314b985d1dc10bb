"""Contiguous shards of nearly equal size, cut from global prefix sums.

Documents are put in order of their id. Each range of ids sums its own
sizes; the few range totals give every range its offset, and so every
document the number of bytes before it. Shard k takes the documents whose
middle byte lies in the k-th of the equal slices of the whole, so a shard
differs from the mean by one document at most, and no task ever holds a
whole shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import written
from basketlens.operators.ordering import with_running_totals

#: Bytes that a document takes beside its text.
OVERHEAD_BYTES = 8


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0, gapless in a shard) of each document.

    ``docs`` needs a numeric ``doc_id`` and ``text``; other columns are not
    read. A null text is empty. Rows without an id come last; rows that
    share an id are ordered by size and checksum. With fewer documents than
    shards, or one document larger than a shard, some shards stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = written(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("long") + OVERHEAD_BYTES).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "document_sizes",
    )
    total = sizes.agg(F.sum("size")).first()[0] or 1
    order = [("doc_id", True), ("size", True), ("text_crc32", True)]
    placed = with_running_totals(sizes, order, {"size": F.col("size"), "row": F.lit(1).cast("long")})
    middle = F.col("size_before").cast("decimal(38,0)") * 2 + F.col("size")
    placed = written(
        placed.withColumn("shard", F.floor(middle * shards / (2 * total)).cast("int")).select(
            "doc_id", "size", "text_crc32", "shard", "row_before"
        ),
        "shard_positions",
    )
    first = placed.groupBy("shard").agg(F.min("row_before").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row_before") - F.col("first")).alias("slot")
    )
